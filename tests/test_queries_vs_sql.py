"""Each folder query against an independent SQL statement of its result."""

from __future__ import annotations

import pytest

from seatwise import folder_queries as fq
from seatwise.plans import sql_text as S
from tests.duckdb_check import assert_same

CASES = {
    "yoy_combine": (fq.yoy_combine, S.YOY_COMBINE_SQL),
    "yoy_merge_all_pairs": (fq.yoy_merge_all_pairs, S.YOY_MERGE_ALL_PAIRS_SQL),
    "yoy_matched_only": (fq.yoy_matched_only, S.YOY_MATCHED_ONLY_SQL),
    "yoy_current_only": (fq.yoy_current_only, S.YOY_CURRENT_ONLY_SQL),
    "yoy_prior_only": (fq.yoy_prior_only, S.YOY_PRIOR_ONLY_SQL),
    "yoy_combine_window": (fq.yoy_combine_window, S.YOY_COMBINE_WINDOW_SQL),
    "shuttle_route_yoy": (fq.shuttle_route_yoy, S.SHUTTLE_ROUTE_YOY_SQL),
    "yoy_booking_curve": (fq.yoy_booking_curve, S.YOY_BOOKING_CURVE_SQL),
    "yoy_match_counts": (fq.yoy_match_counts, S.YOY_MATCH_COUNTS_SQL),
    "route_source_counts": (fq.route_source_counts, S.ROUTE_SOURCE_COUNTS_SQL),
    "yoy_rows_per_flight_date": (fq.yoy_rows_per_flight_date, S.YOY_ROWS_PER_FLIGHT_DATE_SQL),
    "yoy_flight_totals": (fq.yoy_flight_totals, S.YOY_FLIGHT_TOTALS_SQL),
    "yoy_class_totals": (fq.yoy_class_totals, S.YOY_CLASS_TOTALS_SQL),
    "yoy_route_seat_km": (fq.yoy_route_seat_km, S.YOY_ROUTE_SEAT_KM_SQL),
    "yoy_airport_pair_totals": (fq.yoy_airport_pair_totals, S.YOY_AIRPORT_PAIR_TOTALS_SQL),
    "yoy_load_factor_by_route": (fq.yoy_load_factor_by_route, S.YOY_LOAD_FACTOR_BY_ROUTE_SQL),
    "yoy_schedule_changes": (fq.yoy_schedule_changes, S.YOY_SCHEDULE_CHANGES_SQL),
    "current_distinct": (fq.current_distinct, S.CURRENT_DISTINCT_SQL),
    "prior_day_distinct": (fq.prior_day_distinct, S.PRIOR_DAY_DISTINCT_SQL),
    "yoy_target_repeats_removed": (fq.yoy_target_repeats_removed, S.YOY_TARGET_REPEATS_REMOVED_SQL),
    "current_key_decoded": (fq.current_key_decoded, S.CURRENT_KEY_DECODED_SQL),
    "prior_day_key_decoded": (fq.prior_day_key_decoded, S.PRIOR_DAY_KEY_DECODED_SQL),
    "current_null_route": (fq.current_null_route, S.CURRENT_NULL_ROUTE_SQL),
    "prior_day_renamed": (fq.prior_day_renamed, S.PRIOR_DAY_RENAMED_SQL),
    "current_with_prior_day": (fq.current_with_prior_day, S.CURRENT_WITH_PRIOR_DAY_SQL),
    "yoy_annual_cycle": (fq.yoy_annual_cycle, S.YOY_ANNUAL_CYCLE_SQL),
    "current_with_nearest_prior_day": (fq.current_with_nearest_prior_day, S.CURRENT_WITH_NEAREST_PRIOR_DAY_SQL),
    "prior_day_with_current": (fq.prior_day_with_current, S.PRIOR_DAY_WITH_CURRENT_SQL),
    "malformed_keys": (fq.malformed_keys, S.MALFORMED_KEYS_SQL),
    "null_match_key_rows": (fq.null_match_key_rows, S.NULL_MATCH_KEY_ROWS_SQL),
    "yoy_fanout_keys": (fq.yoy_fanout_keys, S.YOY_FANOUT_KEYS_SQL),
    "current_conflicting_resends": (fq.current_conflicting_resends,
                                    S.CURRENT_CONFLICTING_RESENDS_SQL),
    "prior_day_conflicting_resends": (fq.prior_day_conflicting_resends,
                                      S.PRIOR_DAY_CONFLICTING_RESENDS_SQL),
    "yoy_flight_date_disagreements": (fq.yoy_flight_date_disagreements,
                                      S.YOY_FLIGHT_DATE_DISAGREEMENTS_SQL),
    "route_disagreements": (fq.route_disagreements, S.ROUTE_DISAGREEMENTS_SQL),
    "yoy_target_duplicate_groups": (fq.yoy_target_duplicate_groups,
                                    S.YOY_TARGET_DUPLICATE_GROUPS_SQL),
    "yoy_target_overlap": (fq.yoy_target_overlap, S.YOY_TARGET_OVERLAP_SQL),
    "prior_day_next_year": (fq.prior_day_next_year, S.PRIOR_DAY_NEXT_YEAR_SQL),
    "current_latest_snapshot": (fq.current_latest_snapshot, S.CURRENT_LATEST_SNAPSHOT_SQL),
    "config_lookup": (fq.config_lookup, S.CONFIG_LOOKUP_SQL),
    "input_schema_check": (fq.input_schema_check, S.INPUT_SCHEMA_CHECK_SQL),
    "yoy_load_partitioned": (fq.yoy_load_partitioned, S.YOY_COMBINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd_folder, name):
    func, sql = CASES[name]
    assert_same(func(spark, odd_folder), odd_folder, sql)


@pytest.mark.parametrize("name", ["yoy_combine", "yoy_match_counts", "route_source_counts",
                                  "yoy_fanout_keys", "malformed_keys", "yoy_target_overlap"])
def test_query_matches_sql_on_small_scale(spark, small_folder, name):
    func, sql = CASES[name]
    assert_same(func(spark, small_folder), small_folder, sql)
