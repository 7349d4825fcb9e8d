"""The merge rules on hand-built rows: matching, precedence, NULLs and repeats."""

from __future__ import annotations

import pytest

from seatwise.plans.combine import yoy_combine, yoy_merge_all_pairs
from seatwise.schema import YOY_COLUMNS
from tests.brute import combine as brute_combine
from tests.brute import combine as brute_combine
from tests.rows import D, ROW_A, ROW_B, current_df, prior_df, with_

A, B = ROW_A, ROW_B


def run(spark, a_rows, b_rows):
    out = yoy_combine(current_df(spark, a_rows), prior_df(spark, b_rows))
    assert out.columns == list(YOY_COLUMNS)
    rows = [r.asDict() for r in out.collect()]
    assert {tuple(r.values()) for r in rows} == brute_combine(a_rows, b_rows)
    return rows


def counts(r):
    return r["num_of_sub_reved"], r["num_of_sub_reved_ly_day"]


def parts(r):
    return r["ope_flt_no"], r["dep_ap"], r["arr_ap"], r["cmp_cls"]


def test_matched_pair_takes_dates_route_and_counts_by_rule(spark):
    [r] = run(spark, [A], [B])
    assert r["flt_date"] == D(2024, 3, 10) and r["route"] == "RB"
    assert counts(r) == (10, 20) and parts(r) == ("0101", "AAA", "BBB", "Y")


@pytest.mark.parametrize("b_route, a_route, expected", [
    (None, "RA", "RA"),      # NULL on the prior side falls back to the current side
    ("", "RA", ""),          # an empty route is a value
    (None, None, None),
])
def test_route_follows_the_value(spark, b_route, a_route, expected):
    [r] = run(spark, [with_(A, route=a_route)], [with_(B, route=b_route)])
    assert r["route"] == expected


def test_one_sided_rows(spark):
    [r] = run(spark, [A], [])
    assert (r["flt_date"], r["route"], counts(r)) == (D(2024, 3, 10), "RA", (10, None))
    [r] = run(spark, [], [B])
    assert (r["flt_date"], r["route"], counts(r)) == (D(2024, 3, 11), "RB", (None, 20))


def test_flight_date_follows_the_current_row_even_when_null(spark):
    [r] = run(spark, [with_(A, flt_date=None)], [B])
    assert r["flt_date"] is None


def test_null_keys_never_match_but_are_kept(spark):
    rows = run(spark, [with_(A, sub_cls_cd=None)], [with_(B, sub_cls_cd=None)])
    assert len(rows) == 2
    rows = run(spark, [with_(A, key=None)], [with_(B, key=None)])
    assert len(rows) == 2
    assert {r["flt_date"] for r in rows} == {D(2024, 3, 10), D(2024, 3, 11)}
    assert all(parts(r) == (None, None, None, None) for r in rows)


def test_repeats_collapse_and_fan_out_multiplies(spark):
    assert len(run(spark, [A, A], [B, B])) == 1
    rows = run(spark, [A, with_(A, num_of_sub_reved=11)], [B, with_(B, num_of_sub_reved=21)])
    assert sorted(counts(r) for r in rows) == [(10, 20), (10, 21), (11, 20), (11, 21)]


def test_every_key_column_must_be_equal(spark):
    changed = [with_(B, key="20240310:0101:AAA:BBB:C"), with_(B, bod_dt=D(2024, 3, 2)),
               with_(B, bkg_cls_cd="Z"), with_(B, sub_cls_cd="2")]
    assert len(run(spark, [A], changed)) == 5


def test_short_and_long_keys_decode(spark):
    [r] = run(spark, [with_(A, key="x:0101")], [])
    assert parts(r) == ("0101", "", "", "")
    [r] = run(spark, [with_(A, key="x::AAA:BBB:Y:extra")], [])
    assert parts(r) == ("", "AAA", "BBB", "Y")


def test_one_sided_rows_equal_in_all_columns_collapse(spark):
    a = {k: A[k] for k in ("bod_dt", "key", "bkg_cls_cd", "flt_date", "route")}
    rows = run(spark, [a], [dict(a)])
    assert len(rows) == 1


def test_prior_flight_date_is_projected_away_on_matches(spark):
    rows = run(spark, [A], [B, with_(B, flt_date=D(2024, 3, 12))])
    assert len(rows) == 1 and rows[0]["flt_date"] == D(2024, 3, 10)


def test_pairs_that_give_the_same_row_are_kept_once(spark):
    # Routes of the prior-day side hide those of the current side, and one of them equals what another pair takes from there.
    current = [A, A, with_(A, route="RB"), with_(A, route=None), with_(A, route="RC", num_of_sub_reved=11)]
    prior = [B, B, with_(B, flt_date=None), with_(B, route=None), with_(B, route="RC"), with_(B, route="RC", flt_date=None)]
    # Rows without a key or any value of their own are equal on both sides.
    bare = [{"bod_dt": D(2024, 3, 1), "route": "RA"}, {"bod_dt": D(2024, 3, 1)}, {}]
    rows = [tuple(r.values()) for r in run(spark, current + bare, prior + bare + bare)]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_combine(current + bare, prior + bare)


def test_empty_inputs_give_empty_output(spark):
    assert run(spark, [], []) == []


def test_merge_all_pairs_keeps_every_pair(spark):
    out = yoy_merge_all_pairs(current_df(spark, [A, A]), prior_df(spark, [B, B, B]))
    assert out.count() == 6


def test_match_counts_count_pairs_without_listing_them(spark):
    from seatwise.plans.combine import yoy_match_counts
    [r] = yoy_match_counts(current_df(spark, [A, A, with_(A, key=None)]),
                           prior_df(spark, [B, B, B, with_(B, bod_dt=D(2024, 3, 9))])).collect()
    assert tuple(r) == (6, 1, 1, 8, 3)
    [r] = yoy_match_counts(current_df(spark, []), prior_df(spark, [])).collect()
    assert tuple(r) == (0, 0, 0, 0, 0)
