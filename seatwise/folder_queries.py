"""Runnable jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds
``inventory_current.parquet``, ``inventory_prior_day.parquet``,
``inventory_yoy.parquet`` and ``job_config.parquet``, and returns the result as
a lazy DataFrame (jobs that must write, such as the quarantine and the
partitioned load, write first and return what they read back).  The work is
in ``seatwise.plans`` and ``seatwise.jobs``; these functions only bind tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions.keys import decode_key
from seatwise.jobs import config as job_config
from seatwise.jobs import schema_check
from seatwise.operators.relational import null_filter
from seatwise.plans import combine, demand, pace, partners, quality, reports, restatement
from seatwise.schema import PRIOR_DAY_COLUMNS, YOY_SCHEMA
from seatwise.session import scratch_path
from seatwise.sinks.catalog import read_partitioned, write_partitioned_by_date
from seatwise.sources.tables import inventory_tables, parquet_table

# The March 2025 snapshot window of the incremental-load example.
WINDOW_FIRST = dt.date(2025, 3, 1)
WINDOW_LAST = dt.date(2025, 3, 31)
# The hub shuttle, the busiest airport pair.
SHUTTLE_DEPARTURE = "QHB"
SHUTTLE_ARRIVAL = "QXS"
# The job the configuration lookup fetches unless told otherwise.
DEFAULT_JOB = "inv_yoy_combine_d11"


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_table(spark, folder, "inventory_yoy")


def _config(spark: SparkSession, folder: str) -> DataFrame:
    return parquet_table(spark, folder, "job_config")


# The merge and its parts.

def yoy_combine(spark: SparkSession, folder: str) -> DataFrame:
    """The year-over-year table over the folder's two inventory tables."""
    return combine.yoy_combine(*inventory_tables(spark, folder))


def yoy_merge_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The merge before removal of repeated rows."""
    return combine.yoy_merge_all_pairs(*inventory_tables(spark, folder))


def yoy_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """Rows present in both years, in the year-over-year layout."""
    return combine.yoy_matched_only(*inventory_tables(spark, folder))


def yoy_current_only(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows with no prior-day partner, in the year-over-year layout."""
    return combine.yoy_current_only(*inventory_tables(spark, folder))


def yoy_prior_only(spark: SparkSession, folder: str) -> DataFrame:
    """Prior-day rows with no current partner, in the year-over-year layout."""
    return combine.yoy_prior_only(*inventory_tables(spark, folder))


def yoy_combine_window(spark: SparkSession, folder: str,
                       first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST) -> DataFrame:
    """The year-over-year table for one snapshot-date window (March 2025 by default)."""
    return combine.yoy_combine_window(*inventory_tables(spark, folder), first, last)


def current_with_prior_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row with its prior-day partners' measures attached."""
    return combine.current_with_prior_day(*inventory_tables(spark, folder))


def prior_day_with_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every prior-day row with its current partners' date, route and reservations."""
    return combine.prior_day_with_current(*inventory_tables(spark, folder))


def prior_day_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """The prior-day table under its year-over-year column names."""
    return combine.prior_day_renamed(parquet_table(spark, folder, "inventory_prior_day"))


def yoy_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs, unmatched rows per side and output rows of one load."""
    return combine.yoy_match_counts(*inventory_tables(spark, folder))


# Row-level views of the inputs and the target.

def current_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The current table with exact repeats kept once."""
    return quality.current_distinct(parquet_table(spark, folder, "inventory_current"))


def prior_day_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The prior-day table with exact repeats kept once."""
    return quality.prior_day_distinct(parquet_table(spark, folder, "inventory_prior_day"))


def current_key_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The current table with its flight key split into four fields."""
    return decode_key(combine.current_side(parquet_table(spark, folder, "inventory_current")))


def prior_day_key_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The prior-day table with its flight key split into four fields."""
    return decode_key(parquet_table(spark, folder, "inventory_prior_day").select(*PRIOR_DAY_COLUMNS))


def current_null_route(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows without a route, which only the prior-day side can fill."""
    return null_filter(combine.current_side(parquet_table(spark, folder, "inventory_current")),
                       "route")


def yoy_target_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The year-over-year target with each distinct stored row kept once."""
    return quality.target_repeats_removed(_target(spark, folder))


# Data-quality checks.

def malformed_keys(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rows of either inventory table whose key does not decode cleanly.

    The rows are written to a new folder of their own inside the quarantine
    folder (one under the shared checkpoint folder unless given) and read back
    from it, so a rerun lists them once.
    """
    path = f"{quarantine or scratch_path(spark, 'quarantine-malformed-keys')}/run-{uuid.uuid4().hex}"
    rows = quality.malformed_keys(*inventory_tables(spark, folder))
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def null_match_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and match-key column, the rows holding a NULL there."""
    return quality.null_match_key_rows(*inventory_tables(spark, folder))


def yoy_fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys held by more than one row on either side."""
    return quality.yoy_fanout_keys(*inventory_tables(spark, folder))


def current_conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of the current table whose rows disagree on reservations."""
    return quality.conflicting_resends(parquet_table(spark, folder, "inventory_current"))


def prior_day_conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of the prior-day table whose rows disagree on reservations."""
    return quality.conflicting_resends(parquet_table(spark, folder, "inventory_prior_day"))


def yoy_flight_date_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose two sides give different flight dates."""
    return quality.flight_date_disagreements(*inventory_tables(spark, folder))


def route_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs whose routes differ, with the route the merge keeps."""
    return quality.route_disagreements(*inventory_tables(spark, folder))


def yoy_target_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the target stores more than once."""
    return quality.target_duplicate_groups(_target(spark, folder))


def yoy_target_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of the next load the target already holds."""
    current, prior_day = inventory_tables(spark, folder)
    return quality.target_overlap(current, prior_day, _target(spark, folder))


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns the load needs that the inputs or the target lack or mistype."""
    current, prior_day = inventory_tables(spark, folder)
    return schema_check.input_schema_check(spark, current, prior_day, _target(spark, folder))


# Reports over the year-over-year rows.

def _with_sides(spark: SparkSession, folder: str) -> DataFrame:
    return combine.yoy_combine_with_sides(*inventory_tables(spark, folder))


def route_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Output rows by the side their route came from."""
    return reports.route_source_counts(_with_sides(spark, folder))


def yoy_rows_per_flight_date(spark: SparkSession, folder: str) -> DataFrame:
    """Output rows per flight date and side."""
    return reports.rows_per_flight_date(_with_sides(spark, folder))


def yoy_flight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations of the three periods per flight compartment and snapshot date."""
    return reports.flight_totals(yoy_combine(spark, folder))


def yoy_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations of the three periods per booking class and snapshot date."""
    return reports.class_totals(yoy_combine(spark, folder))


def yoy_route_seat_km(spark: SparkSession, folder: str) -> DataFrame:
    """Seat-kilometres and saleable seats per route and flight date."""
    return reports.route_seat_km(yoy_combine(spark, folder))


def yoy_airport_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations of the three periods per decoded airport pair."""
    return reports.airport_pair_totals(yoy_combine(spark, folder))


def yoy_distinct_flights_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct flight compartments per snapshot date."""
    # Every input row keeps its key and date in the merge, so no join is needed to count them.
    current, prior_day = (t.select("key", "bod_dt") for t in inventory_tables(spark, folder))
    return reports.distinct_flights_approx(current.union(prior_day))


def yoy_load_factor_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations as a share of saleable seats per route and flight date, for the three periods."""
    return reports.load_factor_by_route(yoy_combine(spark, folder))


def yoy_schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Departure times, arrival times and aircraft that differ from the same weekday last year."""
    return reports.schedule_changes(yoy_combine(spark, folder))


def sub_reved_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate reservation quartiles per booking class, this year and last."""
    return reports.sub_reved_quantiles_approx(yoy_combine(spark, folder))


def yoy_booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations of the three periods by days before departure."""
    return reports.booking_curve(yoy_combine(spark, folder))


def shuttle_route_yoy(spark: SparkSession, folder: str, departure: str = SHUTTLE_DEPARTURE,
                      arrival: str = SHUTTLE_ARRIVAL) -> DataFrame:
    """The year-over-year rows of one airport pair (the hub shuttle by default)."""
    return reports.airport_pair_yoy(*inventory_tables(spark, folder), departure, arrival)


def prior_day_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """The target's flights as the same-weekday-last-year table of the next annual cycle."""
    return reports.prior_day_next_year(_target(spark, folder))


def current_with_nearest_prior_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every current row with last year's measures from the nearest snapshot up to its own date."""
    return partners.current_with_nearest_prior_day(*inventory_tables(spark, folder))


def yoy_renumbered_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights gone since last year paired with new ones of the same route and date."""
    return partners.renumbered_flights(*inventory_tables(spark, folder))


def current_hidden_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reservations and the demand behind them, booking limits considered, per airport pair and class."""
    return demand.hidden_demand(parquet_table(spark, folder, "inventory_current"))


def yoy_pace_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which an airport pair's reservations ran about equally far ahead of last year."""
    return pace.pace_breaks(yoy_combine(spark, folder))


def yoy_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a load would change on the snapshot dates that the target and a recent load already hold."""
    held = _target(spark, folder).unionByName(parquet_table(spark, folder, "inventory_yoy_recent"))
    # Only these dates are compared, and rows of different dates never meet in the merge.
    dates = [r.bod_dt for r in held.select("bod_dt").distinct().collect()]
    current, prior_day = (t.where(combine.on_dates(t["bod_dt"], dates)) for t in inventory_tables(spark, folder))
    return restatement.load_changes(held, combine.yoy_combine(current, prior_day))


def yoy_annual_cycle(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """A new year's table from this year's snapshots and last year's target rows.

    Both inputs of the merge are built and stored below ``output`` (by default a new
    folder under the shared checkpoint folder), as tables that any load can read.
    """
    out = output or scratch_path(spark, "annual-cycle")
    current, target = parquet_table(spark, folder, "inventory_current"), _target(spark, folder)
    reports.current_next_year(current, target).write.parquet(f"{out}/inventory_current.parquet")
    reports.prior_day_next_year(target).write.parquet(f"{out}/inventory_prior_day.parquet")
    return combine.yoy_combine(*inventory_tables(spark, out), by_flight=True)


def current_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot of each booking sub-class of each flight compartment."""
    return reports.latest_snapshot(parquet_table(spark, folder, "inventory_current"))


# Configuration.

def config_lookup(spark: SparkSession, folder: str, job_name: str = DEFAULT_JOB) -> DataFrame:
    """The configuration entry of one job, matched by exact name."""
    return job_config.config_lookup(_config(spark, folder), job_name)


# Partitioned output.

def yoy_load_partitioned(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the year-over-year table partitioned by snapshot date and read it back.

    Only the dates the load carries are replaced; other partitions in the
    output folder stay.  The output folder defaults to a new folder under the
    shared checkpoint folder.
    """
    out = output or scratch_path(spark, "yoy-partitioned")
    write_partitioned_by_date(combine.yoy_combine(*inventory_tables(spark, folder), by_date=True), out, together=True)
    return read_partitioned(spark, out, YOY_SCHEMA)
