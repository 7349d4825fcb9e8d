"""Data-quality checks on the inventory tables and the year-over-year target.

Every check is an aggregate that Spark partially evaluates before shuffling,
so a group of re-sent copies or a hot flight collapses map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.keys import all_present, any_null, key_field_count, malformed_key
from seatwise.plans.combine import current_side, merged_columns, to_yoy_layout
from seatwise.schema import CURRENT_COLUMNS, MATCH_KEY, PRIOR_DAY_COLUMNS, YOY_COLUMNS, YOY_FIELDS

CURRENT_TABLE = "inventory_current"
PRIOR_DAY_TABLE = "inventory_prior_day"


def malformed_keys(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Stored rows of either table whose non-NULL key does not decode cleanly.

    A clean key has exactly five ':'-separated fields, none empty or padded
    with white space, and an upper-case compartment.  Repeats are listed as
    often as stored, for quarantine before the load.
    """
    def rows(df: DataFrame, table: str) -> DataFrame:
        return (df.where(malformed_key("key"))
                .select(F.lit(table).alias("table_name"), *MATCH_KEY,
                        key_field_count("key").alias("field_count")))

    return rows(current, CURRENT_TABLE).unionByName(rows(prior_day, PRIOR_DAY_TABLE))


def null_match_key_rows(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Per table and match-key column, how many rows hold a NULL there.

    ``any_null_rows`` counts rows with a NULL in any of the four columns:
    such rows can never match.  One scan and one global aggregate per table.
    """
    def counts(df: DataFrame, table: str) -> DataFrame:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MATCH_KEY],
                     F.count_if(any_null(MATCH_KEY)).alias("__any"))
        stacked = ", ".join(f"'{c}', `{c}`" for c in MATCH_KEY)
        return agg.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(MATCH_KEY)}, {stacked}) AS (column_name, null_rows)"),
            F.col("__any").alias("any_null_rows"),
        )

    return counts(current, CURRENT_TABLE).unionByName(counts(prior_day, PRIOR_DAY_TABLE))


def key_row_counts(df: DataFrame, prefix: str) -> DataFrame:
    """Per complete match key: stored rows and distinct rows among them.

    Two partially aggregated shuffles: whole rows first (copies collapse
    map-side), then match keys.
    """
    per_row = df.where(all_present(MATCH_KEY)).groupBy(*df.columns).count()
    return per_row.groupBy(*MATCH_KEY).agg(
        F.sum("count").alias(f"{prefix}_rows"), F.count(F.lit(1)).alias(f"{prefix}_distinct"))


def yoy_fanout_keys(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Match keys held by more than one row on either side.

    Such keys multiply rows in the merge: ``pairs`` is the number of merged
    rows the key yields before de-duplication when both sides have rows.
    """
    a = key_row_counts(current.select(*CURRENT_COLUMNS), "current")
    b = key_row_counts(prior_day.select(*PRIOR_DAY_COLUMNS), "prior")
    zero = F.lit(0).cast("bigint")
    j = a.join(b, list(MATCH_KEY), "full")
    out = j.select(
        *MATCH_KEY,
        F.coalesce("current_rows", zero).alias("current_rows"),
        F.coalesce("prior_rows", zero).alias("prior_rows"),
        F.coalesce("current_distinct", zero).alias("current_distinct"),
        F.coalesce("prior_distinct", zero).alias("prior_distinct"),
    )
    return (out.where((F.col("current_rows") > 1) | (F.col("prior_rows") > 1))
            .withColumn("pairs", F.col("current_rows") * F.col("prior_rows")))


def conflicting_resends(df: DataFrame) -> DataFrame:
    """Match keys whose rows disagree on ``num_of_sub_reved``.

    ``versions`` counts distinct values, NULL counting as one; ``rows`` counts
    stored rows.  Aggregated first per (key, value), then per key.
    """
    per_value = (df.where(all_present(MATCH_KEY))
                 .groupBy(*MATCH_KEY, "num_of_sub_reved").count())
    per_key = per_value.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("num_of_sub_reved").alias("min_sub_reved"),
        F.max("num_of_sub_reved").alias("max_sub_reved"),
        F.sum("count").alias("rows"),
    )
    return per_key.where(F.col("versions") > 1)


def _matched_value_pairs(current: DataFrame, prior_day: DataFrame, column: str) -> DataFrame:
    """Distinct (match key, current value, prior value) over matching pairs.

    Each side is reduced to its distinct (match key, value) first, so copies
    and re-sends never multiply in the join.
    """
    a = (current.where(all_present(MATCH_KEY)).select(*MATCH_KEY, F.col(column).alias("__cur"))
         .distinct())
    b = (prior_day.where(all_present(MATCH_KEY)).select(*MATCH_KEY, F.col(column).alias("__prior"))
         .distinct())
    return a.join(b, list(MATCH_KEY), "inner")


def flight_date_disagreements(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Matched pairs whose sides give different flight dates (NULL is a value)."""
    pairs = _matched_value_pairs(current, prior_day, "flt_date")
    return (pairs.where(~F.col("__cur").eqNullSafe(F.col("__prior")))
            .select(*MATCH_KEY, F.col("__cur").alias("current_flt_date"),
                    F.col("__prior").alias("prior_flt_date")))


def route_disagreements(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Matched pairs whose routes differ exactly, with the route the merge keeps."""
    pairs = _matched_value_pairs(current, prior_day, "route")
    return (pairs.where(~F.col("__cur").eqNullSafe(F.col("__prior")))
            .select(*MATCH_KEY, F.col("__cur").alias("current_route"),
                    F.col("__prior").alias("prior_route"),
                    F.coalesce("__prior", "__cur").alias("kept_route")))


def target_duplicate_groups(target: DataFrame) -> DataFrame:
    """Rows the target stores more than once, with their match key and copy count."""
    cols = list(target.columns)
    counted = target.groupBy(*cols).count()
    return (counted.where(F.col("count") > 1)
            .select(*MATCH_KEY, F.col("count").alias("copies")))


def target_overlap(current: DataFrame, prior_day: DataFrame, target: DataFrame) -> DataFrame:
    """How much of the next load of the two inputs the target already holds.

    ``new_rows``: rows of the load; ``already_present``: those equal in every
    column (by position, NULL equal to NULL) to some target row;
    ``overlapping_dates``: non-NULL snapshot dates present in both.  Every
    input row yields a merged row with its own ``bod_dt``, so the load's dates
    are read from the inputs' ``bod_dt`` columns alone, and only target rows of
    those dates are compared.  Both sides are tagged and grouped together once
    by the whole row, which also removes the load's repeats.
    """
    load_dates = current.select("bod_dt").union(prior_day.select("bod_dt")).distinct()
    held = target.select(*(F.col(c).cast(dtype).alias(name) for c, (name, dtype) in zip(target.columns, YOY_FIELDS)))
    held = held.join(load_dates, held["bod_dt"].eqNullSafe(load_dates["bod_dt"]), "left_semi")
    load = to_yoy_layout(merged_columns(current, prior_day, drop_copies=True))
    tagged = load.withColumn("__new", F.lit(True)).union(held.withColumn("__new", F.lit(False)))
    rows = tagged.groupBy(*YOY_COLUMNS).agg(F.max("__new").alias("new"), F.max(~F.col("__new")).alias("held"))
    dates = rows.groupBy("bod_dt").agg(F.count_if("new").alias("new_rows"),
                                       F.count_if(F.col("new") & F.col("held")).alias("already_present"),
                                       F.max("held").alias("held"))
    zero = F.lit(0).cast("bigint")
    return dates.agg(F.coalesce(F.sum("new_rows"), zero).alias("new_rows"),
                     F.coalesce(F.sum("already_present"), zero).alias("already_present"),
                     F.count_if(F.col("bod_dt").isNotNull() & F.col("held")).alias("overlapping_dates"))


def current_distinct(current: DataFrame) -> DataFrame:
    """The current table's 34 columns with exact repeats kept once."""
    return current_side(current).distinct()


def prior_day_distinct(prior_day: DataFrame) -> DataFrame:
    """The prior-day table's 17 columns with exact repeats kept once."""
    return prior_day.select(*PRIOR_DAY_COLUMNS).distinct()


def target_repeats_removed(target: DataFrame) -> DataFrame:
    """The year-over-year target with each distinct stored row kept once."""
    return target.distinct()

