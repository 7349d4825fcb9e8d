"""The year-over-year merge of seat inventory and its variants.

``current`` (A) holds this year's values and those of the same date last
year; ``prior_day`` (B) holds the same weekday last year.  Rows of the two
match when ``key``, ``bod_dt``, ``bkg_cls_cd`` and ``sub_cls_cd`` are all equal
and non-NULL.  The merge keeps rows of either side:

* ``route`` is B's unless it is NULL, else A's ('' counts as a value);
* ``flt_date`` is A's whenever an A row exists, even when it is NULL;
* B's ``num_of_sub_reved`` becomes ``num_of_sub_reved_ly_day``;
* fields 2 to 5 of the merged key become flight number, airports and
  compartment;
* an absent side contributes NULLs, and rows equal in all 49 columns are kept
  once.

Physical plan: two column-pruned scans, one shuffle of each side on the match
key, and one sort-merge full outer join that also keeps repeated rows once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.keys import key_part_columns
from seatwise.operators.relational import (
    LEFT_COPIES, RIGHT_COPIES, distinct_outer_merge, distinct_rows, full_outer_merge, left_only, project_alias,
)
from seatwise.schema import (
    CURRENT_COLUMNS, MATCH_KEY, PRIOR_DAY_COLUMNS, PRIOR_DAY_RENAMES, YOY_FIELDS,
)

CURRENT_PRESENT = "__left_present"
PRIOR_PRESENT = "__right_present"


def current_side(current: DataFrame) -> DataFrame:
    """The 34 columns the merge reads from the current table, by name."""
    return current.select(*CURRENT_COLUMNS)


def prior_day_renamed(prior_day: DataFrame) -> DataFrame:
    """The 17 prior-day columns under their year-over-year names.

    Only ``num_of_sub_reved`` changes, to ``num_of_sub_reved_ly_day``, so that
    last year's reservations never clash with this year's.
    """
    return project_alias(prior_day, [(c, PRIOR_DAY_RENAMES.get(c, c)) for c in PRIOR_DAY_COLUMNS])


def to_yoy_layout(merged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode the merged key and order the 49 year-over-year columns.

    Columns the frame lacks (the other side's measures) become typed NULLs.
    """
    parts = key_part_columns("key")
    have = set(merged.columns)
    cols: list[Column] = []
    for name, dtype in YOY_FIELDS:
        if name in parts:
            cols.append(parts[name].alias(name))
        elif name in have:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return merged.select(*cols, *extra)


def merged_columns(current: DataFrame, prior_day: DataFrame, how: str = "full",
                   keep_markers: bool = False, drop_copies: bool = False) -> DataFrame:
    """The merged rows with their 45 stored columns, key fields not yet decoded."""
    return full_outer_merge(
        current_side(current), prior_day_renamed(prior_day), MATCH_KEY,
        prefer_right=("route",), left_if_present=("flt_date",), how=how,
        keep_markers=keep_markers, drop_copies=drop_copies,
    )


def yoy_merge(current: DataFrame, prior_day: DataFrame, how: str = "full",
              keep_markers: bool = False) -> DataFrame:
    """All merged rows before de-duplication: a multiset in the 49-column layout.

    ``how='full'`` keeps matched pairs and unmatched rows of both sides;
    ``inner`` keeps only matched pairs.
    """
    extra = (CURRENT_PRESENT, PRIOR_PRESENT) if keep_markers else ()
    return to_yoy_layout(merged_columns(current, prior_day, how, keep_markers), extra)


def yoy_combine(current: DataFrame, prior_day: DataFrame, by_date: bool = False, by_flight: bool = False) -> DataFrame:
    """The year-over-year table: the merge with repeated rows kept once.

    Each side drops its repeated rows inside the join's own partitioning, so a
    group of copies on both sides of one key cannot multiply into a quadratic
    number of identical pairs, and pairs that would repeat a merged row are
    left out in the join: the merged rows, the widest of all, are never shuffled.

    With ``by_date`` each task merges few neighbouring snapshot dates, for loads
    that store the result by date.  The dates are counted first.  With ``by_flight``
    each task merges whole flights: their rows share most values, so shuffling them
    side by side moves about a third less.  The rows are counted first.
    """
    return to_yoy_layout(distinct_outer_merge(
        current_side(current), prior_day_renamed(prior_day), MATCH_KEY,
        prefer_right="route", left_if_present="flt_date", near="bod_dt" if by_date else None,
        alike="key" if by_flight else None))


def yoy_merge_all_pairs(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """The merge before de-duplication, so fan-out and repeats stay visible."""
    return yoy_merge(current, prior_day)


def yoy_matched_only(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Distinct merged rows of matching current/prior-day pairs only."""
    return to_yoy_layout(distinct_rows(merged_columns(current, prior_day, how="inner",
                                                      drop_copies=True)))


def yoy_current_only(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Distinct current rows with no prior-day partner, in the 49-column layout."""
    a = current_side(current)
    return to_yoy_layout(distinct_rows(left_only(a, prior_day.select(*MATCH_KEY), MATCH_KEY)))


def yoy_prior_only(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Distinct prior-day rows with no current partner, in the 49-column layout."""
    b = prior_day_renamed(prior_day)
    return to_yoy_layout(distinct_rows(left_only(b, current.select(*MATCH_KEY), MATCH_KEY)))


def in_window(df: DataFrame, first: dt.date | str, last: dt.date | str,
              column: str = "bod_dt") -> DataFrame:
    """Rows whose snapshot date lies in ``[first, last]``; NULL dates are left out.

    Applied to each input before the merge, so the range reaches the Parquet
    scans as pushed filters (a filter on the merged key would not pass
    through the full outer join).
    """
    c = F.col(column)
    return df.where((c >= F.lit(first).cast("date")) & (c <= F.lit(last).cast("date")))


def on_dates(column: Column, dates: Iterable[dt.date | None]) -> Column:
    """Whether a row's date is among ``dates``, NULL being one date; never NULL itself."""
    dates = set(dates)
    known = column.isNotNull() & column.isin(sorted(dates - {None}))
    return known | column.isNull() if None in dates else known


def yoy_combine_window(current: DataFrame, prior_day: DataFrame,
                       first: dt.date | str, last: dt.date | str) -> DataFrame:
    """The year-over-year table for one snapshot-date window.

    ``bod_dt`` is part of the match key, so this equals the rows of the whole
    merge whose ``bod_dt`` lies in the window.
    """
    return yoy_combine(in_window(current, first, last), in_window(prior_day, first, last))


def yoy_combine_with_sides(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Distinct year-over-year rows with the sides that produced them.

    ``matched``: some pair with both sides produced the row; ``has_current``
    and ``has_prior``: some producing pair had that side; ``route_source``:
    1 when some pair took a non-NULL route from the prior-day side, 2 when
    some pair took a non-NULL route from the current side, 3 when the route is
    NULL.  One grouped aggregate replaces the plain de-duplication, so this
    costs the same single shuffle.
    """
    merged = full_outer_merge(
        current_side(current), prior_day_renamed(prior_day), MATCH_KEY,
        prefer_right=("route",), left_if_present=("flt_date",), keep_markers=True,
        drop_copies=True, expose=("route",),
    )
    has_a, has_b = F.col(CURRENT_PRESENT), F.col(PRIOR_PRESENT)
    source = (F.when(has_b & F.col("__right_route").isNotNull(), 1)
              .when(has_a & F.col("__left_route").isNotNull(), 2)
              .otherwise(3))
    flagged = merged.select(
        *[c for c in merged.columns if not c.startswith("__")],
        (has_a & has_b).alias("__matched"), has_a.alias("__has_current"),
        has_b.alias("__has_prior"), source.alias("__route_source"),
    )
    stored = [c for c in flagged.columns if not c.startswith("__")]
    per_row = flagged.groupBy(*stored).agg(
        F.max("__matched").alias("matched"),
        F.max("__has_current").alias("has_current"),
        F.max("__has_prior").alias("has_prior"),
        F.min("__route_source").alias("route_source"),
    )
    return to_yoy_layout(per_row, ("matched", "has_current", "has_prior", "route_source"))


def current_with_prior_day(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Every current row with the same-day-last-year measures of its partners.

    One row per matching prior-day row, or one row with NULL measures when
    there is none; nothing is removed.
    """
    a = current_side(current)
    b = prior_day_renamed(prior_day).drop("flt_date", "route")
    return full_outer_merge(a, b, MATCH_KEY, how="left")


def prior_day_with_current(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Every prior-day row with the flight date, route and reservations of its
    current partners attached (NULL when it has none); nothing is removed."""
    b = project_alias(prior_day, [
        ("key", "key"), ("bod_dt", "bod_dt"), ("bkg_cls_cd", "bkg_cls_cd"),
        ("sub_cls_cd", "sub_cls_cd"), ("flt_date", "flt_date"), ("route", "route"),
        ("num_of_sub_reved", "num_of_sub_reved_ly_day"),
    ])
    a = project_alias(current, [
        ("key", "key"), ("bod_dt", "bod_dt"), ("bkg_cls_cd", "bkg_cls_cd"),
        ("sub_cls_cd", "sub_cls_cd"), ("flt_date", "cur_flt_date"), ("route", "cur_route"),
        ("num_of_sub_reved", "cur_num_of_sub_reved"),
    ])
    return full_outer_merge(b, a, MATCH_KEY, how="left")


def yoy_match_counts(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Reconciliation figures of one load, in one row.

    ``matched_pairs``, ``current_only_rows`` and ``prior_only_rows`` count the
    merged rows before de-duplication (each stored row separately);
    ``merged_rows`` is their sum and ``output_rows`` the row count after it.

    One merge of distinct rows yields them all: each row carries how often its
    sides stored it, and a pair stored ``m`` and ``n`` times counts ``m * n``, so
    copies are never paired just to be counted.
    """
    merged = full_outer_merge(
        current_side(current), prior_day_renamed(prior_day), MATCH_KEY, prefer_right=("route",),
        left_if_present=("flt_date",), drop_copies=True, count_copies=True)
    m, n = F.col(LEFT_COPIES), F.col(RIGHT_COPIES)
    counts = {"matched_pairs": m * n, "current_only_rows": F.when(n.isNull(), m), "prior_only_rows": F.when(m.isNull(), n)}
    per_row = merged.groupBy(*(c for c in merged.columns if c not in (LEFT_COPIES, RIGHT_COPIES))).agg(
        *(F.sum(value).alias(name) for name, value in counts.items()))
    totals = per_row.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts),
                         F.count(F.lit(1)).alias("output_rows"))
    return totals.select(*counts, sum(F.col(name) for name in counts).alias("merged_rows"), "output_rows")
