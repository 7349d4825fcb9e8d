"""Generic relational operators the year-over-year merge is built from.

Each takes and returns DataFrames and stays declarative, so Catalyst keeps
column pruning and filter push-down across them.  The merge itself is a single
full outer equi-join: unmatched rows of both sides come out of the same join,
which reads each input once and shuffles each input once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.keys import any_null, case_fallback

# Rows whose match key holds a NULL can never match.  In a plain hash join
# they would all hash to the same partition, so they are spread over this
# many buckets by a hash of the whole row instead.
NULL_KEY_SPREAD = 4096

_SPREAD = "__spread"
_PLACE, _MATCH, _PART = "__place", "__match", "__part"
# About how many input rows one task merges when rows are dealt out by value.
ROWS_PER_PART = 200_000
# The same where rows are dealt out by likeness.
ALIKE_ROWS_PER_PART = 450_000
_NUMBERS = "__numbers"
_LEFT_PRESENT = "__left_present"
_RIGHT_PRESENT = "__right_present"
# How often each side of a merged row stores its part of it.
LEFT_COPIES = "__left_copies"
RIGHT_COPIES = "__right_copies"


def project_alias(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``mapping`` is ``{source: output}``."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL ('' is a value and is not selected)."""
    return df.where(F.col(column).isNull())


def cte_select_star(df: DataFrame, name: str) -> DataFrame:
    """Name an intermediate result and select all of its columns in order."""
    return df.alias(name).select(f"{name}.*")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULL equals NULL.

    Spark plans a partial aggregate before the shuffle, so runs of copies are
    collapsed map-side and a hot group of copies never reaches one reducer
    whole.
    """
    return df.distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Positional ``UNION``: all inputs appended, then whole-row de-duplicated."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out.distinct()


def _spread_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """0 for rows that can match; a row hash bucket (1..N) for the others."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD)) + 1
    return F.when(any_null(keys), bucket).otherwise(F.lit(0))


def _prepare(df: DataFrame, keys: Sequence[str], marker: str, drop_copies: bool = False,
             copies: str | None = None) -> DataFrame:
    out = df.withColumn(_SPREAD, _spread_key(df, keys))
    if drop_copies:
        # Hash-partition on the join keys and drop exact copies inside each
        # partition: the join reuses this partitioning, so no exchange is
        # added, and a group of copies can no longer multiply with the other
        # side's rows.
        out = out.repartition(*keys, _SPREAD)
        out = out.groupBy(*out.columns).agg(F.count(F.lit(1)).alias(copies)) if copies else out.dropDuplicates()
    return out.withColumn(marker, F.lit(True))


def _join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = left[_SPREAD] == right[_SPREAD]
    for k in keys:
        cond = cond & (left[k] == right[k])
    return cond


def merge_sides(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
                drop_copies: bool = False, count_copies: bool = False) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``keys`` under plain ``=``.

    Rows with a NULL in any key match nothing (NULL = NULL is not true) but
    are kept by the outer kinds of join.  The result carries every column of
    both sides, prefixed ``l.`` and ``r.`` through DataFrame aliases, plus the
    presence markers ``__left_present`` and ``__right_present`` (NULL when a
    side is absent).  ``drop_copies`` removes exact repeated rows of each side
    first, for callers that de-duplicate the result anyway; ``count_copies``
    then adds how often each side stored its row, as ``__left_copies`` and
    ``__right_copies``.
    """
    left_copies, right_copies = (LEFT_COPIES, RIGHT_COPIES) if count_copies else (None, None)
    lp = _prepare(left, keys, _LEFT_PRESENT, drop_copies, left_copies).alias("l")
    rp = _prepare(right, keys, _RIGHT_PRESENT, drop_copies, right_copies).alias("r")
    return lp.join(rp, _join_condition(lp, rp, keys), how)


def full_outer_merge(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     prefer_right: Iterable[str] = (), left_if_present: Iterable[str] = (),
                     how: str = "full", keep_markers: bool = False,
                     drop_copies: bool = False, expose: Iterable[str] = (),
                     count_copies: bool = False) -> DataFrame:
    """Full outer equi-join with one output column per input column name.

    * keys come from the left row if there is one, else from the right row;
    * a shared column listed in ``prefer_right`` takes the right value unless
      it is NULL, else the left value;
    * a shared column listed in ``left_if_present`` takes the left value
      whenever a left row exists, even a NULL, else the right value;
    * every other column comes from the side that has it, NULL when that side
      is absent.

    ``how`` may narrow the join to ``inner``, ``left`` or ``right`` with the
    same column rules.  ``keep_markers`` keeps the presence markers.
    ``drop_copies`` drops exact repeated input rows before the join; use it
    only when the result is de-duplicated afterwards; ``count_copies`` adds how
    often each side stored its row (NULL for an absent side).  Each shared column
    named in ``expose`` is also returned as each side saw it, as
    ``__left_<name>`` and ``__right_<name>``.
    """
    prefer_right, left_if_present = set(prefer_right), set(left_if_present)
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    undecided = shared - prefer_right - left_if_present
    if undecided:
        raise ValueError(f"no precedence rule for shared columns {sorted(undecided)}")
    joined = merge_sides(left, right, keys, how, drop_copies, count_copies)
    left_present = F.col(f"l.{_LEFT_PRESENT}").isNotNull()

    def resolve(name: str) -> Column:
        lc, rc = F.col(f"l.{name}"), F.col(f"r.{name}")
        if name in keys or name in left_if_present:
            return F.when(left_present, lc).otherwise(rc).alias(name)
        if name in prefer_right:
            return case_fallback(rc, lc).alias(name)
        side = "l" if name in left.columns else "r"
        return F.col(f"{side}.{name}").alias(name)

    names = list(left.columns) + [c for c in right.columns if c not in left.columns]
    cols = [resolve(c) for c in names]
    if keep_markers:
        cols += [left_present.alias(_LEFT_PRESENT),
                 F.col(f"r.{_RIGHT_PRESENT}").isNotNull().alias(_RIGHT_PRESENT)]
    if count_copies:
        cols += [F.col(LEFT_COPIES), F.col(RIGHT_COPIES)]
    for name in expose:
        cols += [F.col(f"l.{name}").alias(f"__left_{name}"),
                 F.col(f"r.{name}").alias(f"__right_{name}")]
    return joined.select(*cols)


def shares_by_value(column: str, *dfs: DataFrame) -> tuple[int, DataFrame]:
    """How to deal the rows of ``dfs`` out to equal parts in the order of ``column``.

    Returns the number of parts and, per value (NULL being one), the first of its
    parts and how many it has: a value with many rows fills several, rare
    neighbours share one.  For columns with few values, such as dates: they are
    collected.
    """
    values = dfs[0].select(column)
    for df in dfs[1:]:
        values = values.union(df.select(column))
    counts = sorted(values.groupBy(column).count().collect(), key=lambda r: (r[0] is not None, r[0]))
    total = sum(n for _, n in counts)
    # A join takes a single part for unpartitioned rows and would shuffle them again.
    parts, before, shares = max(2, math.ceil(total / ROWS_PER_PART)), 0, []
    for value, n in counts:
        first, last = before * parts // total, (before + n - 1) * parts // total
        shares.append((value, first, last - first + 1))
        before += n
    kind = dfs[0].schema[column].dataType.simpleString()
    return parts, dfs[0].sparkSession.createDataFrame(shares, f"__value {kind}, __from int, __parts int")


def gather_numbers(df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """``df`` with its INT columns ``numbers`` as one array, ``__numbers``, which is NULL if all of them are.

    In a shuffle or sort a row takes eight bytes for each column, but four for each
    INT of an array, and one array is copied and compared faster than many columns.
    """
    if not numbers:
        return df
    gathered = F.when(F.coalesce(*numbers).isNotNull(), F.array(*numbers))
    return df.select(*(c for c in df.columns if c not in numbers), gathered.alias(_NUMBERS))


def distinct_outer_merge(left: DataFrame, right: DataFrame, keys: Sequence[str],
                         prefer_right: str, left_if_present: str, near: str | None = None,
                         alike: str | None = None) -> DataFrame:
    """The distinct rows of ``full_outer_merge`` with these two shared columns, without a shuffle of merged rows.

    Merged rows can only be equal where one side's rows differ in nothing but a
    column that the other side overrides.  Each side is sorted for the join
    anyway; in that order every such row is marked, and pairs that would repeat
    another pair are left out as they are joined:

    * a right row that differs from an earlier one only in ``left_if_present``;
    * a left row that differs from an earlier one only in ``prefer_right``, if
      the right value is taken;
    * a pair that takes the left value where another right row brings the same.

    Rows with a NULL in a key match nothing, except that such rows of both sides
    without any value of their own are equal, and hence paired.

    With ``near``, one of the keys, each task merges rows of few neighbouring values
    of it, so that the result can be stored by that column without a further shuffle.

    With ``alike`` instead, a key whose rows resemble each other, those rows go to one
    task and are sorted by it before the shuffle, which compresses neighbours far
    better.  Both inputs are counted first.
    """
    if near and alike:
        raise ValueError("rows are dealt out either by near or by alike")
    shared = [*keys, left_if_present, prefer_right]
    numbers = [[f.name for f in df.schema if f.name not in shared and f.dataType == T.IntegerType()] for df in (left, right)]
    parts, shares = shares_by_value(near, left, right) if near else (0, None)
    if alike:
        most = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parts = max(2, min(most, math.ceil((left.count() + right.count()) / ALIKE_ROWS_PER_PART)))
    group = [_PLACE, _PART, _MATCH] if near or alike else [_PLACE, _MATCH]

    def placed(df: DataFrame, side: str) -> tuple[DataFrame, list[str]]:
        own = [c for c in df.columns if c not in shared]
        unmatchable = any_null(keys)
        has_own = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(side)) for c in own)) if own else F.lit(None).cast("string")
        alone = F.when(unmatchable, F.struct(F.col(left_if_present).alias("a"), F.col(prefer_right).alias("b"), has_own.alias("side")))
        # Structs compare field by field with NULLs equal.  The hash comes first, as numbers sort
        # fastest; it spreads rows that match nothing, and NULLs do not change it.
        place = F.when(unmatchable, F.hash(*shared, *own)).otherwise(F.hash(*keys))
        match = F.struct(*keys, alone.alias("alone"))
        if near:
            spread = F.when(unmatchable, F.hash(*shared)).otherwise(F.hash(*keys))
            part = F.coalesce(F.col("__from") + F.pmod(spread, F.col("__parts")), F.lit(0))
            df = df.join(F.broadcast(shares), F.col(near).eqNullSafe(F.col("__value")), "left").select(*df.columns, part.alias(_PART))
            return df.repartitionById(parts, F.col(_PART)).withColumns({_PLACE: place, _MATCH: match}), own
        if alike:
            spread = F.when(unmatchable, F.hash(*shared, *own)).otherwise(F.hash(alike))
            df = df.sortWithinPartitions(spread).withColumn(_PART, F.pmod(spread, F.lit(parts)))
            return df.repartitionById(parts, F.col(_PART)).withColumns({_PLACE: place, _MATCH: match}), own
        return df.repartition(place, match).withColumns({_PLACE: place, _MATCH: match}), own

    a, own = placed(gather_numbers(left, numbers[0]), "left")
    same = Window.partitionBy(*group, left_if_present, *own).orderBy(prefer_right)
    a = a.withColumns({"__first": F.row_number().over(same) == 1, "__before": F.lag(prefer_right).over(same)})
    a = a.where(F.col("__first") | ~F.col("__before").eqNullSafe(F.col(prefer_right))).drop("__before").alias("l")

    b, own = placed(gather_numbers(right, numbers[1]), "right")
    same = Window.partitionBy(*group, *own).orderBy(prefer_right, left_if_present)
    b = b.withColumns({
        "__first": (F.row_number().over(same) == 1) | ~F.lag(prefer_right).over(same).eqNullSafe(F.col(prefer_right)),
        "__before": F.lag(left_if_present).over(same),
        "__others": F.collect_set(prefer_right).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    b = b.where(F.col("__first") | ~F.col("__before").eqNullSafe(F.col(left_if_present))).drop("__before").alias("r")

    joined = a.join(b, [F.col(f"l.{c}") == F.col(f"r.{c}") for c in group], "full")
    l_value, r_value = F.col(f"l.{prefer_right}"), F.col(f"r.{prefer_right}")
    brought = F.coalesce(F.array_contains("r.__others", l_value), F.lit(False))
    one_sided = F.col(f"l.{_PLACE}").isNull() | F.col(f"r.{_PLACE}").isNull()
    joined = joined.where(one_sided | (F.col("r.__first") & F.when(r_value.isNull(), ~brought).otherwise(F.col("l.__first"))))

    def resolve(name: str) -> Column:
        if name == prefer_right:
            return case_fallback(r_value, l_value).alias(name)
        if name in shared:
            return F.when(F.col(f"l.{_PLACE}").isNotNull(), F.col(f"l.{name}")).otherwise(F.col(f"r.{name}")).alias(name)
        side, gathered = ("l", numbers[0]) if name in left.columns else ("r", numbers[1])
        value = F.col(f"{side}.{_NUMBERS}")[gathered.index(name)] if name in gathered else F.col(f"{side}.{name}")
        return value.alias(name)

    return joined.select(*(resolve(c) for c in dict.fromkeys([*left.columns, *right.columns])))


def left_only(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with no right row on the same keys (NULL keys never match).

    A left anti join: the right side contributes only its keys, so the
    shuffle carries four columns of it rather than the whole row.
    """
    return left.join(right.select(*keys), [left[k] == right[k] for k in keys], "left_anti")


def null_safe_row_match(left: DataFrame, right: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join whole rows: equal in every column by position, NULL equal to NULL.

    The join compares structs of each side's columns; Spark compares those field
    by field with NULL fields equal.  A hash of the row comes first, as numbers
    sort fastest.  Both are made where they are needed, so only the rows
    themselves are shuffled.  The right side's columns are paired with the left's
    by position and cast to the left's types.  ``how`` is a join kind; for
    ``left_semi`` and ``left_anti`` the left rows come back unchanged; for
    ``left`` they come back with ``__matched`` (true, or NULL without a match).
    """
    lcols = list(left.columns)
    if len(right.columns) < len(lcols):
        raise ValueError("right side has fewer columns than the left")
    names = [f"__{i}" for i in range(len(lcols))]
    marked = [] if how in ("left_semi", "left_anti") else [F.lit(True).alias("__matched")]
    held = right.select(*[F.col(r).cast(f.dataType).alias(n) for r, f, n in zip(right.columns, left.schema.fields, names)], *marked)
    same_hash = F.xxhash64(*(left[c] for c in lcols)) == F.xxhash64(*(held[n] for n in names))
    same_row = F.struct(*(left[c].alias(n) for c, n in zip(lcols, names))) == F.struct(*(held[n] for n in names))
    joined = left.join(held, same_hash & same_row, how)
    return joined.select(*(left[c] for c in lcols), *(["__matched"] if marked else []))
