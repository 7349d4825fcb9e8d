"""Reports over the year-over-year table: totals, row counts and approximations.

All are grouped aggregates over the merged rows.  Spark computes a partial
aggregate in every map task before the shuffle, so a route or airport pair
that holds a large share of all rows (such as a hub shuttle) sends one row
per task, not its rows, across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.keys import split_part
from seatwise.operators.relational import full_outer_merge
from seatwise.plans.combine import yoy_combine
from seatwise.schema import CURRENT_COLUMNS, KEY_DELIMITER, MATCH_KEY, PRIOR_DAY_COLUMNS

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# reported count well inside 5% of the exact value.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000

# Column endings of this year, the same date and the same weekday last year.
_PERIODS = ("", "_ly_dt", "_ly_day")
_PERIOD_SUMS = (("num_of_sub_reved", "sub_reved"), ("num_of_sub_reved_ly_dt", "sub_reved_ly_dt"),
                ("num_of_sub_reved_ly_day", "sub_reved_ly_day"))


def _sums(pairs) -> list:
    return [F.sum(F.col(src).cast("bigint")).alias(dst) for src, dst in pairs]


def rows_per_flight_date(with_sides: DataFrame) -> DataFrame:
    """Output rows per flight date, split by the sides that produced them.

    A row several pairs produce counts once: as matched if any pair was
    matched, else as current-only if any pair had a current row.
    """
    matched = F.col("matched")
    cur_only = ~matched & F.col("has_current")
    prior_only = ~matched & ~F.col("has_current")
    return with_sides.groupBy("flt_date").agg(
        F.count_if(matched).alias("matched_rows"),
        F.count_if(cur_only).alias("current_only_rows"),
        F.count_if(prior_only).alias("prior_only_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def route_source_counts(with_sides: DataFrame) -> DataFrame:
    """Output rows by where their route came from: prior-day, current, or none."""
    src = F.col("route_source")
    counts = with_sides.agg(F.count_if(src == 1).alias("prior"),
                            F.count_if(src == 2).alias("current"),
                            F.count_if(src == 3).alias("none"))
    return counts.select(F.expr("stack(3, 'prior', prior, 'current', current, 'none', none) "
                                "AS (source, rows)"))


def flight_totals(yoy: DataFrame) -> DataFrame:
    """Reservations of the three periods per flight compartment and snapshot date."""
    return yoy.groupBy("key", "bod_dt").agg(*_sums(_PERIOD_SUMS),
                                            F.count(F.lit(1)).alias("classes"))


def class_totals(yoy: DataFrame) -> DataFrame:
    """Reservations of the three periods per booking class and snapshot date."""
    return yoy.groupBy("bkg_cls_cd", "bod_dt").agg(*_sums(_PERIOD_SUMS))


def route_seat_km(yoy: DataFrame) -> DataFrame:
    """Seat-kilometres and saleable seats of the three periods per route and flight date."""
    cols = ("seat_km", "seat_km_ly_dt", "seat_km_ly_day",
            "sales_seat", "sales_seat_ly_dt", "sales_seat_ly_day")
    return yoy.groupBy("route", "flt_date").agg(*_sums((c, c) for c in cols))


def airport_pair_totals(yoy: DataFrame) -> DataFrame:
    """Reservations of the three periods per departure and arrival airport."""
    return yoy.groupBy("dep_ap", "arr_ap").agg(*_sums(_PERIOD_SUMS),
                                               F.count(F.lit(1)).alias("rows"))


def distinct_flights_approx(yoy: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct flight compartments (keys) per snapshot date.

    A HyperLogLog++ sketch per date is merged across tasks, so no task ever
    holds the distinct keys of a date.
    """
    return (yoy.where(F.col("bod_dt").isNotNull())
            .groupBy("bod_dt").agg(F.approx_count_distinct("key", rsd).alias("flights")))


def sub_reved_quantiles_approx(yoy: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of this year's and same-day-last-year reservations
    per booking class, from mergeable quantile sketches."""
    q = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = (yoy.where(F.col("bkg_cls_cd").isNotNull()).groupBy("bkg_cls_cd").agg(
        F.percentile_approx("num_of_sub_reved", q, accuracy).alias("cur"),
        F.percentile_approx("num_of_sub_reved_ly_day", q, accuracy).alias("ly")))
    return agg.select(
        "bkg_cls_cd",
        *[F.col("cur")[i].alias(f"cur_{n}") for i, n in enumerate(("p25", "p50", "p75"))],
        *[F.col("ly")[i].alias(f"ly_day_{n}") for i, n in enumerate(("p25", "p50", "p75"))],
    )


def on_airport_pair(df: DataFrame, dep: str, arr: str) -> DataFrame:
    """Rows whose key names the given departure and arrival airports exactly."""
    return df.where((split_part("key", KEY_DELIMITER, 3) == F.lit(dep))
                    & (split_part("key", KEY_DELIMITER, 4) == F.lit(arr)))


def airport_pair_yoy(current: DataFrame, prior_day: DataFrame, dep: str, arr: str) -> DataFrame:
    """The year-over-year rows of one airport pair.

    A merged row's key is the key of each row that produced it, so the
    airport filter is applied to both inputs before the join: the merge then
    reads and shuffles only that route's rows.
    """
    return yoy_combine(on_airport_pair(current, dep, arr), on_airport_pair(prior_day, dep, arr))


def latest_snapshot(current: DataFrame) -> DataFrame:
    """The rows of each (key, class, sub-class) taken on its latest snapshot date.

    The latest date per group is a partial aggregate; the rows are reduced to
    their distinct reported values before they are joined back to it, so
    neither step gathers a group's rows in one task.
    """
    group = ["key", "bkg_cls_cd", "sub_cls_cd"]
    cols = group + ["bod_dt", "flt_date", "num_of_sub_reved", "snap_shot_flg"]
    rows = current.where(F.col("bod_dt").isNotNull()).select(*cols).distinct()
    latest = rows.groupBy(*group).agg(F.max("bod_dt").alias("__latest"))
    cond = [rows[c].eqNullSafe(latest[c]) for c in group] + [rows["bod_dt"] == latest["__latest"]]
    return rows.join(latest, cond, "left_semi")



def booking_curve(yoy: DataFrame) -> DataFrame:
    """Reservations of the three periods by days before departure.

    ``days_before_departure`` is the flight date minus the snapshot date
    (negative for corrections taken after departure); rows lacking either
    date form the NULL group.  Comparing the curves shows whether this year's
    bookings come in earlier or later than last year's.
    """
    dbd = F.datediff(F.col("flt_date"), F.col("bod_dt")).alias("days_before_departure")
    return yoy.groupBy(dbd).agg(*_sums(_PERIOD_SUMS), F.count(F.lit(1)).alias("rows"))


def load_factor_by_route(yoy: DataFrame) -> DataFrame:
    """Reservations over saleable seats per route and flight date, for the three periods.

    A row's saleable seats are those of its whole flight compartment, so they
    count once per compartment and snapshot.  A factor is NULL without
    reservations or seats, and when the seats are 0.
    """
    per_snapshot = yoy.groupBy("route", "flt_date", "key", "bod_dt").agg(
        *_sums(_PERIOD_SUMS), *(F.max(f"sales_seat{p}").alias(f"seats{p}") for p in _PERIODS))
    names = [f"{what}{p}" for what in ("sub_reved", "seats") for p in _PERIODS]
    totals = per_snapshot.groupBy("route", "flt_date").agg(*_sums([(n, n) for n in names]))
    return totals.select("*", *((F.col(f"sub_reved{p}") / F.nullif(F.col(f"seats{p}"), F.lit(0))).alias(f"load_factor{p}")
                                for p in _PERIODS))


def schedule_changes(yoy: DataFrame) -> DataFrame:
    """Departure times, arrival times and aircraft that differ from the same weekday last year.

    Times compare as ``HHMM``, however they are written.  One row per distinct
    change of a flight, with the first and last snapshot that shows it.
    """
    def hhmm(column: str) -> Column:
        c = F.col(column)
        return F.when(c.rlike(r"\A[0-9]{1,2}:[0-9]{2}\z"), F.lpad(F.replace(c, F.lit(":"), F.lit("")), 4, "0")).otherwise(c)

    items = [("std", hhmm("std_ly_day"), hhmm("std")), ("sta", hhmm("sta_ly_day"), hhmm("sta")),
             ("eqp_cd", F.col("eqp_cd_ly_day"), F.col("eqp_cd"))]
    pairs = F.array(*(F.struct(F.lit(name).alias("item"), last.alias("last_year"), this.alias("this_year"))
                      for name, last, this in items))
    flight = ["flt_date", "ope_flt_no", "dep_ap", "arr_ap"]
    changes = (yoy.select(*flight, "bod_dt", F.explode(F.filter(pairs, lambda x: x["last_year"] != x["this_year"])).alias("change"))
               .select(*flight, "change.*", "bod_dt"))
    return changes.groupBy(*flight, "item", "last_year", "this_year").agg(
        F.min("bod_dt").alias("first_bod_dt"), F.max("bod_dt").alias("last_bod_dt"))


def _key_date() -> Column:
    """The real date that starts the key, else NULL."""
    return F.when(F.col("key").rlike(r"\A[0-9]{8}:"), F.try_to_date(F.substring("key", 1, 8), "yyyyMMdd"))


def _flown(yoy: DataFrame) -> DataFrame:
    """Rows of flights with a date that hold a value of this year."""
    measures = [c.removesuffix("_ly_day") for c in PRIOR_DAY_COLUMNS if c.endswith("_ly_day") or c == "num_of_sub_reved"]
    return yoy.where(_key_date().isNotNull() & F.coalesce(*(F.col(m).cast("string") for m in measures)).isNotNull())


def current_next_year(current: DataFrame, yoy: DataFrame) -> DataFrame:
    """The current table with its same-date-last-year columns taken from the target's flights of a year before.

    A flight's key and snapshot dates move to the same calendar date a year later;
    flights of 29 February have none.  Rows match as in the merge; several earlier
    rows of a match key give a row each, none leaves the columns NULL.
    """
    before, after = _key_date(), F.add_months(_key_date(), 12)
    moved = _flown(yoy).where(~F.date_format(before, "MMdd").eqNullSafe("0229")).select(
        F.concat(F.date_format(after, "yyyyMMdd"), F.expr("substring(key, 9)")).alias("key"),
        F.date_add("bod_dt", F.date_diff(after, before)).alias("bod_dt"), "bkg_cls_cd", "sub_cls_cd",
        *(F.col(c.removesuffix("_ly_dt")).alias(c) for c in CURRENT_COLUMNS if c.endswith("_ly_dt"))).distinct()
    bare = current.select(*(c for c in CURRENT_COLUMNS if not c.endswith("_ly_dt")))
    return full_outer_merge(bare, moved, MATCH_KEY, how="left").select(*CURRENT_COLUMNS)


def prior_day_next_year(yoy: DataFrame) -> DataFrame:
    """This year's flights as the same-weekday-last-year table of the next annual cycle.

    Dates move 52 weeks ahead, also the one that starts the key; the rest of the
    key stays, malformed or not.  Rows whose key does not start with a real date,
    or that hold no value of this year, are left out; repeated rows are kept once.
    """
    weeks = 7 * 52
    special = {
        "key": F.concat(F.date_format(F.date_add(_key_date(), weeks), "yyyyMMdd"), F.expr("substring(key, 9)")),
        "bod_dt": F.date_add("bod_dt", weeks),
        "flt_date": F.date_add("flt_date", weeks),
    }
    sources = {c: c.removesuffix("_ly_day") for c in PRIOR_DAY_COLUMNS}
    return _flown(yoy).select(*(special.get(c, F.col(source)).alias(c) for c, source in sources.items())).distinct()
