"""Last year's partners for rows and flights that have none of exactly their key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.keys import split_part
from seatwise.operators.relational import full_outer_merge
from seatwise.plans.combine import current_side, prior_day_renamed
from seatwise.schema import KEY_DELIMITER, MATCH_KEY

_SUB_CLASS = [c for c in MATCH_KEY if c != "bod_dt"]


def current_with_nearest_prior_day(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Every current row with last year's measures from the latest prior-day snapshot up to its own date.

    All prior-day rows of that snapshot are partners, each giving a row; a row
    without any has NULL measures.  ``bod_dt_ly_day`` is the partners' date.

    The nearest date is found among the distinct dates of each sub-class, which a
    hot one has no more of than others.  Rows are then joined on that date, so no
    row ever meets the snapshots that are not its nearest.
    """
    a, b = current_side(current), prior_day_renamed(prior_day).drop("flt_date", "route")
    dates = a.select(*MATCH_KEY, F.lit(False).alias("held")).union(b.select(*MATCH_KEY, F.lit(True))).dropna()
    dates = dates.groupBy(*MATCH_KEY).agg(F.max("held").alias("held"))
    so_far = Window.partitionBy(*_SUB_CLASS).orderBy("bod_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = dates.select(*MATCH_KEY, F.max(F.when(F.col("held"), F.col("bod_dt"))).over(so_far).alias("bod_dt_ly_day"))
    dated = full_outer_merge(a, nearest, MATCH_KEY, how="left")
    joined = full_outer_merge(dated, b.withColumnRenamed("bod_dt", "bod_dt_ly_day"), [*_SUB_CLASS, "bod_dt_ly_day"], how="left")
    return joined.select(*a.columns, *(c for c in b.columns if c not in MATCH_KEY), "bod_dt_ly_day")


def minutes_of_day(time: str) -> Column:
    """Minutes since midnight of a time written HHMM, H:MM or HH:MM; NULL for any other text."""
    known = F.col(time).rlike(r"\A(([01][0-9]|2[0-3])[0-5][0-9]|([01]?[0-9]|2[0-3]):[0-5][0-9])\z")
    digits = F.replace(F.col(time), F.lit(":"), F.lit("")).try_cast("int")
    return F.when(known, F.floor(digits / 100) * 60 + digits % 100).cast("int")


def _flights(rows: DataFrame, time: str) -> DataFrame:
    """One row per flight, with its earliest time of day."""
    names = ("day", "number", "dep_ap", "arr_ap")
    fields = [split_part("key", KEY_DELIMITER, n + 1).alias(name) for n, name in enumerate(names)]
    flights = rows.select(*fields, minutes_of_day(time).alias("minutes")).where(" and ".join(f"{name} <> ''" for name in names))
    flights = flights.withColumn("flt_date", F.when(F.col("day").rlike(r"\A[0-9]{8}\z"), F.try_to_date("day", "yyyyMMdd")))
    return flights.where("flt_date is not null").groupBy("flt_date", "dep_ap", "arr_ap", "number").agg(F.min("minutes").alias("minutes"))


def renumbered_flights(current: DataFrame, prior_day: DataFrame) -> DataFrame:
    """Flights gone since last year paired with new ones of the same route and date, nearest times first.

    The pairs of a route and date are taken in the order of their time apart, then
    of the gone and the new flight's number; a pair counts if both flights are
    still free.  So no two flights would rather have each other.  A route's flights
    of one date, which four digits number, fit a row, in which they are paired.
    """
    new, gone = _flights(current, "std"), _flights(prior_day, "std_ly_day")
    flight = ["flt_date", "dep_ap", "arr_ap", "number"]
    route = flight[:3]

    def listed(flights: DataFrame, others: DataFrame, name: str) -> DataFrame:
        alone = flights.join(others.select(*flight), flight, "left_anti").where("minutes is not null")
        return alone.groupBy(*route).agg(F.collect_list(F.struct("number", "minutes")).alias(name))

    both = listed(new, gone, "new").join(listed(gone, new, "gone"), route)
    pairs = F.flatten(F.transform("gone", lambda g: F.transform("new", lambda n: F.struct(
        F.abs(n["minutes"] - g["minutes"]).alias("apart"), g["number"].alias("gone"), n["number"].alias("new"),
        g["minutes"].alias("gone_at"), n["minutes"].alias("new_at")))))

    def take(taken: Column, pair: Column) -> Column:
        used = F.exists(taken, lambda t: (t["gone"] == pair["gone"]) | (t["new"] == pair["new"]))
        return F.when(used, taken).otherwise(F.array_append(taken, pair))

    ordered = both.select(*route, F.array_sort(pairs).alias("pairs"))
    chosen = ordered.select(*route, F.explode(F.aggregate("pairs", F.slice("pairs", 1, 0), take)).alias("pair"))

    def written(minutes: str) -> Column:
        return F.format_string("%02d%02d", F.floor(F.col(minutes) / 60), F.col(minutes) % 60)

    return chosen.select(*route, F.col("pair.new").alias("ope_flt_no"), F.col("pair.gone").alias("ope_flt_no_ly_day"),
                         written("pair.new_at").alias("std"), written("pair.gone_at").alias("std_ly_day"),
                         (F.col("pair.new_at") - F.col("pair.gone_at")).alias("minutes_later"))
