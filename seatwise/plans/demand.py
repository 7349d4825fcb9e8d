"""Demand behind reservations that a booking limit cut off."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.keys import split_part
from seatwise.schema import KEY_DELIMITER, MATCH_KEY


def _mean_at_least(least: int, mean: float) -> float:
    """The mean of a Poisson number known to be ``least`` or more."""
    if least <= 0:
        return mean
    # The probabilities of least, least + 1, ... as multiples of the first one.
    total = weighted = 0.0
    term, k = 1.0, least
    while term > 1e-17 * total or k < mean:
        total, weighted, k = total + term, weighted + term * k, k + 1
        term *= mean / k
        if total > 1e200:
            total, weighted, term = total / 1e200, weighted / 1e200, term / 1e200
    return weighted / total


def poisson_mean(known_sum: int, n: int, limits: list[tuple[int, int]]) -> float:
    """The likeliest mean of ``n`` Poisson numbers, of which some are only known to reach a limit.

    ``known_sum`` adds up the others, of which there must be one; ``limits`` has
    each limit with how many numbers reached it.  At the likeliest mean, the
    numbers' expected sum equals that many times the mean, which is found by halving.
    """
    def excess(mean: float) -> float:
        return (known_sum + sum(times * _mean_at_least(limit, mean) for limit, times in limits)) / n - mean

    low = (known_sum + sum(limit * times for limit, times in limits)) / n
    if not low:
        return 0.0
    high = low
    while excess(high) > 0:
        high = 2 * high
    while high - low > 1e-12 * high and low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if excess(middle) > 0 else (low, middle)
    return (low + high) / 2


def hidden_demand(current: DataFrame) -> DataFrame:
    """Mean reservations and estimated mean demand per airport pair and booking class on departure day.

    An observation whose reservations reach the booking limit only says that demand
    was at least that high.  ``mean_demand`` is NULL where all are of this kind.
    Observations are counted by their value first, so a group's estimate needs only
    its distinct reservations, however many flights it has.
    """
    observed = current.where((F.col("snap_shot_flg") == "Y") & F.col("max").isNotNull() & (F.col("num_of_sub_reved") >= 0))
    observed = observed.select(*MATCH_KEY, "num_of_sub_reved", "max").distinct()
    group = [split_part("key", KEY_DELIMITER, 3).alias("dep_ap"), split_part("key", KEY_DELIMITER, 4).alias("arr_ap"), F.col("bkg_cls_cd")]
    limited = F.col("num_of_sub_reved") >= F.col("max")
    values = observed.select(*group, F.col("num_of_sub_reved").alias("value"), limited.alias("limited")).groupBy(
        "dep_ap", "arr_ap", "bkg_cls_cd", "value", "limited").agg(F.count("*").alias("times"))
    at_limit = F.when(F.col("limited"), F.struct("value", "times"))
    groups = values.groupBy("dep_ap", "arr_ap", "bkg_cls_cd").agg(
        F.sum("times").alias("snapshots"), F.sum(F.when(F.col("limited"), F.col("times")).otherwise(0)).alias("at_limit"),
        F.sum(F.col("value") * F.col("times")).alias("total"),
        F.coalesce(F.sum(F.when(~F.col("limited"), F.col("value") * F.col("times"))), F.lit(0)).alias("known"), F.collect_list(at_limit).alias("limits"))

    @F.pandas_udf("double")
    def likeliest(known: pd.Series, n: pd.Series, limits: pd.Series) -> pd.Series:
        return pd.Series([poisson_mean(int(k), int(m), [(x["value"], x["times"]) for x in at]) for k, m, at in zip(known, n, limits)])

    mean = F.col("total") / F.col("snapshots")
    estimated = groups.withColumn("likeliest", likeliest("known", "snapshots", "limits"))
    demand = F.when(F.col("at_limit") == 0, mean).when(F.col("at_limit") < F.col("snapshots"), F.greatest(mean, "likeliest"))
    return estimated.select("dep_ap", "arr_ap", "bkg_cls_cd", "snapshots", "at_limit", mean.alias("mean_reved"), demand.alias("mean_demand"))
