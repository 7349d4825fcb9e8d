"""Lasting changes in how far a route's reservations run ahead of last year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DATES = 7
#: Costs that differ by less than this share of the whole count as equal.
_EQUAL = 1e-9


def periods(values: np.ndarray, least: int = LEAST_DATES) -> list[int]:
    """Where each period of a series starts, the first at 0.

    The cut is the one of least cost: the squared distances of the values to their
    period's mean, and for each period 2 * v * ln(n), v being half the mean squared
    step between neighbours.  Among equals, fewer periods and then earlier breaks
    win.  Series too short for two periods of ``least`` values stay whole.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty = np.mean(np.diff(centred)**2) * np.log(n)
    # From the last value back: the best cut of what follows, for every place a period may start.
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        whole = squares[ends] - squares[start] - (sums[ends] - sums[start])**2 / (ends - start) + penalty + cost[ends]
        equal = ends[whole <= whole.min() + _EQUAL * (squares[n] + penalty)]
        best = equal[np.argmin(count[equal])]
        cost[start], count[start], following[start] = whole[best - ends[0]], count[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def pace_breaks(yoy: DataFrame) -> DataFrame:
    """The periods of each airport pair in which it was about equally far ahead of last year.

    A series has one value per snapshot date: this year's reservations less those
    of the same weekday last year, over the rows that have both.  Rows are added up
    per date first, so a task gets one number per date of a route, however busy.
    """
    known = yoy.where("bod_dt is not null and num_of_sub_reved is not null and num_of_sub_reved_ly_day is not null")
    ahead = F.col("num_of_sub_reved").cast("long") - F.col("num_of_sub_reved_ly_day")
    per_date = known.groupBy("dep_ap", "arr_ap", "bod_dt").agg(F.sum(ahead).alias("ahead"))
    series = per_date.groupBy("dep_ap", "arr_ap").agg(F.array_sort(F.collect_list(F.struct("bod_dt", "ahead"))).alias("series"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [periods(np.array([x["ahead"] for x in one], float)) for one in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.list_(pa.int32()))], names=[*batch.schema.names, "starts"])

    found = series.mapInArrow(cut, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in series.schema)}, starts array<int>")
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("series")))
    spans = found.select("dep_ap", "arr_ap", "series", F.explode(F.arrays_zip("starts", ends.alias("ends"))).alias("span"))
    period = spans.select("dep_ap", "arr_ap", F.slice("series", F.col("span.starts") + 1, F.col("span.ends") - F.col("span.starts")).alias("p"))
    total = F.aggregate("p", F.lit(0).cast("long"), lambda s, x: s + x["ahead"])
    return period.select("dep_ap", "arr_ap", F.element_at("p", 1)["bod_dt"].alias("first_bod_dt"), F.element_at("p", -1)["bod_dt"].alias("last_bod_dt"),
                         F.size("p").cast("long").alias("snapshots"), (total / F.size("p")).alias("mean_ahead"))
