"""The nightly run: from the two inventory tables to a report of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.keys import malformed_key
from seatwise.plans.combine import yoy_combine
from seatwise.plans.quality import CURRENT_TABLE, PRIOR_DAY_TABLE
from seatwise.schema import CURRENT_SCHEMA, PRIOR_DAY_SCHEMA
from seatwise.sinks.history import DatedHistory

# Quarantined rows: the table they came from and all columns of either table.
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())] + CURRENT_SCHEMA.fields
    + [f for f in PRIOR_DAY_SCHEMA.fields if f.name not in CURRENT_SCHEMA.fieldNames()])

_COUNTS = ("current_rows", "prior_day_rows", "quarantined_rows", "removed_rows", "loaded_rows", "target_rows")


def nightly_run(spark: SparkSession, current: DataFrame, prior_day: DataFrame, target: DatedHistory,
                quarantine_folder: str) -> DataFrame:
    """Set undecodable keys aside, merge the rest, replace its dates in ``target`` and report per date.

    Rows whose key does not decode go to the quarantine table, a ``DatedHistory``
    of its own; rows without a key take part in the merge.  Quarantine and target
    replace by date, so a rerun leaves both as they were.  The report has one row
    per snapshot date (NULL being one) of the inputs or the earlier target, and
    counts repeats.
    """
    current, prior_day = current.select(*CURRENT_SCHEMA.fieldNames()), prior_day.select(*PRIOR_DAY_SCHEMA.fieldNames())
    undecodable = F.coalesce(malformed_key("key"), F.lit(False))
    aside = (current.where(undecodable).withColumn("table_name", F.lit(CURRENT_TABLE)).unionByName(
        prior_day.where(undecodable).withColumn("table_name", F.lit(PRIOR_DAY_TABLE)), allowMissingColumns=True))
    input_dates = [r.bod_dt for r in current.select("bod_dt").union(prior_day.select("bod_dt")).distinct().collect()]
    quarantine = DatedHistory(spark, quarantine_folder, QUARANTINE_SCHEMA)
    quarantined = quarantine.replace_dates(aside.select(*QUARANTINE_SCHEMA.fieldNames()), also=input_dates)

    earlier = target.read()
    combined = yoy_combine(current.where(~undecodable), prior_day.where(~undecodable), by_date=True)
    loaded = target.replace_dates(combined, together=True)

    def per_date(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bod_dt").agg(F.count(F.lit(1)).alias(name))

    counts = per_date(current, "current_rows")
    for rows, name in ((prior_day, "prior_day_rows"), (quarantined, "quarantined_rows"),
                       (earlier, "earlier_rows"), (loaded, "loaded_rows")):
        counts = counts.unionByName(per_date(rows, name), allowMissingColumns=True)
    sums = counts.groupBy("bod_dt").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:]))
    removed = F.when(F.col("loaded_rows") > 0, F.col("earlier_rows")).otherwise(0)
    return (sums.withColumn("removed_rows", removed)
            .withColumn("target_rows", F.col("earlier_rows") - F.col("removed_rows") + F.col("loaded_rows"))
            .select("bod_dt", *_COUNTS))
