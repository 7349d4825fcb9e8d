"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import materialize


def _smallest_below(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    nearest = _smallest_below(pairs).withColumnRenamed("high", "low")
    return pairs.join(nearest, "low", "left").select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = _smallest_below(pairs)
    moved = pairs.join(nearest, "high").where("low <> smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.union(nearest).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that is linked to a smaller one.

    ``links`` has two columns of one type that can be ordered.  Nodes that the
    result lacks are the smallest of their component or have no links; callers
    fall back to the node itself.  Links with a null end and links of a node to
    itself say nothing.  Each round is written to the shared scratch folder;
    rounds grow with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    pairs, before = materialize(pairs, spark, "links"), None
    while True:
        # The order of rows doesn't matter to this digest of the pairs.
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        pairs, before = materialize(_small_star(_large_star(pairs)), spark, "links"), state
