"""A reading order that mixes sources to target weights.

Each source is cut into blocks of equal size.  Block j of a source with weight
w (of a total of 1) may be read from slot floor((j - 1) / w) and has to be read
before slot ceil(j / w).  Reading the released block with the earliest deadline
in every slot meets all deadlines, so after any number of slots each source is
less than one block away from its share.

Release times and deadlines are whole-number arithmetic on the exact weights,
so no rounding adds up however long the run is.  The schedule handles blocks,
not documents: one row for every ``BLOCK_CHARS`` characters.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.session import materialize

#: Characters of a block.
BLOCK_CHARS = 100_000
#: Rows of one source that are numbered in one task.
RUN_ROWS = 2_000
#: Slots that are held in memory and written at once.
BATCH_SLOTS = 1_000_000


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight`` in proportion to a power of the source's size; below 1 it favours small sources."""
    return sizes.select("source", F.pow(F.greatest("size", F.lit(1)), F.lit(power)).alias("weight"))


def block_order(weights: list[float], n_blocks: list[int]) -> Iterator[tuple[int, int]]:
    """The source (by its place in the lists) and number of the block in each slot.

    Equal deadlines go to the first source.  Once a source has run out, slots
    for which no block is released take the one that is released next.
    """
    exact = [Fraction(w) for w in weights]
    scale = max((w.denominator for w in exact), default=1)  # denominators of floats are powers of two
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    waiting = [(0, i, 0) for i, n in enumerate(n_blocks) if n]
    ready: list[tuple[int, int, int]] = []
    for slot in range(sum(n_blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[i]), i, block))
        _, i, block = heapq.heappop(ready)
        yield i, block
        if block + 1 < n_blocks[i]:
            heapq.heappush(waiting, ((block + 1) * total // parts[i], i, block + 1))


def slots_on_target(weights: list[float], n_blocks: list[int]) -> int:
    """The number of slots before the first source lacks a block that its weight asks for."""
    total = sum(map(Fraction, weights))
    return min((int(n * total // Fraction(w)) for w, n in zip(weights, n_blocks, strict=True)), default=0)


def _schedule(sources: list[Row]) -> Iterator[pa.Table]:
    """The block in each slot, in parts of bounded size."""
    sources = sorted(sources, key=lambda row: row["source"])
    weighted = [row for row in sources if row["weight"] > 0]
    slot = 0
    for part in (weighted, [row for row in sources if not row["weight"] > 0]):
        weights, n_blocks = [row["weight"] if part is weighted else 1.0 for row in part], [row["n_blocks"] for row in part]
        on_target = slots_on_target(weights, n_blocks) if part is weighted or not weighted else 0
        order = block_order(weights, n_blocks)
        while chunk := [x for _, x in zip(range(BATCH_SLOTS), order)]:
            slots = range(slot, slot + len(chunk))
            yield pa.Table.from_arrays(
                [pa.array([part[i]["source"] for i, _ in chunk], pa.string()), pa.array([block for _, block in chunk], pa.int64()),
                 pa.array(slots, pa.int64()), pa.array([x < on_target for x in slots], pa.bool_())], names=["source", "block", "slot", "on_target"])
            slot += len(chunk)


def mix_sources(spark: SparkSession, documents: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``source``, ``n_chars``, ``block``, ``slot`` and ``on_target`` of every row.

    Reading documents by ``slot``, then ``doc_id``, mixes the sources to
    ``weights`` (``source``, ``weight``; by default the square root of their
    size).  Within a source, documents come in an order given by a hash of their
    ids.  ``on_target`` is true for slots before the first source runs out,
    where the weights hold; later slots go to the sources that are left.  A
    document belongs to the block in which it starts.  Null texts count as
    empty and null sources as one source named ``''``; sources without a
    positive weight are read after all others, or in equal parts if no source
    has one.  Repeated rows keep a place each.
    """
    source, size = F.coalesce(F.col("source").cast("string"), F.lit("")), F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long")
    rows = materialize(documents.select("doc_id", source.alias("source"), size.alias("n_chars")), spark, "mix-rows")
    sizes = materialize(rows.groupBy("source").agg(F.sum("n_chars").alias("size"), F.count("*").alias("n_rows")), spark, "mix-sizes")
    if weights is None:
        weights = tempered_weights(sizes)
    else:
        given = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        weights = sizes.select("source").join(given, "source", "left").select("source", F.coalesce("weight", F.lit(0.0)).alias("weight"))

    # Rows are numbered inside runs of a source, then shifted by what earlier runs hold.
    place = F.xxhash64("doc_id", "source")
    runs = F.greatest(F.lit(1), F.ceil(F.col("n_rows") / RUN_ROWS))
    rows = rows.join(sizes, "source").withColumn("place", place).withColumn("run", F.floor((place / F.lit(2.0**64) + 0.5) * runs))
    by_run = Window.partitionBy("source", "run").orderBy("place", "doc_id", "n_chars").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("source", "run").agg(F.sum("n_chars").alias("held"))
              .withColumn("offset", F.coalesce(F.sum("held").over(Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select("source", "run", "offset"))
    start = F.col("offset") + F.coalesce(F.sum("n_chars").over(by_run), F.lit(0))
    # Empty documents at the very end of a source belong to its last block.
    n_blocks = F.ceil(F.greatest("size", F.lit(1)) / block_chars)
    blocks = rows.join(before, ["source", "run"]).withColumn("block", F.least(F.floor(start / block_chars), n_blocks - 1))

    sources = sizes.join(weights, "source").select("source", "weight", n_blocks.alias("n_blocks"))
    schedule = spark.createDataFrame([], "source string, block long, slot long, on_target boolean")
    for part in _schedule(sources.collect()):
        schedule = schedule.union(materialize(spark.createDataFrame(part), spark, "mix-schedule"))
    return blocks.join(schedule, ["source", "block"]).select("doc_id", "source", "n_chars", "block", "slot", "on_target")
