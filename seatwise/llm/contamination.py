"""Benchmark passages inside documents, found by Wu-Manber search over words.

Every run of ``WINDOW`` words of a benchmark item is a pattern.  A cursor on
each stretch of text looks up the block of words it stands on.  A block that no
pattern holds lets the cursor skip almost a whole window; a block that ends
patterns selects those, and their words are compared with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta
from seatwise.session import materialize

WINDOW, BLOCK = 13, 3
#: Bytes of benchmark text that are searched for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Word positions that one cursor walks.
STRETCH = 256


@dataclass
class Patterns:
    """The patterns of one length: where they start in ``words`` and whose they are, ordered by last block."""

    length: int
    block: int
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    suffixes: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray

    @classmethod
    def build(cls, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray) -> Patterns:
        block = min(BLOCK, length)
        hashes = ta.window_hashes(words, block)
        places = length - block  # of the last block inside a pattern
        suffixes = hashes[starts + places]
        order = np.argsort(suffixes, kind="stable")
        every = np.concatenate([hashes[starts + j] for j in range(places + 1)])
        shift = np.repeat(places - np.arange(places + 1), len(starts))
        by_block = np.lexsort((shift, every))
        blocks, first = np.unique(every[by_block], return_index=True)
        return cls(length, block, words, starts[order], items[order], suffixes[order], blocks, shift[by_block][first])

    def find(self, text_words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns start in the texts, and their items."""
        none = np.zeros(0, np.int64)
        last_start = first[1:] - self.length
        texts = np.flatnonzero(last_start >= first[:-1])
        if not len(texts) or not len(self.starts):
            return none, none
        stretches = (last_start[texts] - first[texts]) // STRETCH + 1
        at = np.repeat(first[texts] - STRETCH * (np.cumsum(stretches) - stretches), stretches) + STRETCH * np.arange(int(stretches.sum()))
        stop = np.minimum(at + STRETCH, np.repeat(last_start[texts] + 1, stretches))
        hashes, found = ta.window_hashes(text_words, self.block), []
        while len(at):
            seen = hashes[at + self.length - self.block]
            place = np.minimum(np.searchsorted(self.blocks, seen), len(self.blocks) - 1)
            shift = np.where(self.blocks[place] == seen, self.shifts[place], self.length - self.block + 1)
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        at = np.concatenate(found)
        return self._confirmed(text_words, at, hashes[at + self.length - self.block])

    def _confirmed(self, text_words: np.ndarray, at: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.suffixes, suffix), np.searchsorted(self.suffixes, suffix, "right")
        count = high - low
        pattern = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
        at = np.repeat(at, count)
        for j in range(self.length):
            same = text_words[at + j] == self.words[self.starts[pattern] + j]
            at, pattern = at[same], pattern[same]
        return at, self.items[pattern]


@dataclass
class Benchmark:
    """The patterns of some benchmark items, by length, and the items' ids."""

    ids: list[str | None]
    patterns: list[Patterns]

    @classmethod
    def build(cls, ids: list[str | None], texts: pa.ChunkedArray, window: int = WINDOW) -> Benchmark:
        patterns = []
        for row, _, data, offsets in ta.text_chunks(texts, PASS_BYTES * 4):
            words = ta.split_words(ta.LOWER[data], offsets, ta.ALNUM)
            lengths = np.minimum(words.counts, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                windows = np.where(lengths == length, words.counts - length + 1, 0)
                starts = np.arange(int(windows.sum())) + np.repeat(words.first[:-1] - (np.cumsum(windows) - windows), windows)
                patterns.append(Patterns.build(length, words.hashes(), starts, row + np.repeat(np.arange(len(lengths)), windows)))
        return cls(ids, patterns)


_RESULT = "n_words long, hit_starts array<int>, hit_ends array<int>, items array<string>"


def _search(benchmark, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = benchmark.value
        for batch in batches:
            for row, end, data, offsets in ta.text_chunks(batch["text"]):
                words = ta.split_words(ta.LOWER[data], offsets, ta.ALNUM)
                hashes, part = words.hashes(), batch.slice(row, end - row)
                found = [(p.length, *p.find(hashes, words.first)) for p in known.patterns]
                hit = np.zeros(len(hashes) + 1, bool)
                items: list[set[str]] = [set(x or ()) for x in part["items"].to_pylist()]
                for text, (starts, ends) in enumerate(zip(part["hit_starts"].to_pylist(), part["hit_ends"].to_pylist(), strict=True)):
                    for a, b in zip(starts or (), ends or (), strict=True):  # found by earlier passes
                        hit[words.first[text] + a:words.first[text] + b] = True
                for length, starts, owners in found:
                    hit[:-1] |= ta.covered_words(starts, length, len(hashes))
                    texts = np.searchsorted(words.first, starts, "right") - 1
                    for text, item in np.unique(np.stack([texts, owners]), axis=1).T.tolist():
                        if known.ids[item] is not None:
                            items[text].add(known.ids[item])
                starts, ends = [], []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    change = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]])))
                    starts.append(change[::2])
                    ends.append(change[1::2])
                columns = [part["doc_id"], *([part["text"]] if keep_text else []), pa.array(words.counts), pa.array(starts, pa.list_(pa.int32())),
                           pa.array(ends, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *(["text"] if keep_text else []), "n_words", "hit_starts", "hit_ends", "items"])
    return search_batches


def find_benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where each document repeats a benchmark item, as runs of its words.

    Returns ``doc_id``, ``n_words``, the runs ``hit_starts`` to ``hit_ends``
    (word indexes, end excluded), ``n_hit`` (words in them), ``items`` (ids of
    the items found, as sorted strings) and ``contaminated``: whether hits are
    at least a twentieth of the words.  Words are runs of letters, digits and
    non-ASCII characters in lower case.  An item of fewer than 13 words is
    searched for whole, one without words never occurs.  Null texts have no
    words; items without an id count as hits but are not listed; repeated rows
    are judged each.

    Items are sent to all tasks in passes of bounded size, so a benchmark
    larger than that costs further passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    doc_id = F.col("doc_id")
    rows = documents.select(doc_id, F.col("text").cast("string").alias("text"), F.lit(None).cast("array<int>").alias("hit_starts"),
                            F.lit(None).cast("array<int>").alias("hit_ends"), F.lit(None).cast("array<string>").alias("items"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    for i in range(passes):
        known = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        shared = spark.sparkContext.broadcast(Benchmark.build(known["item_id"].to_pylist(), known["text"]))
        last = i == passes - 1
        rows = rows.mapInArrow(_search(shared, not last), f"doc_id {id_type}, " + ("" if last else "text string, ") + _RESULT)
        if not last:
            rows = materialize(rows, spark, "passages")
    n_hit = F.aggregate(F.zip_with("hit_starts", "hit_ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda total, n: total + n)
    return (rows.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
