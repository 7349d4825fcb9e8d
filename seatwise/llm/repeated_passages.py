"""Removal of passages that an earlier document already holds.

A window of ``WINDOW`` words that also starts in a document with a smaller id
is removed.  Hashing every window of the corpus would shuffle a row per word,
so documents are first compared by anchors: shorter windows that start only
where the word's index modulo ``PERIOD`` is in a difference cover.  For any two
places there is an offset below ``PERIOD`` that takes both to such an index,
and an anchor at that offset still ends inside the full window; two equal
windows therefore always share an anchor.  Only windows around shared anchors
are then extended to full length and compared.

Documents are dealt into blocks of bounded size, and a block sends each anchor
or window once however many of its documents hold it.  A passage found in every
document thus costs a row per block, not per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta

WINDOW = 50
#: Every remainder modulo 31 is the difference of two of these.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Bytes of text in a block, and the blocks that even a small corpus is dealt into.
BLOCK_BYTES, LEAST_BLOCKS = 8 << 20, 64
#: The place in the order of documents without an id.
LAST_ID = 2**63 - 1


def _hash_column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _block_windows(table: pa.Table, size: int):
    """Per run of texts: first row, words, hashes, starts of the full windows and their hashes."""
    for row, _, data, offsets in ta.text_chunks(table["text"]):
        words = ta.split_words(data, offsets)
        hashes = words.hashes()
        at = np.flatnonzero(ta.window_starts(words.first, size, len(hashes))) if len(hashes) else np.zeros(0, np.int64)
        yield row, words, hashes, at


def _anchor_places(words: ta.Words, period: int, cover: tuple[int, ...], anchor: int) -> np.ndarray:
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64)
    index = np.arange(n) - np.repeat(words.first[:-1], words.counts)
    return np.flatnonzero(np.isin(index % period, cover) & ta.window_starts(words.first, anchor, n))


def _anchors(table: pa.Table, window: int, period: int, cover: tuple[int, ...]) -> pa.Table:
    size, found = window - period + 1, [np.zeros(0, np.uint64)]
    for _, words, hashes, at in _block_windows(table, window):
        places = _anchor_places(words, period, cover, size)
        long_enough = words.counts[np.searchsorted(words.first, places, "right") - 1] >= window
        found.append(ta.window_hashes(hashes, size)[places[long_enough]])
    found = np.unique(np.concatenate(found))
    return pa.table({"block": pa.array(np.full(len(found), table["block"][0].as_py(), np.int64)), "anchor": _hash_column(found)})


def _extended(table: pa.Table, shared: pa.Table, window: int, period: int, cover: tuple[int, ...]) -> pa.Table:
    """The full windows around shared anchors, each with the smallest id that holds it in this block."""
    size, known = window - period + 1, np.sort(shared["anchor"].to_numpy().view(np.uint64))
    ids, found, owners = table["doc_id"].to_numpy() if len(table) else [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, words, hashes, at in _block_windows(table, window):
        places = _anchor_places(words, period, cover, size)
        places = places[_contains(known, ta.window_hashes(hashes, size)[places])]
        # An anchor at a lies in the windows that start from a - period + 1 to a.
        near = ta.covered_words(np.maximum(places - period + 1, 0), np.minimum(places + 1, period), len(hashes))
        at = at[near[at]]
        found.append(ta.window_hashes(hashes, window)[at])
        owners.append(ids[row + np.searchsorted(words.first, at, "right") - 1])
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((owners, found))
    order = order[np.concatenate([[True], found[order[1:]] != found[order[:-1]]])] if len(order) else order
    block = (table if len(table) else shared)["block"][0].as_py()
    return pa.table({"block": pa.array(np.full(len(order), block, np.int64)), "passage": _hash_column(found[order]),
                     "owner": pa.array(owners[order].astype(np.int64))})


def _contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _without_passages(table: pa.Table, earlier: pa.Table, window: int) -> pa.Table:
    """Drop the words of windows that an earlier document of this or another block holds."""
    table = table.sort_by("doc_id")
    foreign, owner = earlier["passage"].to_numpy().view(np.uint64), earlier["owner"].to_numpy()
    order = np.argsort(foreign)
    foreign, owner = foreign[order], owner[order]
    ids = table["doc_id"].to_numpy() if len(table) else np.zeros(0, np.int64)
    parts = list(_block_windows(table, window))
    windows = [ta.window_hashes(hashes, window)[at] for _, _, hashes, at in parts]
    holders = [ids[row + np.searchsorted(words.first, at, "right") - 1] for row, words, _, at in parts]
    every = np.concatenate([np.zeros(0, np.uint64), *windows])
    holder = np.concatenate([np.zeros(0, np.int64), *holders])
    _, first, which = np.unique(every, return_index=True, return_inverse=True)  # ids ascend, so the first holder is the smallest
    repeated = holder[first][which] < holder
    if len(foreign):
        place = np.minimum(np.searchsorted(foreign, every), len(foreign) - 1)
        repeated |= (foreign[place] == every) & (owner[place] < holder)
    n_words, n_removed, kept, done = [], [], [], 0
    for _, words, hashes, at in parts:
        gone = ta.covered_words(at[repeated[done:done + len(at)]], window, len(hashes))
        done += len(at)
        n_words.append(words.counts)
        n_removed.append(ta.per_text(gone, words.first))
        kept += words.remaining(gone)
    counts = (pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64)) for x in (n_words, n_removed))
    return pa.table([table["doc_id"], *counts, pa.array(kept, pa.binary()).cast(pa.string()), table["other"]],
                    names=["doc_id", "n_words", "n_removed", "kept_text", "other"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and, as ``other``, the other columns of every document.

    Words end at white space and are compared unchanged.  ``kept_text`` is the
    text without the removed words and the white space after each.  Windows are
    judged on the given texts, not on what is left of them.  Null texts have
    ``n_words`` 0 and an empty ``kept_text``; a text shorter than ``window``
    keeps all words.  Rows that repeat a ``doc_id`` do not make each other's
    passages repeated.  Rows without a ``doc_id`` are judged as if they came
    last, none before another.  ``window`` must exceed ``PERIOD``.
    """
    other = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")), F.col("doc_id").cast("long").alias("_"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    rows = documents.select(order.alias("doc_id"), F.col("text").cast("string").alias("text"), other.alias("other"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES))
    # Rows without an id are dealt by their text, or they would all be in one block.
    place = F.when(F.col("other._").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("block", F.pmod(place, F.lit(blocks)).cast("long"))
    by_block = rows.groupBy("block")

    # A window over an anchor or passage sees at most one row per block.
    anchors = by_block.applyInArrow(lambda texts: _anchors(texts, window, PERIOD, COVER), "block long, anchor long")
    shared = (anchors.withColumn("n_blocks", F.count("*").over(Window.partitionBy("anchor")))
              .where("n_blocks > 1").select("block", "anchor"))
    passages = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda texts, found: _extended(texts, found, window, PERIOD, COVER), "block long, passage long, owner long")
    earlier = (passages.withColumn("first_owner", F.min("owner").over(Window.partitionBy("passage")))
               .where("first_owner < owner").select("block", "passage", F.col("first_owner").alias("owner")))
    left = by_block.cogroup(earlier.groupBy("block")).applyInArrow(
        lambda texts, found: _without_passages(texts, found, window),
        f"doc_id long, n_words long, n_removed long, kept_text string, other {rows.schema['other'].dataType.simpleString()}")
    return left.withColumn("doc_id", F.col("other._"))
