"""Near-duplicate documents by order MinHash and banded alignment.

A text's k-mers are its runs of ``K`` words.  To pick some of them, each is
labelled with how often it occurred before in the text, so that repeated ones
count as often as they occur.  For each of ``SKETCHES`` hash functions the
``PICKED`` k-mers with the smallest hashes are kept in text order; two texts
whose picks agree for some function become candidates.  Texts that share a
fraction s of their k-mers in the same order agree for one function with a
probability near s ** PICKED, so a pair at s = 0.8 is missed by all functions
about once in 40,000 times.

Candidates are confirmed by aligning their k-mers in order, without labels, as
a copy that lacks one occurrence has other labels on all later ones: with m aligned
k-mers of n1 and n2, the similarity is m / (n1 + n2 - m).  Only a band around
the diagonal has to be searched, because similar texts differ in few places.

Equal texts are compared once.  Pairs inside a group of candidates are not
listed: every text is first compared with one central text of its group, and
only groups that this leaves in several classes are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta
from seatwise.llm.components import connected_components
from seatwise.session import materialize

K, SIMILARITY = 5, 0.8
SKETCHES, PICKED = 20, 4

_SEEDS = np.random.default_rng(5).integers(0, 2**64, SKETCHES, dtype=np.uint64)
_LAST = np.uint64(2**64 - 1)


def text_kmers(data: np.ndarray, offsets: np.ndarray, k: int = K) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """The words, the k-mer hashes of all texts and where each text's k-mers start.

    Words are runs of letters, digits and non-ASCII characters in lower case.
    A text of fewer than ``k`` words, but not none, has one k-mer of them all.
    """
    words = ta.split_words(ta.LOWER[data], offsets, ta.ALNUM)
    hashes, counts = words.hashes(), words.counts
    long_text = counts >= k
    n = np.where(long_text, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], n)
    windows = np.concatenate([ta.window_hashes(hashes, k), np.zeros(k, np.uint64)])
    kmers = windows[np.minimum(place, len(windows) - 1)]
    for text in np.flatnonzero(~long_text & (counts > 0)):
        kmers[first[text]] = np.bitwise_xor.reduce(ta.mix(hashes[words.first[text]:words.first[text + 1]]
                                                          + np.arange(1, counts[text] + 1, dtype=np.uint64)))
    return words, kmers, first


def with_occurrence(kmers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each k-mer's hash together with how often it occurred before in its text."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keyed = ta.combine(kmers, text)
    order = np.argsort(keyed, kind="stable")
    new = np.concatenate([[True], keyed[order[1:]] != keyed[order[:-1]]])[:len(order)]
    at = np.arange(len(order))
    before = np.empty(len(order), np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(before > 0, ta.combine(kmers, before), kmers)


def order_sketches(labelled: np.ndarray, first: np.ndarray, picked: int = PICKED) -> np.ndarray:
    """A row per text (with k-mers) and a column per hash function: the picks in text order as one hash."""
    sizes = np.diff(first)
    starts, sizes = first[:-1][sizes > 0], sizes[sizes > 0]
    out = np.zeros((len(starts), len(_SEEDS)), np.uint64)
    if not len(starts):
        return out
    for i, seed in enumerate(_SEEDS):
        value = ta.mix(labelled ^ seed)
        places = np.full((len(starts), picked), len(labelled), np.int64)
        for j in range(picked):
            smallest = np.minimum.reduceat(value, starts)
            at = np.flatnonzero(value == np.repeat(smallest, sizes))
            owner = np.searchsorted(starts, at, "right") - 1
            left = smallest[owner] != _LAST  # texts with fewer k-mers than picks run out
            places[owner[left], j] = at[left]
            value[at] = _LAST
        places.sort(axis=1)
        hashes = np.append(labelled, np.uint64(0))[places]
        key = np.full(len(starts), seed)
        for j in range(picked):
            key = ta.combine(key, hashes[:, j])
        out[:, i] = key
    return out


def similar_in_order(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether enough k-mers of two texts can be aligned in order.

    Searches, for a growing number of unaligned k-mers, how far each diagonal
    of the band can be followed.
    """
    n, m = len(a), len(b)
    least = int(np.ceil(round(similarity / (1 + similarity) * (n + m), 6)))
    limit, middle = n + m - 2 * least, n + m - 2 * least + 1
    if limit < 0:
        return False
    reach = np.full(2 * limit + 3, -1)
    reach[middle + 1] = 0
    for unaligned in range(limit + 1):
        diagonal = np.arange(-unaligned, unaligned + 1, 2)
        x = np.maximum(reach[middle + diagonal + 1], reach[middle + diagonal - 1] + 1)
        x = np.minimum(np.minimum(x, n), m + diagonal)
        y = x - diagonal
        inside = np.flatnonzero((x >= 0) & (y >= 0) & (x < n) & (y < m))
        for i in inside[a[x[inside]] == b[y[inside]]].tolist():
            x[i] += _equal_run(a[x[i]:], b[y[i]:])
        reach[middle + diagonal] = x
        if abs(n - m) <= unaligned and reach[middle + n - m] >= n:
            return True
    return False


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    done, step, n = 0, 32, min(len(a), len(b))
    while done < n:
        stop = min(n, done + step)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, step = stop, 2 * step
    return n


_SKETCH = "doc_id long, text_key binary, n_kmers long, sketches array<long>"


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in ta.text_chunks(batch.column(1)):
            _, kmers, first = text_kmers(data, offsets)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            sketches = order_sketches(with_occurrence(kmers, first), first)
            keys = [b""] * len(sizes)
            within = np.arange(len(kmers), dtype=np.uint64) - np.repeat(first[:-1], sizes).astype(np.uint64)
            if len(some):
                halves = [np.bitwise_xor.reduceat(ta.mix(ta.combine(kmers, within + salt)), first[some]) for salt in (np.uint64(1), np.uint64(2**40))]
                for i, key in zip(some.tolist(), np.stack(halves, axis=1), strict=True):
                    keys[i] = key.tobytes()
            lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, sketches.shape[1], 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(keys, pa.binary()), pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(sketches.ravel().view(np.int64)))],
                names=["doc_id", "text_key", "n_kmers", "sketches"])


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in ta.text_chunks(batch.column(1)):
            _, kmers, first = text_kmers(data, offsets)
            short = (kmers >> np.uint64(32)).astype(np.uint32)
            profiles = [short[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(profiles, pa.binary())], names=["doc_id", "profile"])


def _profile(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint32)


def _confirm_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [similar_in_order(_profile(a), _profile(b)) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(near, pa.bool_()))


def _links_between_classes(group: pa.Table) -> pa.Table:
    """Links that join different classes of one group of candidates.

    Counts the k-mers that a text shares with every other, repeated ones as often
    as both hold them, which bounds what an alignment can reach, and aligns only
    pairs that can still be similar.
    """
    ids, classes = group["doc_id"].to_numpy(), group["class_id"].to_pylist()
    left, right = (group[c].to_numpy(zero_copy_only=False) for c in ("left", "right"))
    profiles = [_profile(p) for chunk in group["profile"].chunks for p in chunk]
    sizes = np.array([len(p) for p in profiles])
    first = np.concatenate([[0], np.cumsum(sizes)])
    labelled = with_occurrence(np.concatenate(profiles).astype(np.uint64), first)
    every, owner = labelled, np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    merged: dict[int, int] = {}

    def root(c: int) -> int:
        while c in merged:
            c = merged[c]
        return c

    numbers = np.unique(np.array(classes), return_inverse=True)[1]
    links = []
    for i, profile in enumerate(profiles):
        own = labelled[first[i]:first[i + 1]]
        start, stop = np.searchsorted(every, own), np.searchsorted(every, own, "right")
        count = stop - start
        place = np.arange(int(count.sum())) + np.repeat(start - (np.cumsum(count) - count), count)
        shared = np.bincount(owner[place], minlength=len(ids))
        close = shared >= SIMILARITY / (1 + SIMILARITY) * (sizes + sizes[i]) - 1e-6
        close &= (numbers != numbers[i]) & (ids > ids[i]) & ((left & right[i]) | (right & left[i]))
        for j in np.flatnonzero(close).tolist():
            a, b = root(classes[i]), root(classes[j])
            if a != b and similar_in_order(profile, profiles[j]):
                merged[max(a, b)] = min(a, b)
                links.append((ids[i], ids[j]))
    a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
    return pa.table({"a": a, "b": b})


def _central_pairs(candidates: DataFrame) -> DataFrame:
    """Each text with the text of its group that meets the most others in all of its groups."""
    sizes = candidates.groupBy("sketch").agg(F.count("*").alias("size"))
    met = candidates.join(sizes, "sketch").groupBy("doc_id").agg(F.sum("size").alias("met"))
    central = (candidates.join(met, "doc_id").groupBy("sketch")
               .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("minus"))).alias("top"))
               .select("sketch", (-F.col("top.minus")).alias("b")))
    return candidates.join(central, "sketch").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


#: K-mers that one task compares with as many others.
BLOCK_KMERS = 2_000_000


def _crossing_links(candidates: DataFrame, classes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links between classes inside the groups that still hold several.

    Groups of the same texts are searched once.  A large group is dealt into
    blocks and each pair of blocks is a task of its own.
    """
    rows = (candidates.join(classes, F.col("doc_id") == F.col("node"), "left")
            .select("sketch", "doc_id", "n_kmers", F.coalesce("component", "doc_id").alias("class_id")))
    groups = (rows.groupBy("sketch")
              .agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.sum("n_kmers").alias("kmers"),
                   F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
              .where("low < high").groupBy("n", "members").agg(F.min("sketch").alias("sketch"), F.min("kmers").alias("kmers"))
              .select("sketch", F.ceil(F.col("kmers") / BLOCK_KMERS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (rows.join(groups, "sketch").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("sketch", "doc_id", "class_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"))
    # In a pair of blocks only texts of different blocks are compared, unless it pairs a block with itself.
    dealt = dealt.withColumn("left", F.col("own") == F.col("i")).withColumn("right", F.col("own") == F.col("j"))
    return (dealt.join(profiles, "doc_id").select("sketch", "i", "j", "doc_id", "class_id", "left", "right", "profile")
            .groupBy("sketch", "i", "j").applyInArrow(_links_between_classes, "a long, b long"))


def near_duplicate_classes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest id among all texts it is linked to.

    Two texts are linked if their words are equal (letters, digits and
    non-ASCII characters in lower case) or at least 0.8 of their five-word
    k-mers align in order.  A text without words, null or empty, is linked to
    nothing.  Rows that repeat a ``doc_id`` are texts of one document.  A row
    without a ``doc_id`` gets the class of a text equal to it, or null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = materialize(texts.mapInArrow(_sketch_batches, _SKETCH), spark, "sketches")
    with_words = sketched.where("n_kmers > 0")
    first = with_words.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    firsts = with_words.join(first.where("first_id is not null"), F.col("doc_id") == F.col("first_id"), "left_semi")

    exploded = firsts.select("doc_id", "n_kmers", F.explode("sketches").alias("sketch"))
    shared = exploded.groupBy("sketch").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = materialize(exploded.join(shared, "sketch", "left_semi").distinct(), spark, "candidates")
    profiles = materialize(texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
                           .mapInArrow(_profile_batches, "doc_id long, profile binary"), spark, "profiles")

    a, b = (profiles.select(F.col("doc_id").alias(x), F.col("profile").alias(f"profile_{x}")) for x in "ab")
    near = (_central_pairs(candidates).join(a, "a").join(b, "b").select("a", "b", "profile_a", "profile_b")
            .mapInArrow(_confirm_batches, "a long, b long"))
    classes = connected_components(spark, near)
    more = _crossing_links(candidates, classes, profiles)
    classes = connected_components(spark, classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    return (sketched.join(first, "text_key", "left").join(classes, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("component", "first_id", "doc_id").alias("class_id")))
