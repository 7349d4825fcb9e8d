"""Toxicity scores from logistic regression over hashed words and word pairs.

The model is trained by FTRL-proximal steps: every coordinate has its own
learning rate, and an L1 penalty keeps most weights at exactly zero, so the
weights that are sent to the scoring tasks stay few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta

FEATURE_BITS = 20
#: Labelled documents that the model is fitted to at most, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000
RATE, SMOOTHING, L1, EPOCHS = 1.0, 1.0, 8.0, 4
#: Longer words also count by their first bytes, for inflected and compound forms.
STEM_BYTES = (4, 5, 6)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text: its words, their stems, neighbouring words and words one apart."""
    for _, _, data, offsets in ta.text_chunks(column):
        words = ta.split_words(ta.LOWER[data], offsets, ta.ALNUM)
        hashes, text = words.hashes(), words.text_of_word
        features, owners = [hashes], [text]
        for gap in (1, 2):
            together = text[gap:] == text[:-gap]
            features.append(ta.combine(hashes[:-gap] + np.uint64(gap), hashes[gap:])[together])
            owners.append(text[gap:][together])
        for size in STEM_BYTES:
            longer = words.ends - words.starts > size
            features.append(ta.segment_hashes(words.data, words.starts[longer], words.starts[longer] + size))
            owners.append(text[longer])
        keyed = np.concatenate(owners).astype(np.int64) << FEATURE_BITS | (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keyed = np.unique(keyed)
        cuts = np.searchsorted(keyed, np.arange(1, len(offsets) - 1) << FEATURE_BITS)
        yield from np.split((keyed & (1 << FEATURE_BITS) - 1).astype(np.int32), cuts)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(list(text_features(batch.column(2))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features], names=["place", "label", "features"])


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) * RATE / (SMOOTHING + np.sqrt(n)))


def fit(rows: pa.Table) -> pa.Table:
    """The nonzero weights after some passes over the rows; feature -1 is the intercept.

    The intercept starts at the labels' log odds, so that common words do not
    have to learn how rare a label is.
    """
    rows = rows.sort_by("place")
    labels = rows["label"].to_numpy()
    share = np.clip(labels.mean(), 0.01, 0.99)
    examples = [x.values.to_numpy() for x in rows["features"]]
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    intercept, seen = np.log(share / (1 - share)), 1.0
    for _ in range(EPOCHS):
        for at, label in zip(examples, labels.tolist(), strict=True):
            weights, spread = _weights(z[at], n[at]), n[at]
            step = 1 / (1 + np.exp(-np.clip(weights.sum() + intercept, -35, 35))) - label
            z[at] += step - (np.sqrt(spread + step * step) - np.sqrt(spread)) / RATE * weights
            n[at] = spread + step * step
            seen += step * step
            intercept -= 0.1 * RATE * step / np.sqrt(seen)
    weights = _weights(z, n)
    kept = np.flatnonzero(weights)
    return pa.table({"feature": pa.array(np.append(kept, -1).astype(np.int32)), "weight": pa.array(np.append(weights[kept], intercept))})


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> pa.Table:
    """Weights fitted to at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values, and labels
    without a document, are not used.  Without any label there are no weights.
    The chosen labels go to every task, as ``sample`` bounds their number; texts
    of other documents are not moved.
    """
    place = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
              .withColumn("place", place).orderBy("place", "doc_id").limit(sample))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    return (texts.mapInArrow(_feature_batches, "place long, label double, features array<int>")
            .withColumn("model", F.lit("toxicity")).groupBy("model").applyInArrow(fit, "feature int, weight double").toArrow())


def score(spark: SparkSession, documents: DataFrame, weights: pa.Table) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a text without words gets the score of the intercept."""
    shared = spark.sparkContext.broadcast((weights["feature"].to_numpy(), weights["weight"].to_numpy()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, weight = shared.value
        dense = np.zeros((1 << FEATURE_BITS) + 1)
        dense[feature] = weight  # the intercept's -1 is the last place
        for batch in batches:
            total = np.array([dense[at].sum() for at in text_features(batch.column(1))]) + dense[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))), pa.float64())], names=["doc_id", "score"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
