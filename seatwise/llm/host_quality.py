"""Quality rules judged per document and per host.

Each document is measured by plain rules (length, repeated word windows,
symbols, repeated lines).  The share of failing documents of a host is shrunk
towards the corpus-wide rate by a beta prior fitted to all hosts, so that a
host with three documents is not condemned by two of them; a host whose shrunk
rate is above a limit loses all of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta
from seatwise.session import materialize

REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _measure_chunk(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = ta.split_words(data, offsets)
    n, text = len(words.starts), words.text_of_word
    points = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])

    # Lines end at \n or at the end of their text; a line counts if a word starts in it.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    stops = np.append(starts[1:], len(data))
    stops = stops - (data[stops - 1] == 0x0A) if len(starts) else stops
    with_word = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[with_word], stops[with_word]
    line_text = np.searchsorted(offsets, starts, "right") - 1
    repeated = ta.seen_before(ta.combine(ta.segment_hashes(data, starts, stops), line_text.astype(np.uint64)))

    windows = ta.window_hashes(words.hashes(), REPEAT_WINDOW)
    at = np.flatnonzero(ta.window_starts(words.first, REPEAT_WINDOW, n)) if n else np.zeros(0, np.int64)
    again = at[ta.shared_keys(ta.combine(windows[at], text[at].astype(np.uint64)))]
    return [words.counts, ta.per_text(points[words.ends] - points[words.starts], words.first),
            symbols[offsets[1:]] - symbols[offsets[:-1]],
            np.bincount(line_text[repeated], minlength=len(offsets) - 1),
            ta.per_text(ta.covered_words(again, REPEAT_WINDOW, n), words.first)]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measure_chunk(data, offsets) for _, _, data, offsets in ta.text_chunks(batch.column(2))]
        if parts:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts, strict=True))],
                names=["doc_id", "host", *MEASURES])


def measure_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the measures of each whole text.

    ``n_words`` and ``word_chars`` count white-space separated words and their
    code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside five-word windows that the text holds more than once.  A null or
    empty text has zeros.  Repeated rows are measured each.
    """
    rows = documents.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    return rows.mapInArrow(_measure_batches, schema)


def base_failed(min_words: int = 10, max_repeat_percent: int = 20):
    """The rule every document has to pass by itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def any_rule_failed(max_symbols_per_word: float = 0.1, max_dup_lines: int = 2, min_word_chars: float = 2.0,
                    max_word_chars: float = 15.0):
    """Whether a document counts as a failure of its host."""
    mean = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (base_failed() | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > max_dup_lines) | ~mean.between(min_word_chars, max_word_chars))


def host_verdicts(measured: DataFrame, failed, max_failure_rate: float = 0.8) -> DataFrame:
    """``host``, ``n_documents``, ``n_failed``, ``failure_rate`` (shrunk) and ``host_kept``.

    The beta prior has the mean of the pooled failure rate and the strength
    that the method of moments gives for the spread between hosts of several
    documents, kept between 2 and 1000 documents.  Hosts count by their
    documents; a single document says nothing on how hosts differ.  With one
    such host, or none that differ, the prior is at its strongest.  Documents
    without a host are no host.
    """
    hosts = (measured.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n_documents"), F.sum(failed.cast("long")).alias("n_failed")))
    n, bad = F.col("n_documents").cast("double"), F.col("n_failed").cast("double")
    several = n > 1
    mean, documents, failures, squares, within = hosts.agg(
        F.sum(bad) / F.sum(n), F.sum(F.when(several, n)), F.sum(F.when(several, bad)), F.sum(F.when(several, n * n)),
        F.sum(F.when(several, bad * (n - bad) / (n - 1)))).first()
    mean, strength = mean or 0.0, _prior_strength(documents or 0.0, failures or 0.0, squares or 0.0, within or 0.0)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("host_kept", F.col("failure_rate") <= max_failure_rate)


def _prior_strength(documents: float, failures: float, squares: float, within: float) -> float:
    """The prior's weight in documents, from how documents vary inside hosts and over all.

    ``squares`` sums the hosts' squared sizes, ``within`` their sizes times the
    unbiased variance inside each.  What the variance over all documents has
    beyond that inside hosts is the variance of the beta distribution.
    """
    if squares >= documents**2:  # one host or none
        return 1000.0
    mean, inside = failures / documents, within / documents
    between = (mean * (1 - mean) - inside * (1 - 1 / documents)) / (1 - squares / documents**2)
    return 1000.0 if between <= 0 else min(1000.0, max(2.0, inside / between))


def judge_documents(spark: SparkSession, documents: DataFrame, host: str = "source",
                    max_failure_rate: float = 0.8) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``kept`` is false if the document fails the base rule or its host's shrunk
    failure rate is above ``max_failure_rate``.  A document without a host is
    judged alone.  An empty table gives an empty result.
    """
    measured = materialize(measure_documents(documents, host), spark, "quality-measures")
    # Only rejected hosts are joined back; documents are many rows a host, so theirs is the side that may be split.
    rejected = host_verdicts(measured, any_rule_failed(), max_failure_rate).where(~F.col("host_kept")).select("host", "host_kept")
    return (measured.join(rejected, "host", "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept").isNull())
            .select("doc_id", *MEASURES, "base_failed", "kept", "host"))
