"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period ``q`` that repeats it at least
``REPEATS`` times and that no neighbouring word prolongs.  Short periods are
found by comparing each word with the one ``q`` places on.  Longer ones are
found at scales ``t`` = 4, 8, 16, ..., each for periods from ``t`` up to
``2 * t``, from a string synchronising set: places chosen by the hashes of the
windows of ``t`` words near them, so that equal surroundings are chosen alike.

Every window of ``t`` words has a hash.  A place is chosen if the smallest hash
among the ``t + 1`` windows from it on belongs to the first or the last of them.
Windows inside runs of a period up to ``t / 4`` have no say; those runs were
found at a smaller scale and would fill the set with places.  Any ``t``
neighbouring places of a longer run then hold a chosen one.  The next chosen
place with the same ``2 * t`` words is one period further on, so neighbouring
places of equal context propose the period, and at most ``t`` words at either end
are left to compare.  The work grows with the words times the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm import text_arrays as ta

REPEATS, LEAST_WORDS = 4, 6
#: The smallest scale; shorter periods are compared directly.
FIRST_SCALE = 4

_NO_SAY = np.uint64(2**64 - 1)
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every maximal stretch of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _short_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, min(FIRST_SCALE, len(words))):
        start, same = _stretches(words[period:] == words[:-period])
        start, same = start[same >= (REPEATS - 1) * period], same[same >= (REPEATS - 1) * period]
        # Below four, a period that is not the smallest comes from equal words.
        smallest = words[start] != words[start + 1] if period == 2 else np.ones(len(start), bool)
        if period == 3:
            smallest = (words[start] != words[start + 1]) | (words[start] != words[start + 2])
        yield np.stack([start, same + period, np.full(len(start), period)], axis=1)[smallest]


def _smallest_in_window(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span + 1`` neighbouring values; ``span`` is a power of two."""
    width = 1
    while width < span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:-1], values[1:])


def _synchronising_places(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    start, length, period = runs.T
    inside = (REPEATS * period <= scale) & (length >= scale)
    silent = np.zeros(len(windows) + 1, np.int64)
    np.add.at(silent, start[inside], 1)
    np.add.at(silent, (start + length - scale + 1)[inside], -1)
    voice = np.where(np.cumsum(silent[:-1]) > 0, _NO_SAY, windows)
    smallest = _smallest_in_window(voice, scale)
    return np.flatnonzero((smallest != _NO_SAY) & ((voice[:len(smallest)] == smallest) | (voice[scale:] == smallest)))


def _equal_words(words: np.ndarray, left: np.ndarray, period: np.ndarray, step: int, limit: int) -> np.ndarray:
    """How many words from ``left`` on, in direction ``step``, equal those a period later; at most ``limit``."""
    at = left[:, None] + step * np.arange(limit)
    later = at + period[:, None]
    valid = (at >= 0) & (later < len(words))
    same = valid & (words[np.where(valid, at, 0)] == words[np.where(valid, later, 0)])
    return np.where(same.all(axis=1), limit, np.argmin(same, axis=1))


def _runs_at_scale(words: np.ndarray, contexts: np.ndarray, places: np.ndarray, scale: int) -> np.ndarray:
    context = contexts[places]
    order = np.argsort(context, kind="stable")
    gap = np.diff(places[order])
    proposed = np.flatnonzero((np.diff(context[order]) == 0) & (gap >= scale) & (gap < 2 * scale))
    place, period = places[order[proposed]], gap[proposed]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Proposals of one period whose words overlap by a period belong to one run.
    first = np.concatenate([[True], (np.diff(period) != 0) | (np.diff(place) > 2 * scale)])[:len(place)]
    last = np.concatenate([first[1:], [True]])[:len(place)]
    start, end, period = place[first], place[last] + 2 * scale, period[first]
    start = start - _equal_words(words, start - 1, period, -1, scale)
    end = end + _equal_words(words, end, period, 1, scale) + period
    return np.stack([start, end - start, period], axis=1)[end - start >= REPEATS * period]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, length and period of all runs in an array of word hashes.

    ``longest`` is the number of words of the longest text in the array; texts
    must be set apart by values that occur once.
    """
    runs = np.concatenate([np.zeros((0, 3), np.int64), *_short_periods(words)])
    scale, windows = FIRST_SCALE, ta.window_hashes(words, FIRST_SCALE)
    while REPEATS * scale <= longest:
        contexts = ta.combine(windows[:-scale], windows[scale:])
        places = _synchronising_places(windows, scale, runs)
        runs = np.concatenate([runs, _runs_at_scale(words, contexts, places, scale)])
        windows, scale = contexts, 2 * scale
    return runs[runs[:, 1] >= LEAST_WORDS]


def _joined(words: ta.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    out, use = np.append(words.data, np.uint8(0x20)), np.zeros(len(words.data) + 1, bool)
    spaced = np.zeros(len(out) + 1, np.int64)
    np.add.at(spaced, words.starts[kept], 1)
    np.add.at(spaced, words.ends[kept], -1)
    use[:] = np.cumsum(spaced[:-1]) > 0
    # A space follows every kept word but the last of its text.
    which = np.flatnonzero(kept)
    text = np.searchsorted(words.first, which, "right")
    follows = words.ends[which[:-1][text[1:] == text[:-1]]]
    out[follows], use[follows] = 0x20, True
    size = np.concatenate([[0], np.cumsum(use)])
    offsets = size[words.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(out[use])).cast(pa.string())


def _text_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    words = ta.split_words(data, offsets)
    texts, text_of_word = len(offsets) - 1, words.text_of_word
    # One value of its own after each text keeps runs from crossing into the next.
    spread = np.arange(len(text_of_word)) + text_of_word
    hashes = ta.mix(np.arange(1, len(text_of_word) + texts + 1, dtype=np.uint64))
    hashes[spread] = words.hashes()
    runs = find_runs(hashes, int(words.counts.max(initial=0)))
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(words.first[:-1] + np.arange(texts), runs[:, 0], "right") - 1
    start, length, period = runs[:, 0] - text, runs[:, 1], runs[:, 2]
    again = np.zeros(len(text_of_word) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    fields = [pa.array(x) for x in (start - words.first[text], length, period)]
    per_text = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=texts))]).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.array(words.counts), listed, _joined(words, np.cumsum(again[:-1]) == 0)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` of every document.

    Words end at white space (space, tab to carriage return) and compare
    unchanged.  ``runs`` lists start (counted from 0), length and period of each
    run, by start and then period.  ``collapsed_text`` has the words outside runs
    and each run's first period, joined by one space.  Null and empty texts have
    no words, no runs and an empty ``collapsed_text``; repeated rows are judged
    each for itself, rows without an id too, and other columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.text_chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *_text_runs(data, offsets)],
                                                 names=["doc_id", "n_words", "runs", "collapsed_text"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {id_type}, n_words long, runs {_RUNS}, collapsed_text string")
