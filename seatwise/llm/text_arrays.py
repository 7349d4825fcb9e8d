"""Words, lines and word windows of Arrow text columns as numpy arrays.

A text column arrives as one UTF-8 buffer; words are found and hashed for a
few megabytes of it at a time, without making a Python string per word.
Hashes have 64 bits: a stated pair of different words or windows agrees with a
probability of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_ALL = np.arange(256)
#: Bytes of words that end at white space (space, tab to carriage return).
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of lower-case words of digits, a-z and anything beyond ASCII.
ALNUM = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)
#: Maps A-Z to a-z and keeps other bytes.
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_POWER = np.uint64(0x9E3779B97F4A7C13)
_K1 = np.uint64(0xBF58476D1CE4E5B9)
_K2 = np.uint64(0x94D049BB133111EB)
_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n, _POWER)]), dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * _K1
    h = (h ^ (h >> np.uint64(27))) * _K2
    return h ^ (h >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix(left * _POWER + right)


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte range; ranges are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = ends - starts
    first = np.cumsum(size) - size
    within = np.arange(int(size.sum())) - np.repeat(first, size)
    values = _BYTE_VALUES[data[within + np.repeat(starts, size)]] * _powers_up_to(int(size.max()) + 1)[within]
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return mix(total[first + size] - total[first] + size.astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the bytes of the texts, ``offsets`` where each text starts
    (and the last ends); word ``i`` is ``data[starts[i]:ends[i]]`` and text
    ``d`` has words ``first[d]`` up to ``first[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return segment_hashes(self.data, self.starts, self.ends)

    def remaining(self, gone: np.ndarray) -> list[bytes]:
        """Each text without its ``gone`` words and the white space after them."""
        data, out = self.data.tobytes(), []
        change = np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))
        cut_from, cut_to = np.flatnonzero(change[:-1] > 0), np.flatnonzero(change < 0)
        for text, (a, b) in enumerate(zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True)):
            at, end = int(self.offsets[text]), int(self.offsets[text + 1])
            parts = []
            for i in range(np.searchsorted(cut_to, a, "right"), np.searchsorted(cut_from, b)):  # cuts that touch this text
                start, stop = max(int(cut_from[i]), a), min(int(cut_to[i]), b)
                parts.append(data[at:int(self.starts[start])])
                at = int(self.starts[stop]) if stop < b else end
            out.append(b"".join([*parts, data[at:end]]))
        return out


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of whole texts.

    A run holds at most ``limit`` bytes unless a single text is longer.  Nulls
    count as empty texts.
    """
    row = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = pc.fill_null(part.cast(pa.large_string()), "")
        if not len(part):
            continue
        _, offsets_buffer, data_buffer = part.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
        a = 0
        while a < len(part):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
            yield row + a, row + b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            a = b
        row += len(part)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of word bytes inside each text."""
    inside = np.concatenate([[False], is_word[data], [False]])
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    cut = cut[inside[cut] & inside[cut + 1]]
    start[cut] = end[cut] = True
    starts, ends = np.flatnonzero(start), np.flatnonzero(end)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, span, out, covered = hashes, 1, None, 0
    while True:
        if size & span:
            piece = power[covered:covered + n]
            out = piece if out is None else combine(out, piece)
            covered += span
        if covered == size:
            return out
        power = combine(power[:-span], power[span:])
        span *= 2


def window_starts(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words start a window of ``size`` words inside their own text."""
    inside = np.zeros(n_words + 1, np.int64)
    last = np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(inside, first[:-1], 1)
    np.add.at(inside, last, -1)
    return np.cumsum(inside[:-1]) > 0


def covered_words(starts: np.ndarray, size: int | np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``starts``."""
    change = np.bincount(starts, minlength=n_words + 1).astype(np.int64)
    change -= np.bincount(starts + size, minlength=n_words + 1)[:n_words + 1]
    return np.cumsum(change[:n_words]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flagged words each text has (sums, if ``flags`` are numbers)."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Which keys equal one at an earlier index."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def shared_keys(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = np.zeros(len(keys), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return shared
