"""Token ids of a corpus in binary files of patched frame-of-reference blocks.

The documents, in ascending order of their id, are dealt into files, one per
task.  A file holds, all numbers little-endian:

* the ids in blocks of ``BLOCK`` (the last may be shorter).  A block is its
  smallest id (4 bytes), the width in bits (1), the number of exceptions (1), each
  id less the smallest one packed at that width, and the exceptions: their places
  (1 byte each) and values (4 bytes each).  The width fits ``FITTING`` of the ids
  of a block; larger ones are packed as 0 and stored as exceptions;
* where each block starts (8 bytes each), and the file's size without what follows;
* every document's id and the number of ids up to its end (8 bytes each);
* the number of ids and of documents (8 bytes each) and ``MAGIC``.

A range of ids is read through the block starts without unpacking the rest.

A manifest, a Parquet table written by Spark, lists the files of the tasks that
succeeded.  A task that is lost and runs again writes a file under a new name, and
what the lost one left is never read.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC = b"idblock1"
BLOCK, FITTING = 128, 0.95
#: Blocks that are packed or unpacked together.
BLOCKS_AT_ONCE = 2048
#: White space and the letters, or else all other characters, after it; and how many of these pieces, up to which length, an encoder remembers.
PIECE = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\s!-/:-@\[-`{-~])|\s*\S+|\s+")
REMEMBERED_PIECES, LONGEST_REMEMBERED = 400_000, 40
#: Letters up to here, the end of the Latin ones, are letters to every model.
LAST_PLAIN_LETTER = "\u024f"
#: Byte-level models write bytes without a visible character of their own as letters from number 256 on.
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
#: How a missing document id is written.
NO_ID = -(2**63)

_HEAD = 6
_FOOTER = 24


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bytes of the blocks of ``ids``, and the size of each."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    count = -(-len(ids) // BLOCK)
    padded = np.full(count * BLOCK, ids[-1], np.uint32)
    padded[:len(ids)] = ids
    rows = padded.reshape(count, BLOCK)
    least = rows.min(axis=1)
    above = (rows - least[:, None]).astype("<u4")
    fitting = np.partition(above, int(FITTING * BLOCK) - 1, axis=1)[:, int(FITTING * BLOCK) - 1]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    length = np.full(count, BLOCK)
    length[-1] = len(ids) - (count - 1) * BLOCK
    outlier = (above >> width[:, None].astype(np.uint64) > 0) & (np.arange(BLOCK) < length[:, None])
    exceptions = outlier.sum(axis=1)
    packed_size = (width * length + 7) // 8
    size = _HEAD + packed_size + 5 * exceptions
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    head = np.concatenate([least.astype("<u4").view(np.uint8).reshape(count, 4), np.stack([width, exceptions], axis=1).astype(np.uint8)], axis=1)
    out[start[:, None] + np.arange(_HEAD)] = head
    above[outlier] = 0
    for bits in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == bits)
        digits = np.unpackbits(above[chosen].view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
        packed = np.packbits(digits.reshape(len(chosen), -1), axis=1, bitorder="little")
        at = start[chosen][:, None] + _HEAD + np.arange(packed.shape[1])
        inside = np.arange(packed.shape[1]) < packed_size[chosen][:, None]
        out[at[inside]] = packed[inside]
    block, place = np.nonzero(outlier)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    places_at = (start + _HEAD + packed_size)[block]
    out[places_at + nth] = place
    values_at = places_at + exceptions[block] + 4 * nth
    out[values_at[:, None] + np.arange(4)] = (rows[block, place] - least[block]).astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), size


def unpack_blocks(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``start`` in ``data`` and hold ``length`` ids each."""
    least = data[start[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
    width, exceptions = data[start + 4].astype(np.int64), data[start + 5].astype(np.int64)
    above = np.zeros((len(start), BLOCK), np.uint32)
    packed_size = (width * length + 7) // 8
    for bits in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == bits)
        inside = np.arange(bits * BLOCK // 8) < packed_size[chosen][:, None]
        at = start[chosen][:, None] + _HEAD + np.arange(bits * BLOCK // 8)
        packed = np.where(inside, data[np.where(inside, at, 0)], 0).astype(np.uint8)
        digits = np.zeros((len(chosen) * BLOCK, 32), np.uint8)
        digits[:, :bits] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, bits)
        above[chosen] = np.packbits(digits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(start)), exceptions)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    places_at = (start + _HEAD + packed_size)[block]
    values_at = places_at + exceptions[block] + 4 * nth
    above[block, data[places_at + nth]] = data[values_at[:, None] + np.arange(4)].copy().view("<u4")[:, 0] if len(block) else 0
    return (above + least[:, None])[np.arange(BLOCK) < length[:, None]]


class TokenFileWriter:
    """Writes one file; ``add`` takes the documents in their order."""

    def __init__(self, path: str):
        filesystem, self._path = pafs.FileSystem.from_uri(path)
        filesystem.create_dir(self._path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(self._path)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self.n_ids = 0
        self._sizes: list[np.ndarray] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        self._documents.append((NO_ID if doc_id is None else doc_id, self.n_ids))
        if self._n_waiting >= BLOCK * BLOCKS_AT_ONCE:
            self._write(self._n_waiting // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self._waiting])
        for at in range(0, n, BLOCK * BLOCKS_AT_ONCE):
            packed, sizes = pack_blocks(ids[at:min(n, at + BLOCK * BLOCKS_AT_ONCE)])
            self._file.write(packed)
            self._sizes.append(sizes)
        self._waiting, self._n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._write(self._n_waiting)
        starts = np.cumsum(np.concatenate([[0], *self._sizes])).astype("<i8")
        for part in (starts, np.array(self._documents, "<i8"), np.array([self.n_ids, len(self._documents)], "<i8")):
            self._file.write(part.tobytes())
        self._file.write(MAGIC)
        self._file.close()


class TokenFile:
    """One file, open for reading any range of its ids."""

    def __init__(self, path: str):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        self._file = filesystem.open_input_file(inner)
        end = self._file.size() - _FOOTER
        footer = self._file.read_at(_FOOTER, end)
        if footer[16:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        self.n_ids, n_documents = np.frombuffer(footer[:16], "<i8").tolist()
        blocks = -(-self.n_ids // BLOCK)
        size = 8 * (blocks + 1) + 16 * n_documents
        index = np.frombuffer(self._file.read_at(size, end - size), "<i8")
        self._starts = index[:blocks + 1]
        #: Rows of document id and the number of ids up to its end.
        self.documents = index[blocks + 1:].reshape(-1, 2)

    def read(self, first: int, end: int) -> np.ndarray:
        """The ids from number ``first`` up to, not including, ``end``."""
        if first >= end:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-end // BLOCK)
        data = np.frombuffer(self._file.read_at(int(self._starts[b] - self._starts[a]), int(self._starts[a])), np.uint8)
        length = np.minimum(self.n_ids - BLOCK * np.arange(a, b), BLOCK)
        parts = [unpack_blocks(data, self._starts[a + i:min(b, a + i + BLOCKS_AT_ONCE)] - self._starts[a], length[i:i + BLOCKS_AT_ONCE])
                 for i in range(0, b - a, BLOCKS_AT_ONCE)]
        return np.concatenate(parts)[first - a * BLOCK:end - a * BLOCK]


class TextEncoder(dict):
    """Encodes texts under a byte-level BPE, remembering the ids of words.

    Such a model splits a text before white space that follows anything else and
    before punctuation that follows a letter, so the pieces between those places
    are encoded each for itself.  Where the model is of another kind, or a text
    has special tokens or control characters that only some count as white space,
    the text is encoded whole.
    """

    def __init__(self, model: str):
        self._tokenizer = Tokenizer.from_str(model)
        self._words = self._tokenizer.model
        spec = json.loads(model)
        splitter = spec["pre_tokenizer"] or {}
        self._by_piece = not spec["normalizer"] and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) \
            and not splitter["add_prefix_space"]
        self._unsplit = ["\x1c", "\x1d", "\x1e", "\x1f", *(token["content"] for token in spec["added_tokens"])]

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.removeprefix(" ")
        if word.isalpha() and max(word) <= LAST_PLAIN_LETTER:
            # A single word for the model, which takes its bytes as letters.
            written = piece.replace(" ", "Ġ") if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            tokens = self._words.tokenize(written)
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = self._encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian integers."""
        if not self._by_piece or any(part in text for part in self._unsplit):
            return self._encode(text)
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@functools.lru_cache(maxsize=1)
def _encoder(model: str) -> TextEncoder:
    """The encoder of a Python worker, which goes on from task to task."""
    return TextEncoder(model)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text and write the ids, each document followed by ``end_id``, to files below ``folder``.

    ``doc_id`` is an integer or null; rows without one come first.  Null and
    empty texts have only the end id.  Rows that repeat a ``doc_id`` are written
    each.  ``tokenizer_file`` is a file of the tokenizers library that the driver
    can read; strings that spell one of its special tokens count as that token.
    ``folder`` must be new and within reach of every executor.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_documents = _encoder(model.value), None, 0
        end = np.array([end_id], "<u4").tobytes()
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            writer = writer or TokenFileWriter(f"{folder}/ids/{name}")
            for doc_id, text in zip(*batch.columns, strict=True):
                writer.add(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4"))
            n_documents += len(batch)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_documents": [n_documents], "n_ids": [writer.n_ids]})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The hash deals rows without an id over several files.
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, file string, n_documents long, n_ids long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in files that ``write_token_files`` wrote.

    ``start`` is the number of ids of all documents before it.  ``ids`` are
    unsigned 32-bit little-endian integers, one after the other, the end id last.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                file = TokenFile(f"{folder}/ids/{name}")
                ends = np.concatenate([[0], file.documents[:, 1]])
                a = 0
                while a < len(ends) - 1:
                    b = max(a + 1, int(np.searchsorted(ends, ends[a] + BLOCK * BLOCKS_AT_ONCE, "right")) - 1)
                    ids, offsets = file.read(int(ends[a]), int(ends[b])).astype("<u4"), 4 * (ends[a:b + 1] - ends[a])
                    doc_id = file.documents[a:b, 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id, mask=doc_id == NO_ID), pa.array(before + ends[a:b]),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())],
                        names=["doc_id", "start", "ids"])
                    a = b

    files = spark.read.parquet(f"{folder}/manifest")
    # One row per file, so a single task can add them up; each file is then read by a task of its own.
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.select("file", before.alias("before")).repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
