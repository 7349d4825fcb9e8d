"""Token counts of texts under a unigram vocabulary, without building the tokens.

A word's best segmentation is the one with the highest sum of piece scores.
An Aho-Corasick automaton lists the pieces that end at each character, and
dynamic programming carries the best score and its number of pieces.  Between
equal scores the piece that starts earlier stays, as in common unigram
tokenizers.  Characters without a piece of their own count as their UTF-8
bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000
#: Characters of the longest word remembered; text without spaces is one long word, seldom met again.
REMEMBERED_LENGTH = 64


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with a score for their rank.

    Scores follow Zipf's law, -ln(rank), for files that only rank their pieces.
    They are multiples of 1/1024, so that sums are exact.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = sum(model.is_unknown(i) or model.is_control(i) or model.is_byte(i) for i in range(len(pieces)))
    return [(p, -round(math.log(max(i - special, len(pieces) if i < special else 0) + 1) * 1024) / 1024) for i, p in enumerate(pieces)]


class WordCounts(dict):
    """The number of tokens of each word, found when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = SPACE + word
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        best, pieces = [0.0], [0]
        for end, matches in enumerate(ending, 1):
            score, count, single = -math.inf, 0, False
            for length, value in sorted(matches, reverse=True):
                single |= length == 1
                if best[end - length] + value > score:
                    score, count = best[end - length] + value, pieces[end - length] + 1
            if not single and best[end - 1] + self.unknown > score:
                score, count = best[end - 1] + self.unknown, pieces[end - 1] + len(text[end - 1].encode())
            best.append(score)
            pieces.append(count)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = pieces[-1]
        return pieces[-1]

    def count(self, text: str) -> int:
        """Tokens of a whole text; every space starts a word, as does the text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, words))


def count_tokens(spark: SparkSession, documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; null and empty texts have none.

    ``vocabulary`` lists pieces with their scores, word starts written as
    U+2581; it is sent to every task.  Repeated rows are counted each.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for batch in batches:
            n = [counts.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], names=["doc_id", "n_tokens"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")
