"""Words of a corpus that differ by one letter, found through a variable-length gram index.

Each word, with a space as boundary on both sides, is cut into one gram per
letter: the shortest one from there on that is not frequent.  A small dictionary
of frequent grams, pruned to those that hold a given share of all grams, decides
this, so common beginnings get longer grams and shorter lists.

One edit leaves every gram alone that does not cover it.  The most grams that
cover any one letter is thus a word's bound of affected grams, and two words one
edit apart share a gram among the ``bound + 1`` rarest of either.  Only those are
indexed.  The edit lies on one side of the shared gram, so the lists are kept for
the gram together with all letters before it and with all letters after it.
Lists that are still long are split by the word with one letter left out, which
words one edit apart have in common too.  All words that meet in a list are then
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seatwise.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A frequent gram holds at least this share of all grams; there are at most as many as its inverse.
FREQUENT_SHARE = 1 / 50_000
SHORTEST_GRAM = 2
#: Words in an index list that are all compared with each other; longer lists are split.
LONG_LIST = 50

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, A-Z lower-cased; null texts have none."""
    found = documents.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    spelled = found.groupBy("word").agg(F.count("*").alias("n")).where(F.length("word") >= least_letters)
    lowered = spelled.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int, share: float = FREQUENT_SHARE) -> dict[str, int]:
    """Grams below ``longest`` letters that hold ``share`` of all grams, with their number of words."""
    def grams_of(size: int) -> Column:
        bounded = F.concat(F.lit(" "), "word", F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length("word") + 3 - size), lambda at: F.substring(bounded, at, F.lit(size)))

    grams = [grams_of(size) for size in range(SHORTEST_GRAM, longest)]
    total = words.agg(F.sum(sum(F.length("word") + 3 - size for size in range(SHORTEST_GRAM, longest)))).first()[0] or 0
    counts = words.select(F.explode(F.concat(*grams)).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") >= F.lit(max(2.0, share * total))).collect()}


def index_keys(word: str, frequent: dict[str, int], longest: int) -> set[str]:
    """The rarest grams of a word, each with all letters before it and with all after it."""
    text = f" {word} "
    grams, covering = [], [0] * len(text)
    for start in range(len(text) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(text) and end - start < longest and text[start:end] in frequent:
            end += 1
        gram = text[start:end]
        grams.append((frequent.get(gram, 0), gram, start, end))
        for letter in range(start, end):
            covering[letter] += 1
    grams.sort()
    rarest = grams[min(max(covering), len(grams) - 1)][:2]
    return {key for *rank, start, end in grams if tuple(rank) <= rarest for key in (text[:end], text[start:])} - {text}


def _near_pairs(listed: DataFrame) -> DataFrame:
    """Pairs of words that share a ``key`` and are one edit apart; ``low`` is the one with the smaller ``word``."""
    lists = listed.groupBy("key").agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
    pairs = lists.select("words", F.explode("words").alias("low")).select("low", F.explode("words").alias("high"))
    return pairs.where((F.col("low.word") < F.col("high.word")) & (F.levenshtein("low.word", "high.word", 1) == 1))


def near_words(spark: SparkSession, words: DataFrame, shortest_word: int = LEAST_LETTERS, long_list: int = LONG_LIST,
               share: float = FREQUENT_SHARE) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of all words one inserted, deleted or replaced letter apart, both ways.

    ``words`` has distinct ``word`` of at least ``shortest_word`` letters, and ``n``.
    """
    # With grams no longer than the shortest word, at least one gram outlives any edit.
    frequent = spark.sparkContext.broadcast(frequent_grams(words, shortest_word, share))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sorted(index_keys(word, frequent.value, shortest_word)) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.string()))], names=["word", "n", "keys"])

    posted = words.select("word", "n").mapInArrow(post, "word string, n long, keys array<string>").select("word", "n", F.explode("keys").alias("key"))
    posted = posted.withColumn("listed", F.count("*").over(Window.partitionBy("key"))).where("listed > 1")
    posted = materialize(posted, spark, "gram-index")
    one_left_out = F.transform(F.sequence(F.lit(1), F.length("word")), lambda at: F.concat(
        F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word"))))
    in_long_lists = posted.where(F.col("listed") > long_list).select("word", "n").distinct()
    split = in_long_lists.select("word", "n", F.explode(F.array_distinct(F.array_append(one_left_out, F.col("word")))).alias("key"))
    pairs = _near_pairs(posted.where(F.col("listed") <= long_list)).union(_near_pairs(split)).distinct()
    both_ways = pairs.select(F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high")))).alias("pair"))
    return both_ways.select("pair.low.word", "pair.low.n", F.col("pair.high.word").alias("near"), F.col("pair.high.n").alias("near_n"))


def spelling_variants(spark: SparkSession, documents: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts.

    Words are runs of letters, A-Z lower-cased, with at least ``LEAST_LETTERS``
    letters and ``LEAST_COUNT`` occurrences (``n``).  ``n_near`` counts the words
    one edit away.  ``form`` is the most frequent of these, the first in
    code-point order on ties, if it is at least twice as frequent as the word;
    else null.  ``root`` is where following forms ends, the word itself without a
    form.  Null texts and an empty table give no words; repeated rows count each.
    """
    words = materialize(count_words(documents), spark, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(spark, words, long_list=long_list).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    has_form = form_n >= 2 * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, form_n).alias("form_n"))
    forms = materialize(forms.withColumn("root", F.coalesce("form", "word")), spark, "forms")
    # Each step is to a word twice as frequent, so a few doublings reach the end of any chain.
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further")).where("root <> further")
        moved = forms.join(further, "root", "left")
        if moved.where("further is not null").isEmpty():
            return forms.select("word", "form", "root", "n", "n_near", "form_n")
        forms = materialize(moved.withColumn("root", F.coalesce("further", "root")).drop("further"), spark, "forms")
