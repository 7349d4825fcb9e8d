"""From raw documents to a mixed training corpus.

STAGES lists the steps.  Each takes the documents that the step before it kept
and returns those it keeps, with the columns of the documents table; the last
adds the reading order.  Every step's result is written as Parquet before the
next begins, so a lost executor costs no more than the tasks it ran.

Rows without an id, and rows that share one, are documents of their own in every
step: each is judged by its own text, and of equal rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.contamination import find_benchmark_passages
from seatwise.llm.host_quality import judge_documents
from seatwise.llm.order_minhash import near_duplicate_classes
from seatwise.llm.repeated_passages import remove_repeated_passages
from seatwise.llm.source_mix import mix_sources
from seatwise.session import materialize


#: The column that keeps the id a document came with while a step tells rows apart.
GIVEN_ID = "_given_doc_id"


def _with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a ``doc_id`` that no other row has, and the one they came with as ``GIVEN_ID``.

    Rows without an id or with a shared one get new ids above all others.  They
    are written once, so that a repeated task cannot number them anew.
    """
    shared = materialize(docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id"), spark, "shared-ids")
    docs = docs.withColumn(GIVEN_ID, F.col("doc_id"))
    if shared.isEmpty():
        return docs
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    unclear = docs.where("doc_id is null").unionByName(docs.join(shared, "doc_id", "left_semi"))
    renamed = materialize(unclear.withColumn("doc_id", F.monotonically_increasing_id() + F.lit(last + 1)), spark, "new-ids")
    return docs.where("doc_id is not null").join(shared, "doc_id", "left_anti").unionByName(renamed)


def _with_given_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col(GIVEN_ID)).drop(GIVEN_ID)


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not rejected; written first, so that Spark knows whether the ids fit a broadcast."""
    return _with_given_ids(docs.join(materialize(rejected.select("doc_id"), spark, "rejected"), "doc_id", "left_anti").select(docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host whose documents mostly do."""
    docs = _with_own_ids(spark, docs)
    return _without(spark, docs, judge_documents(spark, docs).where(~F.col("kept")))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    docs = _with_own_ids(spark, docs)
    return _without(spark, docs, near_duplicate_classes(spark, docs).where("doc_id <> class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; documents with nothing left go."""
    # No document without an id is earlier than another one.
    rows = _with_own_ids(spark, docs).withColumn("doc_id", F.when(F.col(GIVEN_ID).isNotNull(), F.col("doc_id")))
    left = remove_repeated_passages(rows).where("n_removed < n_words or n_removed = 0")
    text = {"doc_id": F.col("other")[GIVEN_ID], "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*(text.get(c, F.col("other")[c]).alias(c) for c in docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items in a twentieth of their words or more."""
    docs = _with_own_ids(spark, docs)
    found = find_benchmark_passages(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(spark, docs, found.where("contaminated"))


def order_by_source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the block and slot in which a training run reads each document."""
    docs = _with_own_ids(spark, docs.drop("block", "slot", "on_target"))
    order = materialize(mix_sources(spark, docs).select("doc_id", "block", "slot", "on_target"), spark, "order")
    return _with_given_ids(docs.join(order, "doc_id"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_near_duplicate),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", order_by_source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
