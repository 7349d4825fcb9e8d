"""The corpus operators over a folder of Parquet tables, with production parameters.

Each function takes ``(spark, folder)`` and returns one row per document or
page, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (
    contamination, host_quality, license_scan, order_minhash, page_text, periodic_runs, repeated_passages, source_mix, token_counts,
    token_files, toxicity, url_rules,
)
from seatwise.session import scratch_path

#: Hosts (with their subdomains) and path beginnings that crawls skip or take.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    return url_rules.judge_urls(spark, _table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, action string"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return order_minhash.near_duplicate_classes(spark, _table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from which."""
    found = contamination.find_benchmark_passages(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = token_counts.ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(spark, _table(spark, folder, "documents"), vocabulary)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a third of the ids is held out from training."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = toxicity.train(documents, _table(spark, folder, "labels").where(~held_out))
    return (toxicity.score(spark, documents, weights)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules of documents and hosts keep it."""
    return host_quality.judge_documents(spark, _table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order that mixes sources by the square root of their size."""
    return source_mix.mix_sources(spark, _table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_main_text(spark, _table(spark, folder, "pages"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words an earlier document's passages take away, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D ]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, how many they are and their checksum, read from the written files."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = token_files.read_token_files(spark, files)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its longest run of repeated words and digests of all runs and of the text that collapsing them leaves."""
    found = periodic_runs.collapse_runs(documents)
    by_length = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("top", F.array_max(by_length)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
