"""The pipeline's steps on documents made up for the test, some without an id and some that share one."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_benchmark_copies, keep_good_quality, keep_one_near_duplicate, order_by_source_mix
from tests.llm.rows import DOCUMENTS, invented_text


def text(seed: int, n_words: int = 120) -> str:
    return " ".join(invented_text(seed, n_words, 4000))


def docs(spark, rows):
    return spark.createDataFrame([(doc_id, t, "en", f"s{i % 2}", len(t or "")) for i, (doc_id, t) in enumerate(rows)], DOCUMENTS)


def kept(frame):
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    good = [(None, text(1)), (None, text(2)), (7, text(3)), (8, text(4)), (8, text(5))]
    junk = [(None, "again " * 50), (8, "again " * 50), (9, "too short"), (None, None)]
    assert kept(keep_good_quality(spark, docs(spark, good + junk), "")) == sorted(good, key=str)

    item = text(50, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked = [(None, f"{text(6)} {item}"), (8, f"{text(7)} {item}"), (10, item)]
    assert kept(drop_benchmark_copies(spark, docs(spark, good + leaked), str(tmp_path))) == sorted(good, key=str)


def test_one_of_equal_rows_stays(spark):
    edited = text(1, 300).replace(" ", " edited ", 1)
    rows = [(3, text(1, 300)), (3, text(1, 300)), (None, text(2)), (None, text(2)), (4, text(3)), (None, text(3)), (None, edited), (5, text(4))]
    left = kept(keep_one_near_duplicate(spark, docs(spark, rows), ""))
    assert len(left) == 4 and {(4, text(3)), (5, text(4)), (None, text(2))} < set(left)


def test_passages_of_rows_without_own_ids_are_cut(spark):
    passage = text(9, 60)
    rows = [(1, f"{text(1)} {passage}"), (None, f"{passage} {text(2)}"), (6, f"{passage} {text(3)}"), (6, f"{passage} {text(4)}"), (None, passage)]
    assert kept(cut_repeated_passages(spark, docs(spark, rows), "")) == sorted([rows[0], (None, text(2)), (6, text(3)), (6, text(4))], key=str)


def test_every_row_has_a_place_in_the_order(spark):
    rows = [(1, text(1)), (1, text(1)), (None, text(2)), (None, None), (2, "")]
    mixed = order_by_source_mix(spark, docs(spark, rows), "")
    assert kept(mixed) == sorted(rows, key=str) and mixed.where("slot is null or block is null").count() == 0


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s[0])
def test_empty_tables(spark, stage, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage[1](spark, docs(spark, []), str(tmp_path)).count() == 0
