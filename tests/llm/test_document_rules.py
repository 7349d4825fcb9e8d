"""Contamination, quality measures and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages
from seatwise.llm.contamination import find_benchmark_passages
from seatwise.llm.host_quality import host_verdicts, judge_documents
from seatwise.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, invented_text, sample_texts

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def covered(n, starts, size):
    return {i for s in starts for i in range(s, s + size) if i < n}


def brute_contamination(texts, items):
    windows = {}
    for item_id, text in items:
        words = PLAIN_WORD.findall(lower(text))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    sizes, out = {len(w) for w in windows}, {}
    for doc_id, text in enumerate(texts):
        words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i:i + size]))
                if owners:
                    found |= owners
                    hit |= set(range(i, i + size))
        out[doc_id] = (len(words), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_contamination_matches_brute_force(spark):
    texts = sample_texts()
    passage = PLAIN_WORD.findall(lower(texts[13]))
    items = [(1, " ".join(passage[5:30])), (2, "ONE, two!"), (3, None), (4, "..."), (10, " ".join(passage[5:30])), (None, "nbsp"), (11, texts[17]), (12, "same line")]
    texts += [" ".join(invented_text(40, 500) + passage[5:18]), " ".join(passage[5:17])]
    found = find_benchmark_passages(spark, documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found}
    assert len(found) == len(texts) and got == brute_contamination(texts, items)


def test_contamination_in_several_passes(spark, monkeypatch):
    from seatwise.llm import contamination
    texts = sample_texts()
    items = [(i, " ".join((t or "").split()[3:40])) for i, t in enumerate(texts)]
    monkeypatch.setattr(contamination, "PASS_BYTES", 1500)
    found = find_benchmark_passages(spark, documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found} == brute_contamination(texts, items)


def brute_measures(text):
    text = text or ""
    words = SPACED_WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = covered(len(words), [i for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1], 5)
    lines, n_dup = set(), 0
    for line in text.split("\n"):
        if SPACED_WORD.search(line):
            n_dup += line in lines
            lines.add(line)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(repeated), failed


def test_quality_measures_match_brute_force(spark):
    texts = sample_texts() + ["a b\na b\r\na b\r\n\r\nc", "\n\n", "tail\n", "\na\n\na"]
    got = {r["doc_id"]: r for r in judge_documents(spark, documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == brute_measures(text), doc_id
        assert not (r["base_failed"] and r["kept"])


def test_a_bad_host_loses_its_good_documents(spark):
    good = [" ".join(invented_text(100 + i, 60)) for i in range(90)]
    rows = [(i, good[i] if i % 3 or i % 30 == 0 else "too short", None, f"host{i % 3}", None) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(spark, frame).collect()}
    assert kept == {i: i % 3 != 0 for i in range(90)}


def test_bad_hosts_are_found_among_many_hosts_of_one_document(spark):
    hosts = [(f"single{i}", 1, int(i % 20 == 0)) for i in range(9900)] + [(f"large{i}", 200, 200 if i < 5 else 4) for i in range(100)]
    rows = spark.createDataFrame(hosts, "host string, n int, bad int").selectExpr("host", "bad", "explode(sequence(1, n)) AS i")
    verdicts = host_verdicts(rows, F.col("i") <= F.col("bad")).where("not host_kept").collect()
    assert {r["host"] for r in verdicts} == {f"large{i}" for i in range(5)}


def brute_passages(texts):
    first = {}
    for doc_id, text in enumerate(texts):
        words = SPACED_WORD.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(hash(tuple(words[i:i + 50])), doc_id)
    out = {}
    for doc_id, text in enumerate(texts):
        words = SPACED_WORD.findall(text or "")
        gone = covered(len(words), [i for i in range(len(words) - 49) if first[hash(tuple(words[i:i + 50]))] < doc_id], 50)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_repeated_passages_match_brute_force(spark):
    texts = sample_texts()
    shared = texts[20].split()
    texts += [" ".join(invented_text(50 + i, 30 + i) + shared[i * 11:i * 11 + 47 + i] + invented_text(90 + i, 20)) for i in range(12)]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], " ".join(SPACED_WORD.findall(r["kept_text"])))
           for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == brute_passages(texts)


def test_what_is_left_keeps_its_spacing(spark):
    passage = " ".join(invented_text(3, 60))
    texts = [passage, f"first line\n\n{passage}\nlast  line\n", f"  {passage}", "untouched \n text "]
    got = {r["doc_id"]: (r["kept_text"], r["other"]["source"]) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (passage, None), 1: ("first line\n\nlast  line\n", "s1"), 2: ("  ", "s2"), 3: ("untouched \n text ", "s0")}


def test_documents_without_id_come_last(spark):
    passage, own = " ".join(invented_text(3, 60)), " ".join(invented_text(4, 60))
    rows = [(7, passage), (None, f"{passage} {own}"), (None, own), (None, None)]
    frame = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["kept_text"]) for r in remove_repeated_passages(frame).collect())
    assert got == [(0, 0, ""), (0, 60, own), (0, 120, own), (7, 60, passage)]
    kept = cut_repeated_passages(spark, frame, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, ""), (0, own), (0, own), (7, passage)]


@pytest.mark.parametrize("rule", ["contamination", "quality", "passages"])
def test_empty_table(spark, rule):
    none = documents(spark, [])
    result = {"contamination": lambda: find_benchmark_passages(spark, none, spark.createDataFrame([], "item_id long, text string")),
              "quality": lambda: judge_documents(spark, none), "passages": lambda: remove_repeated_passages(none)}[rule]()
    assert result.count() == 0


def test_repeated_rows_are_judged_each(spark):
    twice = documents(spark).union(documents(spark))
    assert judge_documents(spark, twice).count() == remove_repeated_passages(twice).count() == 2 * len(sample_texts())
