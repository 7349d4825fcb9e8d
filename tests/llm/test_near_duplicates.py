"""Near-duplicate classes against all pairs, and the parts they are made of."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.llm.order_minhash import near_duplicate_classes, similar_in_order
from tests.llm.rows import documents, invented_text, sample_texts


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j, x=x, old=row: old[j - 1] + 1 if x == b[j - 1] else max(left, old[j]), initial=0))
    return row[-1]


def test_alignment_matches_dynamic_programming():
    draw = np.random.default_rng(1)
    for _ in range(300):
        a = draw.integers(0, 40, draw.integers(1, 60))
        b = np.delete(a, draw.integers(0, len(a), draw.integers(0, 4))) if draw.random() < 0.7 else draw.integers(0, 40, draw.integers(1, 60))
        b = np.insert(b, draw.integers(0, len(b) + 1, 3), 99) if draw.random() < 0.5 else b
        common = longest_common(a.tolist(), b.tolist())
        assert similar_in_order(a, b) == (common >= 0.8 * (len(a) + len(b) - common) - 1e-9)


def kmers(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))]


def test_classes_match_all_pairs(spark):
    texts = sample_texts()
    del texts[20]  # 20,000 words take too long by brute force
    base = invented_text(60, 400)
    for i in range(25):  # copies of one text, each like it but unlike one another
        copy = list(base)
        for j in range(6):
            copy[(17 * i + 61 * j) % 400] = f"edit{i}x{j}"
        texts.append(" ".join(copy))
    texts.append(" ".join(base))
    line, rest = invented_text(61, 20), invented_text(62, 800)
    parts = [line + rest[i:i + 80] for i in range(0, 800, 80)]  # a line that comes back ten times, and a copy without the first
    texts += [" ".join(sum(parts, [])), " ".join(sum(parts, [])[20:])]
    grams, parent = [kmers(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = grams[i], grams[j]
        if a and b and len(set(a) & set(b)) > 0.5 * min(len(set(a)), len(set(b))) and root(i) != root(j):
            common = longest_common(a, b)
            if common >= 0.8 * (len(a) + len(b) - common):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark, documents(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_rows_without_id_and_repeated_rows(spark):
    rows = documents(spark, ["a text of six words here", "another one"])
    odd = rows.union(rows).union(rows.withColumn("doc_id", F.lit(None).cast("long")))
    got = sorted((r["doc_id"] is None, r["class_id"]) for r in near_duplicate_classes(spark, odd).collect())
    assert got == [(False, 0), (False, 0), (False, 1), (False, 1), (True, 0), (True, 1)]
    assert near_duplicate_classes(spark, documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (300, 200), (200, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {300: 200}
