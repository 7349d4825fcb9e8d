"""Spelling variants, periodic runs and token files against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from seatwise.llm import token_files
from seatwise.llm.periodic_runs import collapse_runs
from seatwise.llm.queries import run_digests
from seatwise.llm.spelling_variants import near_words, spelling_variants
from seatwise.session import scratch_path
from tests.llm.rows import documents, sample_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def brute_variants(texts):
    lower = [re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit_apart(w, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = form if form and counts[form] >= 2 * n else None
        out[w] = [forms[w], None, n, len(near), counts.get(forms[w])]
    for w, row in out.items():
        row[1] = w
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {w: tuple(row) for w, row in out.items()}


@pytest.mark.parametrize("long_list", [50, 2])
def test_spelling_variants_match_brute_force(spark, long_list):
    draw = random.Random(7)
    # Made-up words over few letters, so that many are one edit apart.
    words = [" ".join("".join(draw.choices("abé", (6, 3, 1), k=draw.choice([4, 5, 6, 8]))) for _ in range(1500)) for _ in range(3)]
    texts = [*sample_texts(), *words, "ABABA-Ababa_ababa É Éaaaa Éaaaa Éaaaa éaaaa"]
    found = spelling_variants(spark, documents(spark, texts), long_list).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == brute_variants(texts) and len(found) == len({r["word"] for r in found})


def test_near_words_under_any_gram_dictionary(spark):
    draw = random.Random(8)
    words = sorted({"".join(draw.choices("ab", k=draw.choice([5, 6, 7]))) for _ in range(90)})
    expected = {(a, b) for a in words for b in words if one_edit_apart(a, b)}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    for share in (0, 0.02, 1):
        assert {(r["word"], r["near"]) for r in near_words(spark, table, share=share).collect()} == expected


def test_no_words_without_texts(spark):
    assert spelling_variants(spark, documents(spark, [None, ""]).where("doc_id < 0")).count() == 0


def brute_runs(words):
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            size = i - start + q
            if size >= max(6, 4 * q) and not any(words[start:start + size - p] == words[start + p:start + size] for p in range(1, q)):
                out.append((start, size, q))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def texts_with_repeats():
    """Made-up texts in which stretches of a few words repeat."""
    draw, texts = random.Random(5), []
    for _ in range(300):
        words = [f"w{draw.randrange(draw.choice([1, 2, 5, 40]))}" for _ in range(draw.randrange(130))]
        for _ in range(draw.randrange(4) if len(words) > 10 else 0):
            start, period = draw.randrange(len(words)), draw.randrange(1, 30)
            for i in range(start + period, min(len(words), start + period * draw.randrange(1, 9) + draw.randrange(period))):
                words[i] = words[i - period]
        texts.append(draw.choice([" ", " \n"]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = [*texts_with_repeats(), *(t for t in sample_texts() if not t or len(t) < 5000)]
    rows = documents(spark, texts)
    found = {r["doc_id"]: r for r in collapse_runs(rows).collect()}
    digests = {r["doc_id"]: r for r in run_digests(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        gone = {i for start, size, q in runs for i in range(start + q, start + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert [tuple(r) for r in found[i]["runs"]] == runs and found[i]["collapsed_text"] == kept and found[i]["n_words"] == len(words)
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[i])[1:] == (len(runs), *top, top[0] if top[0] is None else 1000 * top[1] // top[2],
                                         hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_a_long_text_of_long_periods(spark):
    words = [f"x{i}" for i in range(3000)] * 5 + ["end"] + ["a", "b"] * 40_000
    runs = collapse_runs(documents(spark, [" ".join(words)])).first()["runs"]
    assert [tuple(r) for r in runs] == [(0, 15_000, 3000), (15_001, 80_000, 2)]


def test_token_files_round_trip(spark):
    texts = [*sample_texts(), "a<|endoftext|>b", "don't  stop.\n\n Now\x1c !　x", None]
    rows = documents(spark, texts)
    rows = rows.union(rows.where("doc_id = 5"))
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(rows, folder, TOKENIZER)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    model, start = Tokenizer.from_file(TOKENIZER), 0
    assert [r["doc_id"] for r in found] == sorted([*range(len(texts)), 5])
    for row in found:
        ids = np.array([*model.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert row["start"] == start and zlib.crc32(row["ids"]) == zlib.crc32(ids) and bytes(row["ids"]) == ids
        start += len(ids) // 4


def test_token_files_of_rows_without_ids_and_of_none(spark):
    rows = spark.createDataFrame([(None, "b"), (None, "a"), (3, None)], "doc_id long, text string")
    for table, ids in ((rows, [None, None, 3]), (rows.where("doc_id = 0"), [])):
        folder = scratch_path(spark, "token-test")
        token_files.write_token_files(table, folder, TOKENIZER)
        assert [r["doc_id"] for r in token_files.read_token_files(spark, folder).orderBy("start").collect()] == ids


def test_any_range_of_ids_is_read_alone(tmp_path):
    draw = np.random.default_rng(3)
    ids = np.where(draw.random(5000) < 0.03, 2**32 - 1, draw.integers(0, 300, 5000)).astype(np.uint32)
    writer = token_files.TokenFileWriter(str(tmp_path / "a.ids"))
    writer.add(1, ids)
    writer.close()
    file = token_files.TokenFile(str(tmp_path / "a.ids"))
    for first, end in ((0, 5000), (0, 0), (127, 129), (4990, 5000), (300, 2000)):
        assert (file.read(first, end) == ids[first:end]).all()
