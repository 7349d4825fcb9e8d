"""Documents made up for the tests: odd rows, copies, near copies and shared passages."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use inside; documents may carry columns of these names.
CLASHING = "host string, block long, slot int, n_words long, items string, label int, sketch string, score string"


def invented_text(seed: int, n_words: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("bcdfghklmnprst") + draw.choice("aeiouéü") for _ in range(1 + draw.randrange(vocabulary) % 4)) for _ in range(n_words)]


def sample_texts() -> list[str | None]:
    base, other, passage = invented_text(1, 300), invented_text(2, 250), invented_text(3, 70)
    edited = base[:100] + ["edited"] + base[101:]
    return [None, "", " \n\t ", "one", "One two", "one two", " ".join(base), " ".join(base), " ".join(edited), "\n".join(base), " ".join(base[:150] + other[:60]),
            " ".join(other[:90] + passage + other[90:]), " ".join(invented_text(4, 40) + passage + invented_text(5, 40)), " ".join(passage), " ".join(passage[:49]),
            "same line here\nsame line here\nsame line here\n\n\n#*$ <|>", " nbsp　wide É é ẞ\x1c\x85", " ".join(["again"] * 200), " ".join(["a", "b", "c"] * 40),
            "x" * 70_000, " ".join(invented_text(6, 20_000)), *(" ".join(invented_text(seed, 120)) for seed in range(10, 30))]


def documents(spark, texts: list[str | None] | None = None, clashing: bool = True):
    texts = sample_texts() if texts is None else texts
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "h", 1, 2, 3, "i", 4, "k", "z") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, f"{DOCUMENTS}, {CLASHING}")
    return frame if clashing else frame.select("doc_id", "text", "lang", "source", "n_chars")
