"""Made-up documents for the corpus tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, node long, bag long"


def words(seed: int, n: int) -> list[str]:
    """Made-up words, the same for a seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(n)]


def frame(spark, rows):
    """Documents (doc_id, text, lang) with more columns, whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 0.5, 7, 7) for i, t, lang in rows], DOCS)
