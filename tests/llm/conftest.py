"""Tables with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from rows import DOCS, frame, words


@pytest.fixture
def odd_docs(spark):
    """NULLs in every column, empty and very long texts, ties and repeated rows."""
    long = " ".join(words(1, 30_000))
    return frame(spark, [
        (1, "one text", "en"), (1, "one text", "en"), (2, "one text", None), (3, None, "en"), (4, "", "en"),
        (None, "one text", "en"), (5, long, "en"), (6, " \n\t ", "de"), (7, "12 345 !?", "de"), (8, "Œuvre žluťoučký 漢字", "fr"),
    ])


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
