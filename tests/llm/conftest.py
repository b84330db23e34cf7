"""Small made-up documents that hold what real corpora surprise with."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, spans int, row int, size int"

# Invented rows; the extra columns bear names that the operators use themselves.
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog near the old river bank today", "en", "a"),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank today", "en", "a"),
    (3, None, "en", "a"),
    (4, "", None, "b"),
    (5, " \n\t ", "de", None),
    (6, "é", "fr", "b"),
    (7, "word " * 30_000, "en", "b"),
    (7, "word " * 30_000, "en", "b"),
    (None, "a row that nobody gave an id", None, None),
    (8, "x" * 50_000, "en", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), "h", 1, 2, 3) for i, text, lang, source in ROWS], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0."""
    return lambda texts, source="a": spark.createDataFrame(
        [(i, text, "en", source) for i, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
