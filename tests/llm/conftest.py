"""Rows for the tests of this package. All texts are made up for the tests."""

from __future__ import annotations

import pytest

# Columns whose names operators might use themselves.
CLASHES = ["id", "row", "size", "hash", "shard", "block", "place", "words", "count", "kept", "out", "drop", "fp", "of"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
LONG = "one very long text of many words " * 40_000


def frame(spark, rows):
    """``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows as a table of documents with extra columns."""
    full = []
    for doc_id, text, *rest in rows:
        lang, source = rest or ("en", "s")
        full.append((doc_id, text, lang, source, len(text or ""), *[f"{c}-{doc_id}" for c in CLASHES]))
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture()
def docs(spark):
    return lambda rows: frame(spark, rows)


@pytest.fixture()
def odd(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and identifiers."""
    rows = [
        (1, "The first line is here.\nA second line follows it."),
        (1, "The first line is here.\nA second line follows it."),
        (2, "the FIRST line is here. \nÜber allem: naïve 東京 \U0001f600"),
        (3, None, None, None),
        (4, ""),
        (5, " \t\n\r\n "),
        (None, "The first line is here."),
        (None, None, None, None),
        (6, LONG),
        (7, LONG + "again"),
        (8, "12 34 !!! ???"),
    ]
    return frame(spark, rows)


@pytest.fixture()
def none(spark):
    return frame(spark, [])
