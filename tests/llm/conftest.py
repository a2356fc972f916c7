"""A small documents table with odd rows, made up for the tests."""

import pytest

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (3, "the QUICK brown fox jumps over the lazy dog near the old river bank today"),
    (4, "Completely different words stand in this short text about ships and harbours"),
    (5, None), (6, ""), (7, " \t\n "), (8, "one two"), (9, "one two"), (10, "é" * 3000 + " " + "word " * 4000),
    (None, "A text without an id stands here among the other texts"), (4, "Completely different words stand in this "
                                                                         "short text about ships and harbours"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls, blanks, repeated rows, a long text and columns named like outputs."""
    return spark.createDataFrame([(i, t, "en", 0.5, "x", 1) for i, t in TEXTS],
                                 "doc_id long, text string, lang string, score double, component_id string, kept int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
