"""Small document tables for the operator tests; all text is made up."""

import pytest

LONG = "word " * 60_000 + "end."


@pytest.fixture()
def odd_texts():
    """Null, empty, blank, repeated, very long and non-Latin texts."""
    return [
        None,
        "",
        " \t\r\n ",
        "The quick brown fox jumps over the lazy dog near the old river bank.",
        "The quick brown fox jumps over the lazy dog near the old river bank.",
        "naïve café — 東京は晴れです。 ok next",
        LONG,
    ]


@pytest.fixture()
def make_docs(spark):
    def make(texts, **extra):
        """Rows of doc_id and text, with constant string columns ``extra``."""
        names = "".join(f", {name} string" for name in extra)
        rows = [(i, t, *extra.values()) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, f"doc_id long, text string{names}")

    return make
