"""Documents that tests build themselves."""

from __future__ import annotations

import pytest

ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one two three four",
    "Élan vital du 世界 \U0001f600 fin",
    "same words again " * 60,
    "x" * 5000,
]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Rows from texts, numbered from 0, or from (doc_id, text) pairs, with extra columns of clashing names."""

    def make(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made", 0, "extra") for i, t in pairs]
        names = "doc_id long, text string, lang string, source string, n_chars long, {} string"
        return lambda extra="n_words": spark.createDataFrame(rows, names.format(extra))

    return lambda texts, extra="n_words": make(texts)(extra)


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids and texts, white space only, very long words, repeated rows."""
    return make_docs([*enumerate(ODD_TEXTS), *enumerate(ODD_TEXTS), (None, "one two three four"), (None, None)])
