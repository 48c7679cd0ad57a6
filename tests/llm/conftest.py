"""Helpers for small tables that the tests build."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from {doc_id: text}, or from (doc_id, text) pairs, in 3 partitions."""

    def make(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, "en", "s", len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make
