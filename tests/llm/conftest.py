"""Table builder shared by the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from ``(doc_id, text)`` pairs."""

    def build(rows):
        full = [(i, text, "en", "web", None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
