"""Small tables for the text operators."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts (or tuples of id, text, lang, source)."""
    def build(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", f"site{i % 3}") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in full], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
