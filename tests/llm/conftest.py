"""Small tables for the corpus operations."""

import os

import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table, with two columns whose names clash with results, from (doc_id, text) rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id bigint, text string, kept string, slot int")
    return build


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
