"""Fixtures for the corpus operators."""

import pytest

from netcord.llm import queries

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""

    def create_documents(rows):
        return spark.createDataFrame(
            [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        )

    return create_documents


@pytest.fixture(scope="session")
def tokenizer_file():
    return queries.get_tokenizer_path()
