"""Fixtures for the corpus tests: the reference tokenizer and the generated documents."""

import pytest
from tokenizers import Tokenizer

from holdshort.llm.queries import read_corpus_table
from holdshort.llm.vocabularies import read_byte_bpe


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_byte_bpe())


@pytest.fixture(scope="session")
def generated(spark, data_dir) -> dict:
    """Return the generated documents keyed by ``doc_id``."""
    return {
        row.doc_id: row
        for row in read_corpus_table(spark, str(data_dir), "documents").collect()
    }
