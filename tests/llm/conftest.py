"""Shared document and vocabulary fixtures for the corpus operator tests."""

import pytest
import tiktoken

from factwatch.llm import bpe, tables
from factwatch.llm.queries import RANK_FILE, resolve_tokenizer_path
from tests.llm.corpus import make_documents, edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return make_documents(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def library_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def crowded(monkeypatch):
    """Force every key that occurs at least three times through the skewed-key code path."""
    monkeypatch.setattr(tables, "PROBE_ONE_IN", 1)
    monkeypatch.setattr(tables, "CROWDED_IN_PROBE", 3)
