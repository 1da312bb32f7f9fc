from __future__ import annotations

import os

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, sample, write_corpus_tables


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(small_data) -> list[dict]:
    """Return unsorted sample and edge-case documents with non-contiguous IDs and null fields."""
    edge_case_docs = [
        {
            "doc_id": 10**12 - 7 * i,
            "text": text,
            "lang": None,
            "source": None if i % 2 else "src0",
            "n_chars": None,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return edge_case_docs + sample(small_data, "documents")[::-1]


@pytest.fixture(scope="session")
def corpus_data(documents, small_data, tmp_path_factory) -> str:
    tables = {name: sample(small_data, name) for name in ("benchmark", "pages")}
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, **tables
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_corpus_tables(tmp_path_factory.mktemp("empty"))
