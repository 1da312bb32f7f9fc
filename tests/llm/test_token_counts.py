"""Tests that token counts derived from BPE merges match the reference tokenizer libraries."""

from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetwatt.llm import jobs
from fleetwatt.llm.token_counts import (
    SentencePieceCounter,
    count_merges,
    count_tokens,
    get_counter_factory,
)
from tests.llm.corpus import collect_by_id, make_documents_df

# Pre-tokenization pattern that byte-level BPE uses to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model_path):
    return SentencePieceCounter(Path(model_path).read_bytes())


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_50k.json",
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def byte_level(request, tokenizer_dir):
    """Return a byte-level tokenizer's path, token counter and reference encode function."""
    path = f"{tokenizer_dir}/{request.param}"
    if path.endswith(".json"):
        return path, get_counter_factory(path)(), Tokenizer.from_file(path).encode
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token_b64): int(rank) for token_b64, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return path, get_counter_factory(path)(), encoding.encode_ordinary


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("aaab", {"aa": 0, "aab": 1}) == 1
    assert count_merges("", {}) == count_merges("a", {"a": 0}) == 0


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" ▁the.=\r\n;é日", max_size=60), min_size=1, max_size=4
    )
)
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" 'sthe.=1\r\n\xa0é日", max_size=60), min_size=1, max_size=4
    )
)
def test_counts_match_byte_level_libraries(byte_level, texts):
    _, counter, encode = byte_level
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_counts_document_tokens_with_byte_level_tokenizers(
    spark, byte_level, documents
):
    path, _, encode = byte_level
    texts = [doc["text"] for doc in documents]
    counts = sorted(count_tokens(make_documents_df(spark, texts), path).collect())
    assert [row.n_tokens for row in counts] == [
        len(encode(text or "")) for text in texts
    ]


def test_rejects_tokenizer_that_is_not_plain_byte_level_bpe(tokenizer_dir):
    with pytest.raises(ValueError, match="plain byte-level"):
        get_counter_factory(f"{tokenizer_dir}/word_bpe_49k.json")


def test_job_counts_tokens_per_document(spark, corpus_data, documents, library):
    counts = collect_by_id(jobs.document_token_counts(spark, corpus_data))
    assert len(counts) == len(documents)
    for doc in documents:
        text = doc["text"] or ""
        n_tokens = len(library.encode(text))
        assert counts[doc["doc_id"]][1:] == (
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        )
    assert {row.over_limit for row in counts.values()} == {True, False}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model_path):
    docs = make_documents_df(spark, ["the cat", "the cat", None], ids=[1, 1, None])
    counts = count_tokens(docs, model_path, keep=docs.columns)
    assert counts.columns.count("n_tokens") == 1
    actual = [(row.doc_id, row["odd.name"], row.n_tokens) for row in counts.collect()]
    assert actual == [(1, "extra", 2), (1, "extra", 2), (None, "extra", 0)]


def test_empty_table_produces_no_counts(spark, empty_data):
    assert jobs.document_token_counts(spark, empty_data).collect() == []
