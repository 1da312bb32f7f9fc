"""Tests that batched word splitting matches regexes applied to one text at a time."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, repeat, unhex

from fleetwatt.llm import words
from fleetwatt.llm.batches import map_texts
from tests.llm.corpus import ascii_lower, tokenize_on_whitespace

TEXTS = st.lists(
    st.text("aZ09 \t\n\x0b\x1c\x00.-_`éÉßẞΣς\u00a0\u0301日😀", max_size=12), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_each_splitter_matches_reference_regex(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert words.split_on_whitespace(batch).as_lists().to_pylist() == [
        tokenize_on_whitespace(text) for text in texts
    ]
    assert words.split_on_punctuation(batch).as_lists().to_pylist() == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert words.split_casefolded_words(batch).as_lists().to_pylist() == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold()) for text in texts
    ]


def test_cache_computes_each_chunk_once_until_capacity_is_exceeded():
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pc.utf8_length(chunks)

    cache = words.ChunkCache(compute_lengths, capacity=4)
    for batch in (
        ["a", "bb", "a"],
        ["ccc", "bb"],
        [],
        ["dddd", "eeeee", "a"],
        ["ccc", "bb"],
    ):
        assert cache(pa.array(batch, pa.string())).to_pylist() == list(map(len, batch))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "eeeee", "ccc"]


def test_batches_respect_byte_limit_and_contain_valid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8.
    text = concat(unhex(lit("FF")).cast("string"), repeat(lit("x"), 100_000))
    docs = spark.range(0, 200, 1, 1).select(text.alias("text"))

    def describe_batch(texts):
        return [[len(texts)] * len(texts), [text[0] for text in texts.to_pylist()]]

    rows = map_texts(
        docs, "text", [], "batch_rows int, first string", describe_batch
    ).collect()
    assert len(rows) == 200 and max(row.batch_rows for row in rows) < 50
    assert {row.first for row in rows} == {"\ufffd"}
