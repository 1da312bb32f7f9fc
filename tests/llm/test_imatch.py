"""Tests for I-Match: lexicon and digests against brute force, and sensitivity to edits."""

import math
import struct
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from fleetwatt.llm import imatch, jobs
from tests.llm.corpus import collect_by_id, make_documents_df, sample
from tests.support import get_physical_plan


def extract_terms(text):
    return set(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").replace("İ", "I").casefold())
    )


@pytest.fixture(scope="module")
def lexicon(spark, corpus_data):
    return imatch.build_lexicon(jobs.read(spark, corpus_data, "documents"), 2.0, 5.0)


@pytest.fixture(scope="module")
def band(documents):
    doc_freqs = Counter(
        term for doc in documents for term in extract_terms(doc["text"])
    )
    return {
        term for term, n in doc_freqs.items() if 2 <= math.log(len(documents) / n) <= 5
    }


def similarity_to_first(spark, lexicon, texts):
    df = imatch.with_fingerprints(make_documents_df(spark, texts), lexicon)
    similarity = imatch.fingerprint_similarity(
        lit(df.first().fingerprint), col("fingerprint")
    )
    return [row[0] for row in df.select(similarity).collect()][1:]


def test_lexicon_contains_exactly_the_terms_in_idf_band(lexicon, band):
    assert {row.term for row in lexicon.terms.collect()} == band
    assert lexicon.size == len(band) and "the" not in band


def test_first_digest_hashes_sorted_lexicon_terms(spark, corpus_data, lexicon, band):
    docs = jobs.read(spark, corpus_data, "documents")
    for row in imatch.with_fingerprints(docs, lexicon).collect():
        terms = extract_terms(row.text)
        hashes = sorted(
            map(xxh3_64_intdigest, terms & band if len(terms & band) >= 5 else terms)
        )
        digest = (
            xxh3_64_hexdigest(struct.pack(f"<{len(hashes)}Q", *hashes))
            if hashes
            else ""
        )
        assert row.fingerprint.split("-")[0] == digest


def test_similarity_decreases_with_edit_size(spark, lexicon, band):
    terms = sorted(band)
    base, others = terms[:400], terms[400:800]
    edits = [
        base,
        [*base[::-1], "The", "unheardof", base[0].upper()],
        base[1:],
        base[30:],
        others,
        [],
    ]
    same, small_edit, large_edit, unrelated, empty = similarity_to_first(
        spark, lexicon, map(" ".join, edits)
    )
    assert same == 1 > small_edit > large_edit > unrelated == empty == 0


@pytest.mark.parametrize("n_terms", [40, 200, 1000])
def test_distinguishes_half_overlap_from_unrelated_text(spark, lexicon, band, n_terms):
    terms = sorted(band, key=xxh3_64_intdigest)
    half = n_terms // 2
    assert len(terms) >= 2 * n_terms
    texts = [" ".join(terms[start : start + n_terms]) for start in (0, half, n_terms)]
    overlapping, unrelated = similarity_to_first(spark, lexicon, texts)
    assert 0.5 > overlapping > unrelated == 0


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    assert similarity_to_first(
        spark, lexicon, ["zzyzx qqq", "QQQ, zzyzx", "xyzzy"]
    ) == [1, 0]
    assert similarity_to_first(spark, lexicon, [None, "", "..."]) == [1, 1]


def test_join_fallback_matches_broadcast_lexicon(spark, lexicon, documents):
    texts = [doc["text"] for doc in documents[:40]] * 2
    docs = make_documents_df(spark, texts, ids=[None, 1] * 40)
    broadcast_df, joined_df = (
        imatch.with_fingerprints(docs, lexicon, broadcast_terms=limit)
        for limit in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns == docs.columns
    assert Counter(broadcast_df.collect()) == Counter(joined_df.collect())


def test_job_fingerprints_match_for_duplicates_and_rarely_collide(spark, medium_data):
    fingerprints = collect_by_id(jobs.document_fingerprints(spark, medium_data))
    pairs = {
        (doc["text"], fingerprints[doc["doc_id"]][1])
        for doc in sample(medium_data, "documents")
    }
    assert len(dict(pairs)) == len(pairs) < 1.05 * len(set(dict(pairs).values()))


def test_empty_table_produces_empty_lexicon(spark):
    lexicon = imatch.build_lexicon(make_documents_df(spark, []))
    assert lexicon.size == 0
    assert (
        imatch.with_fingerprints(make_documents_df(spark, []), lexicon).collect() == []
    )
    assert similarity_to_first(spark, lexicon, ["a b", "b a"]) == [1]


def test_multiple_text_columns_share_one_python_worker(spark):
    df = spark.createDataFrame(
        [("some words", "Words, some!")], "text string, title string"
    )
    columns = {"of_text": "text", "of_title": "title"}
    fingerprinted_df = imatch.with_fingerprints(df, imatch.build_lexicon(df), columns)
    assert get_physical_plan(fingerprinted_df).count("ArrowEvalPython") == 1
    (row,) = fingerprinted_df.collect()
    assert row.of_text == row.of_title
