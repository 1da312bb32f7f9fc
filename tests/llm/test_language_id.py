"""Tests for language identification: hand-computed backoff scores and held-out accuracy."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from fleetwatt.llm import jobs
from fleetwatt.llm.language_id import LanguageIdentifier, fit_language_identifier
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, sample

FEATURES = [
    ("aa", 0, "sol", 0.3),
    ("bb", 0, "sol", 0.1),
    ("bb", 3, " so", 0.8),
    ("aa", 3, " so", 0.2),
    ("aa", 3, "ña ", 0.5),
    ("bb", 3, "ña ", 0.5),
    ("aa", 1, "o", 0.9),
    ("bb", 1, "o", 0.1),
]


@pytest.mark.parametrize(
    "text, language, score",
    [
        # A known word uses its word-level score, even if its n-grams favor the other language.
        ("Sol!", "aa", 0.75),
        # An unseen word backs off to the mean score of its longest known n-grams.
        ("solo", "bb", 0.8),
        ("soña", "bb", 2 / 3),
        ("oso", "aa", 0.9),
        ("sol 42 sol", "aa", 0.75),
        # With no known features, the languages tie and the first one is chosen.
        ("xyz", "aa", 0.5),
        ("42 \u0301?", "und", 0.0),
    ],
)
def test_backs_off_from_words_to_shorter_ngrams(text, language, score):
    features = pa.table(
        list(map(list, zip(*FEATURES))), ["lang", "width", "feature", "frequency"]
    )
    languages, scores = LanguageIdentifier(features).classify(pa.array([text]))
    assert (languages[0], scores[0]) == (language, pytest.approx(score))


def test_predicts_language_of_held_out_documents(spark, medium_data):
    predictions = collect_by_id(jobs.language_predictions(spark, medium_data))
    is_correct = []
    for doc in sample(medium_data, "documents"):
        row = predictions.pop(doc["doc_id"])
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0.25 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert not predictions and sum(is_correct) > 0.98 * len(is_correct) > 200


def test_training_excludes_held_out_rows_and_small_model_is_accurate(
    spark, corpus_data
):
    docs = jobs.read(spark, corpus_data, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabeled_df = docs.withColumn("lang", when(held_out, "xx").otherwise(col("lang")))
    assert jobs.train_language_identifier(relabeled_df).languages == [
        "de",
        "en",
        "es",
        "fr",
    ]

    small_model = fit_language_identifier(docs, rows_per_language=8, max_features=2000)
    rows = small_model.predict(docs.dropna(subset="lang"), keep=["lang"]).collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.95 * len(rows)


def test_edge_case_texts_are_undetermined_only_without_letters(spark):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS)
    )
    docs = docs.withColumn("lang", lit("en"))
    for row in fit_language_identifier(docs).predict(docs, keep=docs.columns).collect():
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred, row.score) == (
            ("en", 1.0) if has_letter else ("und", 0.0)
        )


def test_predicts_undetermined_without_training_labels(spark, empty_data):
    docs = make_documents_df(spark, ["some words"])
    assert fit_language_identifier(docs).predict(docs).collect() == [(0, "und", 0.0)]
    assert jobs.language_predictions(spark, empty_data).collect() == []
