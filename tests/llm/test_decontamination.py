"""Test block-max WAND against brute-force scoring, and detection of leaked benchmark items."""

from collections import Counter

import numpy as np
import pytest

from fleetwatt.llm import bm25, jobs, ragged
from fleetwatt.llm.decontamination import (
    ContaminationCriteria,
    prepare_benchmark_items,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_documents_df, sample

# Synthetic benchmark items.
ITEMS = [
    (
        1,
        "Which river flows through the old capital before it reaches the cold sea?",
        "The Ouse",
    ),
    (
        2,
        "Warum heißt die größte Straße der Stadt nach einem längst vergessenen Müller?",
        None,
    ),
    (
        3,
        "Name the process.",
        "Green plants turn sunlight, water and carbon dioxide into sugar.",
    ),
    (4, None, " ?! "),
    (5, "the", "filler7"),
    (6, " ".join(f"story{i}" for i in range(700)), "Who told it?"),
]
FILLER = " ".join(f"filler{i} the" for i in range(150)).split()


@pytest.fixture
def items(spark):
    benchmark = spark.createDataFrame(
        [*ITEMS, ITEMS[0]], "item_id long, text string, a string"
    )
    return prepare_benchmark_items(benchmark.coalesce(1), answer_col="a")


def insert_into_filler(text, position=100):
    return " ".join([*FILLER[:position], text, *FILLER[position:]])


def brute_force_scores(items, queries, idf):
    mean_length = np.mean([len(item) for item in items])
    scores = {}
    for item_id, item in enumerate(items):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(item) / mean_length)
        weights = {
            t: idf[t] * tf * (bm25.K1 + 1) / (tf + length_norm)
            for t, tf in Counter(item).items()
        }
        max_score = sum(weights.values())
        for query_id, terms in enumerate(queries):
            scores[query_id, item_id] = (
                sum(weights.get(t, 0) for t in set(terms)) / max_score
            )
    return scores


@pytest.mark.parametrize("block_items", [1, 4, 16, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.41, 1.0])
def test_wand_matches_brute_force_scoring(block_items, threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_BLOCKS_PER_STEP", 2000)
    rng = np.random.default_rng(block_items)
    items = [rng.zipf(1.3, rng.integers(1, 20)) % 200 for _ in range(90)]
    queries = [rng.zipf(1.3, rng.integers(0, 80)) % 200 for _ in range(60)] + items[:5]
    idf = rng.uniform(0.1, 5, 200)
    lengths = np.array([len(item) for item in items])
    index = bm25.Bm25Index(
        np.concatenate(items), lengths, idf, lengths.mean(), block_items
    )

    query_ids = ragged.lengths_to_segment_ids([len(query) for query in queries])
    hits = list(index.search(query_ids, np.concatenate(queries), threshold))
    scores = brute_force_scores(items, queries, idf)
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert len(hits) == len(expected) >= 5
    assert {
        (query_id, item_id): score for query_id, item_id, score in hits
    } == pytest.approx(expected)


def test_detects_item_at_any_position(spark, items):
    texts = [
        insert_into_filler(" ".join(ITEMS[0][1:]), position)
        for position in range(len(FILLER) + 1)
    ]
    matches = find_contamination(make_documents_df(spark, texts), items).collect()
    assert sorted(matches) == [
        (doc_id, 1, 1.0, 1.0, 1.0) for doc_id in range(len(texts))
    ]


def test_filters_candidates_by_text_overlap_with_single_or_multiple_indexes(
    spark, items
):
    question, german_question, (prompt, answer) = ITEMS[0][1], ITEMS[1][1], ITEMS[2][1:]
    texts = [
        insert_into_filler(german_question.upper()),
        insert_into_filler(question),
        insert_into_filler(answer),
        insert_into_filler(f"{prompt} {answer.replace('water', 'rain')}"),
        " ".join(FILLER * 400 + [question]),
        insert_into_filler(ITEMS[-1][1]),
        insert_into_filler(" ".join(reversed(question.split())) + " The Ouse"),
        insert_into_filler("The Ouse"),
        None,
        "",
    ]
    docs = make_documents_df(spark, texts)
    matches = sorted(find_contamination(docs, items).collect())
    assert [(*row[:2], *row[3:]) for row in matches] == [
        (0, 2, 1.0, 1.0),
        (1, 1, 1.0, 0.0),
        (2, 3, 0.0, 1.0),
        (3, 3, 1.0, 0.9),
        (4, 1, 1.0, 0.0),
        (5, 6, 1.0, 0.0),
    ]
    assert sorted(find_contamination(docs, items, index_words=200).collect()) == matches


def test_drops_rows_by_text_despite_duplicate_or_null_ids(spark, items):
    leaked_text = insert_into_filler(ITEMS[0][1])
    docs = make_documents_df(
        spark,
        [leaked_text, "clean", leaked_text, None, "clean"],
        ids=[1, 1, None, 2, 1],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(row[:2] for row in clean_df.collect()) == [
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_drops_same_rows_with_single_or_multiple_indexes(spark, items):
    leaked_texts = [insert_into_filler(ITEMS[i][1]) for i in (0, 1, 5)] + [
        insert_into_filler(ITEMS[2][2])
    ]
    docs = make_documents_df(
        spark, [insert_into_filler("nothing"), None, "", *leaked_texts]
    )
    for index_words in (200, 10**6):
        clean_df = drop_contaminated(docs, items, index_words=index_words)
        assert clean_df.columns == docs.columns
        assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2]


def test_job_flags_only_documents_containing_benchmark_items(spark, medium_data):
    expected = {
        (doc["doc_id"], item["item_id"])
        for item in sample(medium_data, "benchmark")
        for doc in sample(medium_data, "documents")
        if item["text"] in doc["text"] or item["text"].upper() in doc["text"]
    }
    actual = {
        row[:2] for row in jobs.benchmark_contamination(spark, medium_data).collect()
    }
    assert expected and actual == expected


def test_handles_empty_inputs_and_rejects_zero_min_score(spark, empty_data, items):
    assert jobs.benchmark_contamination(spark, empty_data).collect() == []
    assert find_contamination(make_documents_df(spark, []), items).collect() == []
    assert (
        drop_contaminated(make_documents_df(spark, ["text"]), items.limit(0)).count()
        == 1
    )
    with pytest.raises(ValueError, match="min_score"):
        ContaminationCriteria(min_score=0)
