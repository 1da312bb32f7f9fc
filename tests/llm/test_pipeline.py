"""Tests that each pipeline stage drops only the expected rows from the previous stage's output."""

import pytest

import corpus_pipeline
from fleetwatt.llm import jobs
from fleetwatt.llm.token_shards import read_documents
from fleetwatt.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    sample,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def kept(spark, corpus_data):
    """Return each stage's output rows keyed by ID, for an input with every row duplicated."""
    docs = with_conflicting_columns(jobs.read(spark, corpus_data, "documents"))
    input_dtypes = docs.dtypes
    docs = docs.union(docs)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_data))
        stage_outputs.append(collect_by_id(docs if stage_outputs else docs.distinct()))
    return stage_outputs


def test_language_stage_labels_texts_and_drops_undetermined(kept, documents):
    labeled = {
        (doc["doc_id"], doc["text"], doc["lang"]) for doc in documents if doc["lang"]
    }
    assert len(labeled & {row[:3] for row in kept[0].values()}) > 0.98 * len(labeled)
    assert all(row.lang and any(map(str.isalpha, row.text)) for row in kept[0].values())


def test_deduplication_keeps_lowest_id_per_group(kept):
    min_id_by_text = {
        row.text: doc_id for doc_id, row in sorted(kept[0].items(), reverse=True)
    }
    assert kept[1].keys() <= set(min_id_by_text.values()) < kept[0].keys()
    assert len(kept[1]) > 0.9 * len(min_id_by_text)


def test_decontamination_drops_only_documents_with_benchmark_items(kept, small_data):
    items = [item["text"].casefold() for item in sample(small_data, "benchmark")]
    texts = {doc_id: row.text.casefold() for doc_id, row in kept[1].items()}
    clean_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not any(item in text for item in items)
    }
    assert kept[2].keys() == clean_ids < kept[1].keys()


def test_mixing_fills_token_budget_with_whole_documents(spark, kept, medium_data):
    assert kept[3] and kept[3].items() <= kept[2].items()
    docs = jobs.read(spark, medium_data, "documents")
    mixed = corpus_pipeline.mix_sources(spark, docs, medium_data)
    input_tokens = sum(len(tokenize_on_whitespace(row.text)) for row in docs.collect())
    sampled_tokens = sum(
        len(tokenize_on_whitespace(row.text)) for row in mixed.collect()
    )
    assert sampled_tokens == pytest.approx(0.8 * input_tokens, rel=0.02)


def test_run_writes_final_stage_output(spark, kept, corpus_data, tmp_path):
    assert kept[4].keys() == kept[3].keys()
    assert (
        collect_by_id(corpus_pipeline.run(spark, corpus_data, str(tmp_path))) == kept[4]
    )
    assert read_documents(spark, str(tmp_path)).count() == len(kept[4])


def test_empty_tables_produce_empty_output(spark, empty_data):
    assert corpus_pipeline.run(spark, empty_data).collect() == []
