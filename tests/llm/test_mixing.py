"""Tests for data mixing: hand-computed quotas, and sampling against a per-epoch reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from fleetwatt.llm import jobs
from fleetwatt.llm.mixing import MixLevel, MixRecipe, allocate_quotas, mix_documents
from tests.llm.corpus import (
    make_documents_df,
    tokenize_on_whitespace,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LEVELS = [MixLevel("domain", {"a": 3, "off": 0}), MixLevel("source", {"b/x": 3})]


def compute_quotas(spark, supplies, **recipe_kwargs):
    leaves = [(path.split("/"), supply) for path, supply in supplies.items()]
    supply_df = spark.createDataFrame(
        leaves, "path array<string>, supply long"
    ).coalesce(1)
    quota_rows = allocate_quotas(
        supply_df, MixRecipe(LEVELS, **recipe_kwargs)
    ).collect()
    return {"/".join(row.path): row.quota for row in quota_rows}


@pytest.mark.parametrize(
    "supplies, recipe, expected",
    [
        # Weights multiply down the tree, and a path's weight applies only within its parent.
        ((999, 999, 999, 999), {"budget_tokens": 800}, (300, 300, 150, 50)),
        # A shortfall is reallocated to a sibling without affecting the other domain.
        ((100, 999, 999, 999), {"budget_tokens": 800}, (100, 500, 150, 50)),
        # Only the shortfall that siblings can't cover propagates to the parent level.
        ((100, 300, 999, 999), {"budget_tokens": 800}, (100, 300, 300, 100)),
        (
            (100, 300, 999, 999),
            {"budget_tokens": 800, "max_epochs": 1.5},
            (150, 450, 150, 50),
        ),
        ((10, 20, 30, 0), {"budget_tokens": 800}, (10, 20, 30, 0)),
        # Remainders tie for 7.5 and 2.5, and for 1.5 and 0.5; the first by name is rounded up.
        ((999, 999, 999, 999), {"budget_tokens": 10}, (4, 4, 2, 0)),
    ],
)
def test_allocates_budget_top_down_and_shortfalls_to_siblings_first(
    spark, supplies, recipe, expected
):
    paths = ["a/x", "a/y", "b/x", "b/y", "off/x"]
    actual = compute_quotas(spark, dict(zip(paths, [*supplies, 500])), **recipe)
    assert actual == dict(zip(paths, [*expected, 0]))


def test_each_leaf_fills_quota_in_epoch_and_draw_order(spark):
    rng = random.Random(5)
    leaves = (
        [("a", "x")] * 300 + [("a", None)] * 40 + [("b", "x")] * 60 + [(None, "y")] * 3
    )
    rows = [
        (doc_id, *leaf, rng.choice([0, 1, 5, 90])) for doc_id, leaf in enumerate(leaves)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, domain string, source string, size long"
    )
    recipe = MixRecipe(LEVELS, budget_share=1.1, max_epochs=3, seed=8)
    mixed = mix_documents(with_conflicting_columns(docs), recipe, col("size")).collect()
    assert sum(row.n_tokens for row in mixed) == int(1.1 * sum(row[3] for row in rows))

    draws = array(*(recipe.draw(col("doc_id"), lit(e).cast("long")) for e in range(3)))
    rows_by_leaf = defaultdict(list)
    for row in docs.withColumn("draws", draws).collect():
        rows_by_leaf[row.domain, row.source].append(row)
    expected = []
    for leaf, leaf_rows in rows_by_leaf.items():
        remaining_tokens = sum(
            row.n_tokens for row in mixed if (row.domain, row.source) == leaf
        )
        for epoch, _, row in sorted(
            (e, row.draws[e], row) for row in leaf_rows for e in range(3)
        ):
            if remaining_tokens > 0:
                expected.append((row.doc_id, epoch, min(row.size, remaining_tokens)))
                remaining_tokens -= row.size
    assert sorted((row.doc_id, row.epoch, row.n_tokens) for row in mixed) == sorted(
        expected
    )
    assert {row.epoch for row in mixed} == {0, 1, 2} and {
        row.path for row in mixed
    } == {"extra"}


def test_duplicate_rows_are_sampled_together(spark):
    docs = make_documents_df(spark, ["a b c d", "a b c d"], ids=[None, None])
    mixed = mix_documents(docs, MixRecipe([MixLevel("source")], budget_tokens=5))
    assert [row.n_tokens for row in mixed.collect()] == [3, 3]


@pytest.mark.parametrize("budget, expected", [(5, [4]), (6, [4, 4])])
def test_whole_documents_mode_includes_last_document_if_half_fits(
    spark, budget, expected
):
    docs = make_documents_df(spark, ["a b c d"] * 3)
    mixed = mix_documents(
        docs,
        MixRecipe([MixLevel("source")], budget_tokens=budget),
        whole_documents=True,
    )
    assert [row.n_tokens for row in mixed.collect()] == expected


def test_job_meets_budget_and_weights_without_python_udfs(
    spark, corpus_data, documents
):
    mixed = jobs.source_mix(spark, corpus_data, max_epochs=50)
    domain_tokens = Counter()
    for row in mixed.collect():
        domain_tokens[row.domain] += row.n_tokens
    budget = int(
        0.8 * sum(len(tokenize_on_whitespace(doc["text"])) for doc in documents)
    )
    assert domain_tokens.total() == budget
    shares = {"web": 0.45, "news": 0.2, "books": 0.2, "encyclopedic": 0.15}
    assert domain_tokens == pytest.approx(
        {name: share * budget for name, share in shares.items()}, abs=1
    )
    assert not any(
        name in get_physical_plan(mixed) for name in ("Python", "Pandas", "Arrow")
    )


def test_handles_empty_table_and_rejects_negative_weights(spark, empty_data):
    assert jobs.source_mix(spark, empty_data).collect() == []
    with pytest.raises(ValueError, match="negative"):
        MixLevel("source", {"x": -1})
