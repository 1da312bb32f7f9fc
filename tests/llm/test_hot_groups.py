"""Data skew tests: rows that share a hot key must not all be shuffled to a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetwatt.llm import components, imatch, jobs, simhash
from fleetwatt.llm.decontamination import prepare_benchmark_items, drop_contaminated
from fleetwatt.sources.scratch import materialize
from tests.support import get_physical_plan, settings

# Lower the AQE thresholds so a few thousand rows count as skewed, and disable auto-broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SIZE = 4000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def numbers(spark):
    return spark.range(1, SIZE + 1, numPartitions=4)


@pytest.fixture
def copies(numbers):
    """Return documents with identical text, materialized to prevent constant folding."""
    return materialize(
        numbers.selectExpr("id AS doc_id", "'one and the same text' AS text")
    )


def count_skew_joins(df):
    """Count the skew joins in the final AQE plan. ``df`` must already have been collected."""
    return (
        get_physical_plan(df)
        .partition("== Initial Plan ==")[0]
        .count("Join(skew=true)")
    )


def test_large_star_uses_skew_join_for_low_id_hub(numbers):
    edges = numbers.select(
        col("id").alias("high"), (col("id") > 1).cast("long").alias("low")
    )
    rewired_edges = components._large_star(materialize(edges))
    assert sorted(rewired_edges.collect()) == [(node, 0) for node in range(1, SIZE + 1)]
    assert count_skew_joins(rewired_edges) == 1


def test_small_star_uses_skew_join_for_high_id_hub(numbers):
    edges = numbers.select(
        lit(SIZE + 1).cast("long").alias("high"), col("id").alias("low")
    )
    rewired_edges = components._small_star(materialize(edges))
    assert sorted(rewired_edges.collect()) == [(node, 1) for node in range(2, SIZE + 2)]
    assert count_skew_joins(rewired_edges) == 1


def test_component_id_assignment_uses_skew_join_for_large_component(numbers):
    fingerprints = numbers.select(
        col("id").alias("fingerprint"), (-col("id")).alias("first_id")
    )
    roots = numbers.where("id > 1").select(
        col("id").alias("node"), lit(1).alias("root")
    )
    components_df = simhash._with_component_ids(
        materialize(fingerprints), materialize(roots)
    )
    assert [row.component_id for row in components_df.collect()] == [-SIZE] * SIZE
    assert count_skew_joins(components_df) == 1


def test_near_duplicate_grouping_uses_skew_join_for_identical_texts(copies):
    groups_df = simhash.near_duplicate_groups(copies)
    assert [row.component_id for row in groups_df.collect()] == [1] * SIZE
    assert count_skew_joins(groups_df) == 1


def test_non_broadcast_fingerprinting_uses_skew_join_for_identical_texts(copies):
    fingerprinted_df = imatch.with_fingerprints(
        copies, imatch.build_lexicon(copies), broadcast_terms=-1
    )
    fingerprints = [row.fingerprint for row in fingerprinted_df.collect()]
    assert fingerprints == fingerprints[:1] * SIZE
    assert count_skew_joins(fingerprinted_df) == 1


def test_decontamination_does_not_shuffle_documents(spark, copies):
    benchmark = spark.createDataFrame(
        [(1, "One and the same text?")], "item_id long, text string"
    )
    clean_df = drop_contaminated(copies, prepare_benchmark_items(benchmark))
    assert clean_df.collect() == []
    assert "Exchange" not in get_physical_plan(clean_df)


def test_identical_rows_are_partially_deduplicated_before_shuffle(copies):
    duplicates_df = materialize(copies.withColumn("doc_id", lit(7)))
    deduplicated_df = simhash.drop_near_duplicates(duplicates_df)
    assert deduplicated_df.collect() == [(7, "one and the same text")]
    plan = get_physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    downstream_plan, partial_group_limit, _ = plan.partition("row_number(), 1, Partial")
    assert partial_group_limit and downstream_plan.count("Exchange") == 1


def test_export_distributes_null_id_documents_in_deterministic_order(
    spark, numbers, tmp_path
):
    docs = materialize(
        numbers.selectExpr("CAST(NULL AS long) AS doc_id", "'text ' || id AS text")
    )
    multi_partition_result = (
        jobs.export_and_verify(docs, str(tmp_path)).orderBy("start").collect()
    )
    shards = spark.read.parquet(str(tmp_path / "shards"))
    partition_sizes = shards.groupBy("part").agg(F.sum(F.size("doc_ids"))).collect()
    assert max(size for _, size in partition_sizes) < SIZE / 4
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert (
            jobs.export_and_verify(docs).orderBy("start").collect()
            == multi_partition_result
        )
