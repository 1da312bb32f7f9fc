"""Tests for the shuffles that streaming jobs perform when updating their tables."""

import pytest

from fleetwatt import cli
from fleetwatt.sources import versioned
from fleetwatt.sources.versioned import VersionedTable
from tests.support import get_physical_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each write, keyed by the last segment of the table path."""
    plans, original_write = {}, VersionedTable._write

    def capture_plan_and_write(table, df):
        plans.setdefault(table.path.rpartition("/")[2], []).append(
            get_physical_plan(df)
        )
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "_write", capture_plan_and_write)
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", 0)
    return plans


def test_dispatch_recommendations_are_computed_after_last_shuffle(
    spark, small_data, few_trees, written
):
    cli.discover_jobs()["stream_live_dispatch"](spark, small_data)
    assert all(
        plan.count("- Exchange") == 1 for plan in written["live_wind_pair_halves"]
    )
    assert all(
        "p10_mw" not in plan.partition("- Exchange")[2]
        for plan in written["live_dispatch"]
    )


def test_large_batches_of_join_state_are_shuffled_once(spark, small_data, written):
    cli.discover_jobs()["stream_weather_join"](spark, small_data)
    assert [plan.count("- Exchange") for plan in written["live_pair_halves"]] == [
        1,
        1,
        1,
    ]


def test_large_batches_of_readings_are_shuffled_once(spark, small_data, written):
    cli.discover_jobs()["stream_silver_upsert"](spark, small_data)
    assert [plan.count("- Exchange") for plan in written["live_observations"]] == [
        1,
        1,
        1,
    ]


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(
    spark, lake, small_data, written
):
    single_row_df = (
        spark.read.parquet(f"{small_data}/energy_observations.parquet")
        .dropna()
        .limit(1)
    )
    duplicates_df = (
        spark.range(150_000)
        .toDF("reading_id")
        .crossJoin(single_row_df.drop("reading_id"))
    )
    lake.write("energy_observations.parquet", duplicates_df.coalesce(1))
    (latest_row,) = cli.discover_jobs()["stream_silver_upsert"](
        spark, lake.root
    ).collect()
    assert (latest_row.reading_id, latest_row.version_count) == (149_999, 150_000)
    assert "partial_max" in written["live_observations"][0].rpartition("- Exchange")[2]
