"""Ordered operators match brute force for any slicing and distribute skewed groups across tasks."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    nullif,
    randn,
    sin,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from fleetwatt import cli
from fleetwatt.functions.numeric import ceil_fraction, floor_fraction
from fleetwatt.operators import adaptive_radius, datasets
from fleetwatt.operators.conformal import SCORE_COL
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.readings import get_latest_readings, get_sorted_latest_readings
from fleetwatt.operators.series import with_series_window_columns, plan_series_slices
from fleetwatt.operators.slicing import (
    SLICE,
    SMALL_GROUP_SETTING,
    Slicing,
    with_running_totals,
)
from fleetwatt.operators.splits import compute_fleet_cutoff
from fleetwatt.plans.performance import solar_expected_power
from fleetwatt.schemas import ASSETS, OBSERVATIONS, WEATHER
from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources.scratch import materialize
from fleetwatt.sources.tables import read_table, read_tables
from tests.awkward_fleet import SKEWED_FARM
from tests.support import assert_same_rows, column, make_df, get_physical_plan, settings


def make_skewed_series(spark, num_rows=6000):
    """Build a series where one asset has a third of the rows, nearly all within one second."""
    row_id = col("id")
    is_skewed = row_id % 3 == 0
    micros = when(is_skewed & (row_id % 300 > 0), row_id).otherwise(
        row_id * 3_600_000_000
    )
    return spark.range(num_rows).select(
        when(is_skewed, "BUSY")
        .otherwise((row_id % 100).cast("string"))
        .alias("asset_id"),
        timestamp_micros(micros).alias("ts"),
        row_id.alias("value"),
    )


def capture_materialized_plans(monkeypatch, module):
    """Patch the module's `materialize` and return a list that collects each input's physical plan."""
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_skewed_asset_is_split_into_balanced_slices(spark, eager_slicing):
    df = make_skewed_series(spark)
    slice_sizes = plan_series_slices(df).assign(df).groupBy("asset_id", SLICE).count()
    assert max(column(slice_sizes, "count")) < 6000 / 8 / 4
    assert set(column(slice_sizes.where("asset_id != 'BUSY'"), SLICE)) == {0}


def test_skewed_series_is_balanced_across_partitions(spark, eager_slicing):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lagged_df = with_series_window_columns(
            make_skewed_series(spark), lambda w: {"lag": lag("value").over(w)}, -1
        )
        partition_sizes = lagged_df.groupBy(spark_partition_id()).agg(
            count("lag").alias("rows")
        )
        assert max(column(partition_sizes, "rows")) < 6000 / 4


@pytest.mark.parametrize("reach", [-24, -1, 24])
@pytest.mark.parametrize("rows_per_slice", [1, 7, 24, 500])
def test_series_windows_span_any_number_of_slices(spark, reach, rows_per_slice):
    df = make_skewed_series(spark, 1800)
    boundaries = tuple(map(float, range(0, 1800, 3 * rows_per_slice)))
    slicing = Slicing(unix_micros("ts"), col("asset_id") == "BUSY", boundaries)

    def build_columns(window):
        frame = window.rowsBetween(*sorted((0, reach)))
        return {
            "far": lead("value", reach).over(window),
            "sum": F.sum("value").over(frame),
        }

    expected = df.withColumns(
        build_columns(Window.partitionBy("asset_id").orderBy("ts"))
    )
    assert_same_rows(
        with_series_window_columns(df, build_columns, reach, slicing=slicing), expected
    )


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, eager_slicing):
    duplicates = spark.range(6000, 9000).select(
        lit("BUSY"), timestamp_micros(lit(3)), "id"
    )
    df = make_skewed_series(spark).union(duplicates)
    assert plan_series_slices(df).has_heavy_ties
    lagged_df = with_series_window_columns(
        df, lambda w: {"lag": lag("value").over(w)}, -1, desc("value")
    )
    assert "row_number(), 1, Partial" in get_physical_plan(lagged_df)
    assert lagged_df.count() == 6000
    assert column(lagged_df.where("value = 6"), "lag") == [8999]


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        "spread": [rng.gauss(0, 1) for _ in range(1500)],
        "mostly zero": [0.0, -0.0] * 600 + [rng.gauss(0, 1) for _ in range(301)],
        "constant": [4.0] * 500,
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }


def test_order_statistics_are_exact(spark, eager_slicing, groups):
    values = [(name, x) for name, xs in groups.items() for x in [*xs, None]] + [
        ("void", None)
    ]
    df = spark.createDataFrame(values, "name string, x double")
    ranks = {"least": lambda n: lit(1), "ninth_tenth": lambda n: ceil_fraction(n, 0.9)}
    ranks["beyond"] = lambda n: n + 1
    grouped = SkewAwareGroups.of(df, "name")
    assert grouped.heavy is not None
    actual = grouped.order_statistics("x", ranks)
    expected = {
        (name, len(xs), min(xs), sorted(xs)[-(-9 * len(xs) // 10) - 1], None)
        for name, xs in groups.items()
    }
    assert set(map(tuple, actual.collect())) == expected

    rows_with_stats = (
        grouped.with_totals({"n": count("x")})
        .with_ranked("x", ranks)
        .with_median("x", "median")
        .rows()
        .collect()
    )
    assert len(rows_with_stats) == len(values)
    actual = {
        (row.name, row.n, row.least, row.ninth_tenth, row.beyond)
        for row in rows_with_stats
    }
    assert actual == expected | {("void", 0, None, None, None)}
    medians = {(name, statistics.median(xs)) for name, xs in groups.items()}
    assert {(row.name, row.median) for row in rows_with_stats} == medians | {
        ("void", None)
    }


def test_subgroup_statistics_match_with_and_without_skew_handling(spark, eager_slicing):
    df = make_skewed_series(spark).withColumn("part", nullif(col("value") % 7, lit(0)))

    def with_subgroup_stats(grouped):
        ranked = grouped.with_ranked("value", {"second": lambda n: lit(2)}, by=["part"])
        return ranked.with_totals({"total": F.sum("value")}, by=["part"]).rows()

    result = with_subgroup_stats(SkewAwareGroups.of(df, "asset_id"))
    assert_same_rows(result, with_subgroup_stats(SkewAwareGroups(("asset_id",), df)))
    assert result.where(
        "part IS NULL AND coalesce(second, total) IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "batch_quality_report",
        "daily_energy_revenue",
        "empirical_power_curve",
        "late_correction_audit",
        "power_curve_fit",
        "regime_calibration_report",
        "sensor_fault_episodes",
        "target_horizon_audit",
        "telemetry_gap_report",
        "underperformance_episodes",
        "weather_forecast_accuracy",
    ],
)
def test_unskewed_assets_are_shuffled_once(spark, small_data, job):
    assert (
        get_physical_plan(cli.discover_jobs()[job](spark, small_data)).count(
            "- Exchange"
        )
        == 1
    )


def test_sorted_silver_requires_one_shuffle(spark, small_data):
    silver_df = get_sorted_latest_readings(read_table(spark, small_data, OBSERVATIONS))
    assert get_physical_plan(silver_df).count("Exchange") == 1


def test_running_totals_accumulate_across_slices(spark, eager_slicing):
    totals = with_running_totals(
        make_skewed_series(spark), ["asset_id"], "value", {"total": "value"}
    )
    skewed_totals = totals.where("asset_id = 'BUSY'")
    assert column(skewed_totals, "total", "value") == list(
        accumulate(range(0, 6000, 3))
    )


def test_ceil_and_floor_fraction_avoid_floating_point_error(spark):
    n = lit(100).cast("long")
    result = spark.range(1).select(ceil_fraction(n, 0.55), floor_fraction(n, 0.29))
    assert tuple(result.first()) == (55, 29)


@pytest.mark.parametrize("share", [0.0, 0.2, 0.8, 1.0])
def test_fleet_cutoff_has_microsecond_precision(spark, share):
    df = make_skewed_series(spark)
    timestamps = column(df.select(unix_micros("ts").alias("at")), "at", "at")
    assert (
        compute_fleet_cutoff(df, share)
        == timestamps[round(share * 10) * (len(timestamps) - 1) // 10]
    )


def test_fleet_cutoff_is_none_for_empty_table(spark):
    assert compute_fleet_cutoff(make_skewed_series(spark, 0)) is None


def test_skew_join_is_used_when_asset_table_is_too_large_to_broadcast(spark):
    enable_skew_join_optimization(spark)
    assets = spark.createDataFrame(
        [("BUSY", 5.0)], "asset_id string, capacity_mw double"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = with_capacity(
            make_skewed_series(spark, 60_000).repartition(8), assets
        )
        totals = joined_df.groupBy("asset_id").agg(
            F.sum(col("value") / col("capacity_mw"))
        )
        totals.collect()
        assert "skew=true" in get_physical_plan(totals)


def test_deduplication_starts_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        get_latest_readings(read_table(spark, small_data, OBSERVATIONS))
    )
    assert plan.count("Exchange") == 1
    assert "Partial" in plan


def test_single_asset_type_job_pushes_down_filter_and_prunes_columns(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(solar_expected_power(spark, small_data))
    assert "StringStartsWith(asset_id,SOLAR_)" in plan
    assert "state_of_charge" not in plan


def test_skewed_asset_adds_one_filtered_scan_per_feed(spark, awkward_data, monkeypatch):
    plans = capture_materialized_plans(monkeypatch, datasets)
    feeds = read_tables(spark, awkward_data, OBSERVATIONS, WEATHER)
    with settings(
        spark, {SMALL_GROUP_SETTING: 1100, "spark.sql.maxMetadataStringLength": 1000}
    ):
        main_plan = get_physical_plan(datasets.features_with_weather(*feeds).rows())
    assert len(plans) == 2 and all(
        f"EqualTo(asset_id,{SKEWED_FARM})" in plan for plan in plans
    )
    assert [
        main_plan.count(f"{feed.name}.parquet") for feed in (OBSERVATIONS, WEATHER)
    ] == [1, 1]


def test_null_asset_id_can_be_the_hot_key(spark, eager_slicing):
    df = make_skewed_series(spark).withColumn(
        "asset_id", nullif("asset_id", lit("BUSY"))
    )
    grouped = SkewAwareGroups.of(df, "asset_id")
    assert (grouped.heavy.count(), grouped.light.count()) == (2000, 4000)


def test_adaptive_radii_for_a_year_of_skewed_data_need_few_passes(spark, monkeypatch):
    row_id = col("id")
    error_scale = 200 + 150 * sin(row_id / 5000)
    errors = spark.range(365 * 200).select(
        lit("WIND_A").alias("asset_id"),
        timestamp_seconds(row_id * 432).alias("ts"),
        when(row_id % 5 > 0, F.abs(randn(1)) * error_scale)
        .otherwise(0)
        .alias(SCORE_COL),
    )
    assets = make_df(spark, ASSETS, [])
    expected = adaptive_radius.compute_adaptive_radii(errors, assets)
    plans = capture_materialized_plans(monkeypatch, adaptive_radius)
    with settings(spark, {SMALL_GROUP_SETTING: 1000}):
        assert_same_rows(
            adaptive_radius.compute_adaptive_radii(errors, assets), expected, atol=0
        )
    assert len(plans) < 15
