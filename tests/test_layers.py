"""Tests for the outputs and idempotency of the ingestion jobs."""

import math

import pytest
from pyspark.sql.functions import isnan

from fleetwatt.errors import MissingColumnsError, NoUsableRowsError, RejectedFilesError
from fleetwatt.operators.features import compute_reported_hour_masks
from fleetwatt.operators.readings import perturb_weather
from fleetwatt.plans import incremental, ingestion, warehouse
from fleetwatt.schemas import (
    DELIVERIES,
    FORECAST_COLUMN_BY_MEASURE,
    OBSERVATIONS,
    WEATHER,
)
from fleetwatt.sources import files
from fleetwatt.sources.tables import read_table
from fleetwatt.sources.versioned import VersionedTable
from tests.awkward_fleet import HEADER
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    to_pandas_utc,
    get_physical_plan,
    make_reading,
    settings,
    run_reference_sql,
    stop_at,
    write_tables,
)

JAVA8_DATETIME_SETTING = "spark.sql.datetime.java8API.enabled"


def make_delivery(file_id, power, cloud_cover=0.5):
    """Build a single-record CSV delivery. All deliveries share the same asset and hour."""
    text = f"{HEADER}\n2026-01-01T05:00Z,WIND_A,1,7,{cloud_cover},80,0,{power},"
    return dict(
        zip(DELIVERIES.columns, (file_id, f"upload_{file_id}.csv", at(file_id), text))
    )


def test_medallion_load_publishes_layers_and_reports(spark, awkward_data, lake):
    for _ in range(2):
        gold_df = ingestion.medallion_load(spark, awkward_data, lake.root)
    assert_same_rows(spark.table("gold_asset_hourly"), gold_df)
    silver_df = spark.table("silver_energy").drop("ingested_at", "asset_type")
    assert_same_rows(silver_df, run_reference_sql(awkward_data, "delivered_readings"))
    assert (
        lake.read(ingestion.DELIVERED_BRONZE).select("ingested_at").distinct().count()
        == 1
    )

    validation_pdf = run_reference_sql(awkward_data, "csv_delivery_validation")
    reasons = dict(
        lake.read_report(ingestion.REJECTED_FILES).select("file_id", "reason").collect()
    )
    assert set(reasons) == set(validation_pdf.file_id[~validation_pdf.accepted])
    assert reasons[50] == "records break null_asset_id, null_price, bad_cloud_cover"
    assert reasons[70].startswith("header lacks cloud_cover, grid_imbalance")

    metrics = lake.read_report(ingestion.LOAD_QUALITY).first()
    accepted_pdf = validation_pdf[validation_pdf.accepted]
    assert metrics.row_count == accepted_pdf.row_count.sum()
    assert metrics.null_cells == accepted_pdf.null_cells.sum()
    assert metrics.duplicate_rows == metrics.row_count - silver_df.count()


def test_published_layers_are_unchanged_by_invalid_files_or_observation_loads(
    spark, lake, tmp_path
):
    valid = make_delivery(1, 10)
    invalid = make_delivery(2, 20, cloud_cover=7)
    data_dir = write_tables(tmp_path, observation_files=[valid])
    ingestion.medallion_load(spark, data_dir, lake.root, strict=True)
    fingerprint_before = files.fingerprint(spark, [lake.root])
    with pytest.raises(
        RejectedFilesError, match=r"upload_2.csv \(2\): records break bad_cloud"
    ):
        ingestion.publish_medallion(
            make_df(spark, DELIVERIES, [valid, invalid]), lake, strict=True
        )
    assert files.fingerprint(spark, [lake.root]) == fingerprint_before
    with pytest.raises(NoUsableRowsError, match=ingestion.GOLD_HOURLY):
        ingestion.publish_medallion(make_df(spark, DELIVERIES, [invalid]), lake)

    observations_df = make_df(
        spark, OBSERVATIONS, [make_reading(1, 0), make_reading(2, 1)]
    )
    assert (
        ingestion.publish_silver(
            ingestion.publish_bronze(observations_df, lake), lake
        ).count()
        == 2
    )
    assert column(spark.table("silver_energy"), "file_id") == [1]
    assert column(spark.table("gold_asset_hourly"), "total_power_mw") == [10]


def test_strict_load_publishes_atomically(spark, lake, tmp_path, monkeypatch):
    def load(*deliveries):
        data_dir = write_tables(tmp_path / "in", observation_files=deliveries)
        return warehouse.strict_warehouse_load(
            spark, data_dir, lake.root, "strict", "orc"
        )

    load(make_delivery(1, 10))
    assert tuple(load(make_delivery(1, 10), make_delivery(2, 20)).first()) == (2, 1, 2)
    fingerprint_before = files.fingerprint(spark, [lake.root])
    with pytest.raises(RejectedFilesError, match="upload_4.csv"):
        load(make_delivery(3, 30), make_delivery(4, 40, cloud_cover=7))
    with pytest.raises(NoUsableRowsError):
        load(make_delivery(5, 50) | {"csv_text": HEADER})
    assert files.fingerprint(spark, [lake.root]) == fingerprint_before

    monkeypatch.setattr(
        ingestion, "gold_rollup", lambda silver_df: silver_df.where("1 / 0 > 0")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        load(make_delivery(6, 60))
    reader_session = spark.newSession()
    assert reader_session.table("strict.bronze").inputFiles()[0].endswith(".orc")
    for table in ("gold_asset_hourly", "fct_asset_hourly"):
        assert column(reader_session.table(f"strict.{table}"), "total_power_mw") == [20]


def test_warehouse_stays_empty_without_valid_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observation_files=[make_delivery(1, 10, cloud_cover=7)]
    )
    loads = warehouse.strict_warehouse_refresh(spark, data_dir).collect()
    assert loads == [(1, 0, 0, False, 0, 0, 0, 0), (2, 1, 1, False, 0, 0, 0, 0)]


def test_bronze_stores_valid_batches_unchanged(spark, awkward_data, lake):
    bronze_df = ingestion.bronze_landing(spark, awkward_data, lake.root)
    assert_same_rows(
        bronze_df.drop("ingested_at"),
        run_reference_sql(awkward_data, "admitted_observations"),
    )
    assert bronze_df.where(isnan("power_mw")).count() > 0
    assert bronze_df.select("ingested_at").distinct().count() == 1

    rejected_pdf = run_reference_sql(
        awkward_data, "batch_quality_report", "FROM {} WHERE NOT accepted"
    )
    rules = ["null_ts", "null_asset_id", "null_price", "bad_cloud_cover"]
    expected = {
        b["batch_id"]: [r for r in rules if b[r]]
        for b in rejected_pdf.to_dict("records")
    }
    report_df = lake.read_report(ingestion.REJECTED_BATCHES)
    assert dict(report_df.select("batch_id", "broken_rules").collect()) == expected


def test_nothing_is_written_when_a_column_is_missing(spark, lake, tmp_path):
    with pytest.raises(MissingColumnsError, match="grid_imbalance"):
        ingestion.publish_bronze(
            make_df(spark, OBSERVATIONS, []).drop("grid_imbalance"), lake
        )
    assert not list(tmp_path.iterdir())


def test_silver_files_are_sorted_by_asset_and_timestamp(spark, awkward_data, lake):
    silver_df = ingestion.silver_observations(spark, awkward_data, lake.root)
    silver_pdf = to_pandas_utc(
        silver_df.select("*", "_metadata.file_name", "_metadata.row_index")
    )
    file_order_pdf = silver_pdf.sort_values(["file_name", "row_index"])
    keys = list(zip(file_order_pdf.asset_id, file_order_pdf.ts))
    assert keys == sorted(keys)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_partitioned_append_writes_each_load_once(spark, lake, tmp_path, table_format):
    first_dir = write_tables(
        tmp_path / "1", energy_observations=[make_reading(1, 0), make_reading(2, 0)]
    )
    second_dir = write_tables(
        tmp_path / "2", energy_observations=[make_reading(3, 0), make_reading(4, 24)]
    )
    for data_dir in (first_dir, first_dir, second_dir):
        silver_df = ingestion.silver_partitioned_append(
            spark, data_dir, lake.root, "loads", table_format
        )
    assert silver_df.select("_metadata.file_name").first()[0].endswith(table_format)
    assert column(silver_df, "reading_id", "reading_id") == [2, 3, 4]
    assert [c.name for c in spark.catalog.listColumns("loads") if c.isPartition][
        0
    ] == "event_date"


def test_rerun_replaces_mart(spark, small_data, tmp_path):
    ingestion.asset_hourly_mart(spark, small_data)
    ingestion.asset_hourly_mart(
        spark, write_tables(tmp_path, energy_observations=[make_reading(1, 0)])
    )
    assert len(spark.table("stg_energy_observations").columns) == 10
    assert column(spark.sql("SELECT * FROM fct_asset_hourly"), "total_power_mw") == [
        100
    ]


def test_persisted_mart_is_visible_to_other_sessions(spark, lake, tmp_path):
    for power in (1.0, 2.0):
        data_dir = write_tables(
            tmp_path, energy_observations=[make_reading(1, 0, power_mw=power)]
        )
        ingestion.asset_hourly_mart(spark, data_dir, lake.root)
        for session in (spark, spark.newSession()):
            assert column(session.table("fct_asset_hourly"), "total_power_mw") == [
                power
            ]


def test_backtest_noise_has_expected_stddev_and_is_uncorrelated(spark, medium_data):
    observations_df = read_table(spark, medium_data, OBSERVATIONS)
    forecasts_df = perturb_weather(observations_df).drop("ts", "asset_id")
    pdf = to_pandas_utc(forecasts_df.join(observations_df, "reading_id"))
    noise_specs = {
        "temperature_c": (1.0, pdf.temperature_c.abs() < math.inf),
        "wind_speed_ms": (1.2, pdf.wind_speed_ms >= 6),
        "cloud_cover": (0.12, pdf.cloud_cover.between(0.45, 0.55)),
    }
    noise_series = []
    for measure, (stddev, is_unclipped) in noise_specs.items():
        noise = ((pdf[FORECAST_COLUMN_BY_MEASURE[measure]] - pdf[measure]) / stddev)[
            is_unclipped
        ].dropna()
        assert (noise.mean(), noise.std()) == pytest.approx(
            (0, 1), abs=4 / len(noise) ** 0.5
        )
        for other in noise_series:
            assert (
                abs(noise.corr(other))
                < 4 / len(noise.index.intersection(other.index)) ** 0.5
            )
        noise_series.append(noise)
    assert pdf.wind_speed_forecast_ms.min() == 0
    assert pdf.cloud_cover_forecast.dropna().between(0, 1).all()


def test_backtest_feed_matches_weather_schema_and_is_deterministic_per_seed(
    spark, awkward_data, lake
):
    forecasts_df = ingestion.weather_backtest_feed(spark, awkward_data, lake.root)
    reloaded_df = read_table(spark, lake.root, WEATHER).withColumnRenamed(
        "weather_id", "reading_id"
    )
    assert (
        reloaded_df.orderBy("reading_id").collect()
        == forecasts_df.orderBy("reading_id").collect()
    )

    observations_df = read_table(spark, awkward_data, OBSERVATIONS)
    assert_same_rows(
        perturb_weather(observations_df.repartition(5)), forecasts_df, atol=0
    )
    assert (
        not perturb_weather(observations_df, seed=1).exceptAll(forecasts_df).isEmpty()
    )
    non_null_counts = run_reference_sql(awkward_data, "clean_observations")[
        list(FORECAST_COLUMN_BY_MEASURE)
    ].count()
    assert list(
        to_pandas_utc(forecasts_df)[list(FORECAST_COLUMN_BY_MEASURE.values())].count()
    ) == list(non_null_counts)


def test_upsert_keeps_newer_value_when_older_file_is_replayed(spark, lake, tmp_path):
    for file_id, expected in [(1, (10, 1)), (2, (20, 2)), (1, (20, 2))]:
        data_dir = write_tables(
            tmp_path, observation_files=[make_delivery(file_id, 10 * file_id)]
        )
        merged_df = incremental.silver_upsert_deliveries(spark, data_dir, lake.root)
        assert merged_df.select("power_mw", "file_id").collect() == [expected]


def test_gold_refresh_recovers_from_failure_between_silver_and_gold_commits(
    spark, awkward_data, lake
):
    with stop_at("incremental_asset_hourly/_commits/0000000002.json"):
        incremental.incremental_gold_refresh(spark, awkward_data, lake.root)
    gold_df = incremental.incremental_gold_refresh(
        spark, awkward_data, lake.root, runs=4
    )
    assert_same_rows(
        gold_df, run_reference_sql(awkward_data, "incremental_gold_refresh")
    )


def test_gold_refresh_rewrites_only_affected_date_partitions(spark, lake):
    correction = make_reading(3, 24, power_mw=7.0, received_at=at(99))
    observations_df = make_df(
        spark, OBSERVATIONS, [make_reading(1, 0), make_reading(2, 24), correction]
    )
    gold_table = VersionedTable(lake, incremental.INCREMENTAL_GOLD)
    incremental.refresh_gold(observations_df, lake, int(at(50).timestamp() * 1e6))
    files_before = set(gold_table.read().inputFiles())
    incremental.refresh_gold(observations_df, lake, int(at(99).timestamp() * 1e6))
    assert len(files_before & set(gold_table.read().inputFiles())) == 1
    assert column(gold_table.read(), "total_power_mw", "ts") == [100, 7]


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_data, lake):
    table = VersionedTable(lake, incremental.INCREMENTAL_FEATURES)
    for _ in range(2):
        incremental.incremental_feature_refresh(spark, awkward_data, lake.root)
        assert_same_rows(
            table.read().drop("event_date"),
            run_reference_sql(awkward_data, "feature_table"),
        )


def test_feature_refresh_applies_late_arriving_correction(spark, lake, tmp_path):
    readings = [make_reading(h, h, power_mw=float(h)) for h in range(200)]
    for late_readings in (
        [],
        [make_reading(999, 100, power_mw=0.0, received_at=at(300))],
    ):
        data_dir = write_tables(
            tmp_path / "in", energy_observations=readings + late_readings
        )
        changes_df = incremental.incremental_feature_refresh(
            spark, data_dir, lake.root, 5
        )
    assert changes_df.count() == 25
    features_df = VersionedTable(lake, incremental.INCREMENTAL_FEATURES).read()
    assert_same_rows(
        features_df.drop("event_date"), run_reference_sql(data_dir, "feature_table")
    )


def test_feature_refresh_pushes_down_date_range_around_change(spark, tmp_path):
    readings = [make_reading(h, h) for h in range(200)] + [
        make_reading(999, 100, received_at=at(300))
    ]
    data_dir = write_tables(tmp_path, energy_observations=readings)
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    hour_masks = [
        compute_reported_hour_masks(df)
        for df in (observations_df, observations_df.where("reading_id = 999"))
    ]
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000, JAVA8_DATETIME_SETTING: True}
    ):
        plan = get_physical_plan(
            incremental.compute_feature_changes(
                observations_df, int(at(250).timestamp() * 1e6), *hour_masks
            )
        )
    assert "GreaterThanOrEqual(ts,2026-01-04T00:00:00Z)" in plan
    assert "LessThanOrEqual(ts,2026-01-06T23:59:59.999999Z)" in plan
