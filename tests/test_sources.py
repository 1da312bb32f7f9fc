"""Tests for reading inputs and keeping outputs consistent when a write is interrupted."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetwatt.errors import (
    FleetwattError,
    MissingColumnsError,
    MissingInputError,
    NoUsableRowsError,
)
from fleetwatt.operators.ranking import deduplicate_keep_last
from fleetwatt.operators.readings import with_event_date
from fleetwatt.schemas import DELIVERIES, KEY, OBSERVATIONS, WEATHER
from fleetwatt.sources import scratch, versioned
from fleetwatt.sources.csv_files import read_csv, write_csv
from fleetwatt.sources.tables import read_table
from fleetwatt.sources.versioned import VersionedTable
from tests.awkward_fleet import HEADER
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    get_physical_plan,
    make_reading,
    settings,
)


def days(spark, *day_power_pairs):
    rows = [
        make_reading(i, 24 * day, power_mw=power)
        for i, (day, power) in enumerate(day_power_pairs)
    ]
    return with_event_date(make_df(spark, OBSERVATIONS, rows))


def read_power_values(table):
    return column(table.read(), "power_mw", "ts", "power_mw")


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="energy_observations"):
        read_table(spark, str(tmp_path), OBSERVATIONS)


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    make_df(spark, WEATHER, []).drop("ts").write.parquet(
        str(tmp_path / "weather_forecast.parquet")
    )
    with pytest.raises(MissingColumnsError, match="weather_forecast: ts"):
        read_table(spark, str(tmp_path), WEATHER)
    (tmp_path / "energy_observations.csv").write_text(HEADER.replace(",power_mw", ""))
    with pytest.raises(MissingColumnsError, match="power_mw"):
        read_table(spark, str(tmp_path), OBSERVATIONS)


def test_csv_round_trip_is_exact(spark, tmp_path):
    asset_ids = [
        "WIND_Ö",
        " padded ",
        "",
        None,
        'a "b", c',
        "back\\slash",
        "#1",
        "two\nlines",
    ]
    rows = [
        {"weather_id": i, "ts": at(i / 7) if i else None, "asset_id": asset_id}
        | {"temperature_forecast_c": 1 / 3, "wind_speed_forecast_ms": 1e-300}
        for i, asset_id in enumerate(asset_ids)
    ]
    weather_df = make_df(spark, WEATHER, rows)
    write_csv(weather_df, str(tmp_path / "weather_forecast.csv"))
    restored_df = read_table(spark, str(tmp_path), WEATHER)
    assert (
        restored_df.orderBy("weather_id").collect()
        == weather_df.orderBy("weather_id").collect()
    )


def test_csv_row_order_is_preserved_across_input_splits(spark, tmp_path):
    for file_index, name in enumerate(["b.csv", "a.csv"]):
        lines = [
            f"2026-01-01 00:00:00,WIND_A,,,,,,{file_index * 500 + n},"
            for n in range(1, 501)
        ]
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
        os.utime(tmp_path / name, (1000 + file_index, 1000 + file_index))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        df = read_csv(spark, str(tmp_path), OBSERVATIONS)
    assert column(df, "power_mw", "reading_id") == list(range(1, 1001))
    assert column(df, "reading_id", "reading_id") == list(range(1, 1001))
    assert df.select("batch_id").distinct().count() == 2


def test_reads_deliveries_from_directory_of_csv_files(spark, tmp_path):
    deliveries_dir = tmp_path / DELIVERIES.name
    deliveries_dir.mkdir()
    for file_index, name in enumerate(
        ["z.csv", "no bytes.csv", "a b.csv", "notes.txt"]
    ):
        (deliveries_dir / name).write_text(name * (file_index != 1))
        os.utime(deliveries_dir / name, (1000 + file_index, 1000 + file_index))
    deliveries = read_table(spark, str(tmp_path), DELIVERIES)
    assert deliveries.dtypes == make_df(spark, DELIVERIES, []).dtypes
    assert column(deliveries, "file_name", "file_id") == [
        "z.csv",
        "no bytes.csv",
        "a b.csv",
    ]
    assert column(deliveries, "csv_text", "file_id") == ["z.csv", "", "a b.csv"]


def test_partially_written_table_is_treated_as_missing(spark, lake):
    with pytest.raises(PySparkException):
        lake.write("gold/t", spark.range(9).where(assert_true(col("id") < 8).isNull()))
    with pytest.raises(MissingInputError, match="gold/t"):
        lake.read("gold/t")


def test_read_available_unions_tables_by_name(spark, lake, caplog):
    lake.write("a", spark.createDataFrame([(1, 2), (1, 2)], "x int, y int"))
    lake.write("b", spark.createDataFrame([(4, 5, 3)], "y int, z int, x int"))
    lake.write_by_asset("empty", make_df(spark, OBSERVATIONS, []))
    combined = (
        lake.read_available(["a", "missing", "empty", "b"]).orderBy("x").collect()
    )
    assert list(map(tuple, combined)) == [(1, 2, None), (1, 2, None), (3, 4, 5)]
    assert caplog.text.count("Skipping") == 2
    with pytest.raises(NoUsableRowsError):
        lake.read_available(["missing", "empty"])


def test_read_asset_prunes_partitions_to_one_bucket(spark, lake):
    asset_ids = ["WIND_A", "wind_a", "", "a/b=c", "x" * 999]
    lake.write_by_asset(
        "t",
        make_df(spark, OBSERVATIONS, [make_reading(1, 0, name) for name in asset_ids]),
    )
    for asset_id in asset_ids:
        df = lake.read_asset("t", asset_id)
        assert column(df, "asset_id") == [asset_id]
    assert (
        "PartitionFilters: [isnotnull(asset_bucket"
        in df._jdf.queryExecution().toString()
    )


def test_replace_overwrites_only_specified_date_partitions(spark, lake):
    table = VersionedTable(lake, "t")
    table.replace(days(spark, (0, 1.0), (1, 2.0), (2, 3.0)))
    previous_snapshot = table.read()
    first_day_files = table.read([at(0).date()]).inputFiles()

    table.replace(days(spark, (1, 9.0)), [at(24).date(), at(48).date()])
    assert read_power_values(table) == [1, 9]
    assert table.read([at(0).date()]).inputFiles() == first_day_files
    assert previous_snapshot.count() == 3
    assert table.read([at(48).date()]).isEmpty()
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace(days(spark, (0, 5.0)), [at(24).date()])


def test_merge_is_idempotent_per_position(spark, lake):
    table = VersionedTable(lake, "t")
    for position in (0, 1, 1, 0):
        table.merge(days(spark, (0, float(position))), lambda df: df, position)
    assert read_power_values(table) == [0, 1]


def test_late_reading_is_merged_only_with_matching_key(spark, lake, monkeypatch):
    table = VersionedTable(lake, "t")
    table.replace(days(spark, (0, 1.0), (0.5, 2.0), (1, 3.0)))
    write_plans = []
    merge_inputs = []
    original_write = table._write
    monkeypatch.setattr(
        table,
        "_write",
        lambda df: write_plans.append(get_physical_plan(df)) or original_write(df),
    )

    def keep_max_power(df):
        merge_inputs.append(column(df, "power_mw", "power_mw"))
        return deduplicate_keep_last(df, KEY, "power_mw")

    table.merge(days(spark, (0.5, 7.0)), keep_max_power)
    anti_join_plan = write_plans[0][write_plans[0].index("LeftAnti") :]
    assert "FileScan" in anti_join_plan and "- Exchange" not in anti_join_plan
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", 0)
    table.merge(days(spark, (0.5, 8.0)), keep_max_power)
    table.upsert(days(spark, (1, 0.0), (1.5, 9.0)), delete_where=col("power_mw") == 0)
    assert merge_inputs == [[2, 7], [1, 7, 8]] and read_power_values(table) == [1, 8, 9]


def test_writer_expires_only_its_own_versions(spark, lake):
    VersionedTable(lake, "t").replace(days(spark, (0, 0.0)))
    table = VersionedTable(lake, "t")
    with settings(spark, {versioned.RETENTION_SETTING: 1}):
        table.replace(days(spark, (0, 1.0), (1, 9.0)))
        for power in (2.0, 3.0, 4.0):
            table.replace(days(spark, (0, power)), [at(0).date()])
    assert read_power_values(table) == [4, 9]
    superseded_df = spark.read.parquet(*table.superseded_folders())
    assert column(superseded_df, "power_mw", "power_mw") == [0, 3]


def test_failed_merge_preserves_data_and_position(spark, lake):
    table = VersionedTable(lake, "t")
    table.replace(days(spark, (0, 1.0)), position=0)
    failing_filter = assert_true(col("power_mw") < 2).isNull()
    with pytest.raises(PySparkException):
        table.merge(days(spark, (0, 2.0)), lambda df: df.where(failing_filter), 1)
    assert (read_power_values(table), table.position()) == ([1], 0)


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert (
        scratch.get_checkpoint_root(spark)
        .rstrip("/")
        .endswith(str(get_table_dir(unscoped_df).parent))
    )
    assert_same_rows(unscoped_df, spark.range(3))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FleetwattError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
