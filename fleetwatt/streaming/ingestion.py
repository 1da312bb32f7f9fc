"""Streaming jobs that incrementally update the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit, max_by, min_by
from pyspark.sql.streaming import DataStreamWriter

from fleetwatt.functions import utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import all_present
from fleetwatt.operators.ranking import deduplicate_keep_last
from fleetwatt.operators.readings import (
    align_forecasts,
    with_event_date,
    clean_readings,
)
from fleetwatt.operators.rollups import fleet_total_aggregates
from fleetwatt.plans.ingestion import load_valid_records, with_ingested_at
from fleetwatt.schemas import (
    DELIVERIES,
    HORIZON_HOURS,
    KEY,
    MEASURES,
    OBSERVATIONS,
    POWER,
    PRICE,
    WEATHER,
    WEATHER_VALUES,
)
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.shards import SHARD, SHARDED_KEY
from fleetwatt.sources.versioned import DATE, VersionedTable
from fleetwatt.streaming.feeds import run_available_now, for_each_batch, replay

LIVE_BRONZE = "bronze/live_observations"
LIVE_REJECTED_FILES = "reports/live_rejected_files"
LIVE_SILVER = "silver/live_observations"
MISSING_KEY_READINGS = "reports/live_keyless_readings"
HOURLY_READINGS = "silver/live_hourly_readings"
LIVE_ROLLUP = "gold/live_asset_hourly"
WEATHER_JOIN_STATE = "silver/live_pair_halves"
LIVE_PAIRS = "silver/live_weather_pairs"

PAIRED_MEASURES = [POWER, PRICE, "grid_imbalance"]


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV files, append the valid ones to bronze, and return a table summary."""
    lake = Lake(spark, output_dir)
    run_available_now(build_bronze_writer(replay(data_dir, DELIVERIES, lake), lake))
    return (
        with_event_date(spark.read.parquet(lake.path(LIVE_BRONZE)))
        .groupBy("asset_id", DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the telemetry stream into a silver table, including late-arriving corrections."""
    lake = Lake(spark, output_dir)
    run_available_now(build_silver_writer(replay(data_dir, OBSERVATIONS, lake), lake))
    return VersionedTable(lake, LIVE_SILVER).read()


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an hourly rollup of power, price and wind speed for each asset type."""
    lake = Lake(spark, output_dir)
    run_available_now(build_rollup_writer(replay(data_dir, OBSERVATIONS, lake), lake))
    return VersionedTable(lake, LIVE_ROLLUP).read().drop(DATE)


def stream_weather_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streaming telemetry to day-ahead weather forecasts, regardless of arrival order."""
    lake = Lake(spark, output_dir)
    streams = [replay(data_dir, table, lake) for table in (OBSERVATIONS, WEATHER)]
    run_available_now(build_weather_pairs_writer(*streams, lake))
    return VersionedTable(lake, LIVE_PAIRS).read().drop(DATE)


def build_bronze_writer(deliveries: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that appends records from valid files to bronze.

    Each micro-batch writes its own partition, so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = load_valid_records(
            batch_df, lake, f"{LIVE_REJECTED_FILES}/batch={batch_id}"
        )
        lake.write(f"{LIVE_BRONZE}/batch={batch_id}", with_ingested_at(valid_df))

    return for_each_batch(deliveries, lake, "bronze", process_batch)


def build_silver_writer(observations: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that upserts readings into silver and counts the versions of each key.

    Rows with a missing key are written to a report.
    """
    silver_table = VersionedTable(lake, LIVE_SILVER)
    columns = [
        *KEY,
        "reading_id",
        asset_type().alias("asset_type"),
        utc.date_of().alias(DATE),
    ]
    columns += [*MEASURES, "version_count"]

    def merge_versions(df: DataFrame) -> DataFrame:
        version_count = F.sum("version_count").alias("version_count")
        latest_df = df.groupBy(*SHARDED_KEY).agg(
            *_latest_reading_aggs(MEASURES), version_count
        )
        return latest_df.select(*columns, SHARD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_key_df = batch_df.where(~all_present(KEY))
        lake.report_problems(
            f"{MISSING_KEY_READINGS}/batch={batch_id}",
            missing_key_df,
            "Rows without a key",
        )
        updates_df = (
            clean_readings(batch_df)
            .withColumn("version_count", lit(1))
            .select(*columns)
        )
        silver_table.merge(updates_df, merge_versions, batch_id)

    return for_each_batch(observations, lake, "silver", process_batch)


def build_rollup_writer(observations: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that stores the latest reading per asset-hour and totals by asset type."""
    hourly_table = VersionedTable(lake, HOURLY_READINGS)
    rollup_table = VersionedTable(lake, LIVE_ROLLUP)
    asset_hour_key = ["hour_start", "asset_id"]

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return deduplicate_keep_last(df, [*asset_hour_key, SHARD], "ts", "reading_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = hourly_table.merge(
            batch_df, get_latest_readings, batch_id, asset_hour_key
        )
        by_type = hourly_table.read(affected_dates).groupBy(
            "hour_start", asset_type().alias("asset_type"), DATE
        )
        totals_df = by_type.agg(
            *fleet_total_aggregates(),
            avg(PRICE).alias("avg_market_price"),
            avg("wind_speed_ms").alias("avg_wind_speed_ms"),
        )
        rollup_table.replace(totals_df, affected_dates, batch_id)

    readings = clean_readings(observations).select(
        *KEY,
        "reading_id",
        utc.truncate_to_hour().alias("hour_start"),
        POWER,
        PRICE,
        "wind_speed_ms",
    )
    return for_each_batch(with_event_date(readings), lake, "rollup", process_batch)


def build_weather_pairs_writer(
    observations: DataFrame, weather: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Build a writer that inner-joins the latest reading and first forecast for each key.

    Both sides are stored in a state table so that they can match across micro-batches.
    """
    state_table = VersionedTable(lake, WEATHER_JOIN_STATE)
    pairs_table = VersionedTable(lake, LIVE_PAIRS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = state_table.merge(batch_df, combine_halves, batch_id)
        matched_df = state_table.read(affected_dates).where(
            all_present(["reading_id", "weather_id"])
        )
        forecast_for_ts = utc.add_hours("ts", HORIZON_HOURS).alias("forecast_for_ts")
        columns = [
            "reading_id",
            *PAIRED_MEASURES,
            forecast_for_ts,
            "weather_id",
            *WEATHER_VALUES,
        ]
        pairs_table.replace(
            matched_df.select(*KEY, *columns, DATE),
            affected_dates,
            batch_id,
            rebalance=False,
        )

    return for_each_batch(
        union_readings_and_forecasts(observations, weather),
        lake,
        "pairs",
        process_batch,
    )


def union_readings_and_forecasts(
    observations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Union readings and day-ahead forecasts, filling the other side's columns with nulls."""
    readings = clean_readings(observations).select(*KEY, "reading_id", *PAIRED_MEASURES)
    forecasts = align_forecasts(weather, HORIZON_HOURS).select(*WEATHER.columns)
    return with_event_date(readings.unionByName(forecasts, allowMissingColumns=True))


def combine_halves(halves: DataFrame) -> DataFrame:
    """Return one row per join key with the latest reading and first forecast received so far."""
    first_forecast_aggs = [
        min_by(name, "weather_id").alias(name) for name in WEATHER_VALUES
    ]
    keys = SHARDED_KEY if SHARD in halves.columns else KEY
    return halves.groupBy(*keys, DATE).agg(
        *_latest_reading_aggs(PAIRED_MEASURES),
        F.min("weather_id").alias("weather_id"),
        *first_forecast_aggs,
    )


def _latest_reading_aggs(measures: list[str]) -> list[Column]:
    """Return aggregates for the highest ``reading_id`` and its measures, preserving nulls."""
    measure_aggs = [max_by(name, "reading_id").alias(name) for name in measures]
    return [F.max("reading_id").alias("reading_id"), *measure_aggs]
