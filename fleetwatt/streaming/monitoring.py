"""Streaming jobs that monitor feed quality and model health, and raise reserve alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import DataStreamWriter

from fleetwatt.functions import accuracy, utc
from fleetwatt.operators import quality, risk
from fleetwatt.operators.conformal import prepare_wind_forecasts
from fleetwatt.operators.evaluation import filter_scored_forecasts
from fleetwatt.operators.readings import with_event_date
from fleetwatt.schemas import (
    ASSETS,
    DAY_AHEAD_LOG,
    KEY,
    OBSERVATIONS,
    PREDICTION,
    TARGET,
    WIND_LOG,
)
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.shards import SHARDED_KEY
from fleetwatt.sources.tables import read_tables
from fleetwatt.sources.versioned import DATE, VersionedTable, expand_dates
from fleetwatt.streaming.feeds import (
    create_checkpointed_writer,
    run_available_now,
    for_each_batch,
    replay,
)

FEED_QUALITY = "gold/live_feed_quality"
LIVE_OUTCOMES = "silver/live_forecast_outcomes"
LIVE_HEALTH = "gold/live_forecast_health"
FARM_PARAMETERS = "models/farm_parameters"
RESERVE_ALERTS = "gold/reserve_alerts"

ALERT_SCHEMA = """
    ts timestamp, asset_id string, p50_mw double, prob_low_generation double,
    dispatch_recommendation string
"""


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total, invalid and late telemetry records per arrival hour."""
    lake = Lake(spark, output_dir)
    run_available_now(
        build_feed_quality_writer(replay(data_dir, OBSERVATIONS, lake), lake)
    )
    return VersionedTable(lake, FEED_QUALITY).read()


def stream_forecast_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each model's error and health over sliding 24-hour windows as actuals arrive."""
    lake = Lake(spark, output_dir)
    run_available_now(build_health_writer(replay(data_dir, DAY_AHEAD_LOG, lake), lake))
    return VersionedTable(lake, LIVE_HEALTH).read().drop(DATE)


def stream_reserve_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise reserve alerts from streaming wind forecasts, and group them into episodes.

    Each farm's sigma is computed once from the full log, before the stream's first run.
    """
    forecast_log, assets = read_tables(spark, data_dir, WIND_LOG, ASSETS)
    lake = Lake(spark, output_dir)
    if not lake.has(FARM_PARAMETERS):
        lake.write(
            FARM_PARAMETERS,
            risk.farm_parameters(prepare_wind_forecasts(forecast_log), assets),
        )
    run_available_now(
        build_alerts_writer(
            replay(data_dir, WIND_LOG, lake), lake.read(FARM_PARAMETERS), lake
        )
    )
    return risk.alert_episodes(read_alerts(lake))


def build_feed_quality_writer(observations: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that maintains record counts per arrival hour.

    The state is one row per hour, which is small enough for Spark's built-in state store.
    """
    quality_table = VersionedTable(lake, FEED_QUALITY)
    hourly_counts = quality.hourly_arrivals(observations)
    writer = for_each_batch(
        hourly_counts,
        lake,
        "feed_quality",
        lambda totals_df, _: quality_table.replace(totals_df),
    )
    return writer.outputMode("complete")


def build_health_writer(forecasts: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that maintains error metrics over 24-hour windows with a six-hour slide.

    Forecasts are deduplicated by key before aggregation.
    """
    outcomes_table = VersionedTable(lake, LIVE_OUTCOMES)
    health_table = VersionedTable(lake, LIVE_HEALTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = outcomes_table.merge(
            batch_df, lambda df: df.dropDuplicates(SHARDED_KEY), batch_id
        )
        # Windows are partitioned by start date and can extend into the next day.
        start_dates = expand_dates(affected_dates, before=1)
        metrics_df = (
            outcomes_table.read(expand_dates(start_dates, after=1))
            .withColumn("window_start", window("ts", "24 hours", "6 hours").start)
            .groupBy("asset_id", "window_start")
            .agg(
                count("*").alias("row_count"),
                *accuracy.mae_and_rmse(TARGET, PREDICTION),
                accuracy.bias(TARGET, PREDICTION).alias("bias_mw"),
            )
            .withColumns(
                {"health": accuracy.health("mae_mw"), DATE: utc.date_of("window_start")}
            )
        )
        health_table.replace(
            metrics_df.where(col(DATE).isin(start_dates)), start_dates, batch_id
        )

    scored_df = filter_scored_forecasts(forecasts).select(*KEY, TARGET, PREDICTION)
    return for_each_batch(
        with_event_date(scored_df), lake, "forecast_health", process_batch
    )


def build_alerts_writer(
    forecast_log: DataFrame, farm_parameters: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Build a writer that appends an alert for each forecast that requires reserve.

    Spark's file sink guarantees exactly-once output.
    """
    alerts = risk.reserve_alerts(
        risk.advise(prepare_wind_forecasts(forecast_log), farm_parameters)
    )
    writer = create_checkpointed_writer(alerts, lake, "reserve_alerts")
    return writer.format("parquet").option("path", lake.path(RESERVE_ALERTS))


def read_alerts(lake: Lake) -> DataFrame:
    """Read all reserve alerts written so far."""
    return lake.spark.read.schema(ALERT_SCHEMA).parquet(lake.path(RESERVE_ALERTS))
