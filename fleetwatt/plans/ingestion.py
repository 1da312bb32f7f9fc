"""Ingestion of raw telemetry and weather data into the bronze, silver and gold layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, min_by, zeroifnull

from fleetwatt.errors import RejectedFilesError
from fleetwatt.functions import utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.operators import quality, readings
from fleetwatt.operators.deliveries import parse_deliveries, get_rejected_deliveries
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.ranking import deduplicate_keep_last
from fleetwatt.operators.reporting import require_rows
from fleetwatt.operators.rollups import aggregate_by_asset_type
from fleetwatt.schemas import (
    DELIVERIES,
    HORIZON_HOURS,
    KEY,
    MEASURES,
    OBSERVATIONS,
    WEATHER,
    WEATHER_VALUES,
    require_columns,
)
from fleetwatt.session import run_concurrently
from fleetwatt.sources import files
from fleetwatt.sources.csv_files import write_csv
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.tables import locate_table, read_table

BRONZE = "bronze/energy_observations"
SILVER = "silver/energy_observations"
DELIVERED_BRONZE = "bronze/delivered_observations"
DELIVERED_SILVER = "silver/delivered_observations"
SILVER_LOADS = "silver/energy_observation_loads"
GOLD_HOURLY = "gold/asset_hourly"
HOURLY_FACTS = "gold/fct_asset_hourly"
REJECTED_FILES = "reports/rejected_files"
REJECTED_BATCHES = "reports/rejected_batches"
LOAD_QUALITY = "reports/load_quality"

_MAX_FILES_IN_MESSAGE = 1000

STAGING_VIEW = "stg_energy_observations"
FACT_VIEW = "fct_asset_hourly"
STAGING_SQL = f"""
    SELECT ts, asset_id, asset_type, {", ".join(MEASURES)}
    FROM {{silver}}
    WHERE ts IS NOT NULL
"""
HOURLY_FACTS_SQL = """
    SELECT ts,
           asset_type,
           sum(power_mw)             AS total_power_mw,
           avg(market_price_eur_mwh) AS avg_market_price_eur_mwh,
           avg(temperature_c)        AS avg_temperature_c,
           avg(wind_speed_ms)        AS avg_wind_speed_ms,
           avg(cloud_cover)          AS avg_cloud_cover,
           avg(grid_imbalance)       AS avg_grid_imbalance
    FROM {staging}
    GROUP BY ts, asset_type
"""


def medallion_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate delivered CSV files and load them through bronze and silver into the gold rollup.

    Invalid files are reported and skipped. With ``strict``, any invalid file fails the load before
    anything is written. A load with no valid records never overwrites a non-empty one.
    """
    lake = Lake(spark, output_dir)
    gold = publish_medallion(read_table(spark, data_dir, DELIVERIES), lake, strict)
    expose_medallion(lake)
    return gold


def csv_observation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV files into typed rows by header name, without rejecting invalid files."""
    return parse_deliveries(read_table(spark, data_dir, DELIVERIES))


def bronze_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only fully valid telemetry batches to bronze, with an ingestion timestamp."""
    return publish_bronze(
        read_table(spark, data_dir, OBSERVATIONS), Lake(spark, output_dir)
    )


def silver_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate telemetry into silver, keeping the latest reading per asset and timestamp."""
    return publish_silver(
        read_table(spark, data_dir, OBSERVATIONS), Lake(spark, output_dir)
    )


def silver_partitioned_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "silver_energy_observations",
    table_format: str = "parquet",
) -> DataFrame:
    """Append bronze telemetry, deduplicated by key, to a catalog table partitioned by event date.

    Rows are neither cleaned nor deduplicated against existing data. The load ID is a fingerprint
    of the input files, so reruns are idempotent. ``table_format`` is a Spark file format, such as
    ``orc``.
    """
    bronze = read_table(spark, data_dir, OBSERVATIONS).select(
        *KEY, "reading_id", *MEASURES
    )
    deduplicated = deduplicate_keep_last(bronze, KEY, "reading_id").withColumns(
        {"asset_type": asset_type(), "event_date": utc.date_of()}
    )
    load_id = "files-" + files.fingerprint(
        spark, [locate_table(spark, data_dir, OBSERVATIONS)]
    )
    return Lake(spark, output_dir).append_load(
        SILVER_LOADS, deduplicated, load_id, table, table_format
    )


def asset_hourly_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the staging and hourly fact views that analysts query, and return the fact view.

    If ``output_dir`` is set, silver is written there and the views are persisted in the catalog.
    Otherwise they are session-scoped temporary views.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    if output_dir is None:
        return create_temp_mart_views(readings.get_latest_readings(observations))
    lake = Lake(spark, output_dir)
    publish_silver(observations, lake)
    expose_mart(lake)
    return spark.table(FACT_VIEW)


def weather_first_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first forecast per asset and hour, keyed by the timestamp 24 hours earlier."""
    forecasts = readings.align_forecasts(
        read_table(spark, data_dir, WEATHER), HORIZON_HOURS
    )
    first_forecasts = SkewAwareGroups.of(forecasts, "asset_id").summarize(
        F.min("weather_id").alias("weather_id"),
        *[min_by(name, "weather_id").alias(name) for name in WEATHER_VALUES],
        count("*").alias("issue_count"),
        by=["ts", "forecast_for_ts"],
    )
    return first_forecasts.select(
        *KEY, "forecast_for_ts", "weather_id", *WEATHER_VALUES, "issue_count"
    )


def weather_backtest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = readings.BACKTEST_SEED,
) -> DataFrame:
    """Generate a synthetic forecast file for backtests by adding seeded noise to observed weather.

    The output, ``weather_forecast.csv``, can be used as the weather table of a data directory.
    """
    feed = readings.perturb_weather(read_table(spark, data_dir, OBSERVATIONS), seed)
    path = Lake(spark, output_dir).path(f"{WEATHER.name}.csv")
    write_csv(feed.withColumnRenamed("reading_id", WEATHER.arrival), path)
    return feed


def load_valid_records(
    deliveries: DataFrame, lake: Lake, report_name: str = REJECTED_FILES
) -> DataFrame:
    """Return the records of files that pass validation, and report the rejected files."""
    records = materialize(parse_deliveries(deliveries))
    rejected = get_rejected_deliveries(deliveries, records)
    return records.join(
        lake.report_problems(report_name, rejected, "Files rejected"), "file_id", "anti"
    )


def with_ingested_at(df: DataFrame) -> DataFrame:
    """Add an ``ingested_at`` timestamp that is the same for all rows in a write."""
    return df.withColumn("ingested_at", current_timestamp())


def load_records_strict(deliveries: DataFrame) -> DataFrame:
    """Return the records of all files, raising if any file is rejected or there are no records."""
    records = materialize(parse_deliveries(deliveries))
    rejected = materialize(get_rejected_deliveries(deliveries, records))
    if rejected_count := rejected.count():
        rejected_sample = rejected.orderBy("file_id").take(_MAX_FILES_IN_MESSAGE)
        raise RejectedFilesError(
            rejected_count,
            [f"{r.file_name} ({r.file_id}): {r.reason}" for r in rejected_sample],
        )
    return require_rows(records, "The delivered files hold no record")


def build_delivered_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate to the last delivered record per asset and timestamp, and add ``asset_type``."""
    return deduplicate_keep_last(bronze, KEY, "file_id", "record_no").withColumn(
        "asset_type", asset_type()
    )


def gold_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate power, price and weather by timestamp and asset type."""
    return aggregate_by_asset_type(silver).drop("asset_count")


def compute_load_metrics(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return a one-row summary of a load's total rows, duplicate rows and null cells."""
    return bronze.agg(
        count("*").alias("row_count"),
        (count("*") - silver.count()).alias("duplicate_rows"),
        zeroifnull(quality.null_cells()).alias("null_cells"),
    )


@scratch_scope()
def publish_medallion(
    deliveries: DataFrame, lake: Lake, strict: bool = False
) -> DataFrame:
    """Overwrite all three layers from the deliveries, replacing gold once its new data is ready."""
    records = (
        load_records_strict(deliveries)
        if strict
        else load_valid_records(deliveries, lake)
    )
    bronze = lake.write(
        DELIVERED_BRONZE, with_ingested_at(lake.refuse_to_empty(GOLD_HOURLY, records))
    )
    silver = lake.write(DELIVERED_SILVER, build_delivered_silver(bronze))
    writes = [
        lambda: lake.write(GOLD_HOURLY, gold_rollup(silver)),
        lambda: lake.write_report(LOAD_QUALITY, compute_load_metrics(bronze, silver)),
    ]
    if strict:
        empty_report = get_rejected_deliveries(deliveries, records).limit(0)
        writes.append(partial(lake.write_report, REJECTED_FILES, empty_report))
    return run_concurrently(lake.spark, writes)[0]


def expose_medallion(lake: Lake) -> None:
    """Register the delivered silver table and its gold rollup in the catalog."""
    lake.publish(DELIVERED_SILVER, "silver_energy")
    lake.publish(GOLD_HOURLY, "gold_asset_hourly")


def publish_bronze(observations: DataFrame, lake: Lake) -> DataFrame:
    """Report batches that contain an invalid row, and overwrite bronze with the valid batches."""
    require_columns(observations, OBSERVATIONS.columns, OBSERVATIONS.name)
    violations = quality.broken_rules(observations, "batch_id")
    rejected = lake.report_problems(REJECTED_BATCHES, violations, "Batches rejected")
    valid_df = observations.join(rejected, "batch_id", "anti").select(
        *OBSERVATIONS.columns
    )
    return lake.write(BRONZE, with_ingested_at(lake.refuse_to_empty(BRONZE, valid_df)))


def publish_silver(observations: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite silver with the latest readings, sorted by asset and timestamp."""
    lake.refuse_to_empty(SILVER, readings.clean_readings(observations))
    silver = readings.get_sorted_latest_readings(observations)
    return lake.write(SILVER, silver.select(*readings.SILVER_COLUMNS))


def publish_mart(silver: DataFrame, lake: Lake) -> DataFrame:
    """Write the mart's fact table for consumers without catalog access."""
    return lake.write(HOURLY_FACTS, create_temp_mart_views(silver))


def create_temp_mart_views(silver: DataFrame) -> DataFrame:
    """Create or replace the temporary staging and fact views, and return the fact view."""
    spark = silver.sparkSession
    spark.sql(STAGING_SQL, silver=silver).createOrReplaceTempView(STAGING_VIEW)
    spark.sql(HOURLY_FACTS_SQL.format(staging=STAGING_VIEW)).createOrReplaceTempView(
        FACT_VIEW
    )
    return spark.table(FACT_VIEW)


def expose_mart(lake: Lake) -> None:
    """Register silver as ``silver_observations`` and create the persistent mart views on it."""
    lake.publish(SILVER, "silver_observations")
    for view in (STAGING_VIEW, FACT_VIEW):
        # A temporary view with the same name would shadow the persistent view.
        lake.spark.catalog.dropTempView(view)
    create_persistent_mart_views(
        lake.spark, lake.spark.catalog.currentDatabase(), "silver_observations"
    )


def create_persistent_mart_views(
    spark: SparkSession, database: str, silver_table: str
) -> None:
    """Create or replace the persistent mart views over ``silver_table`` in ``database``."""
    prefix = "`" + database.replace("`", "``") + "`."
    silver, staging, facts = (
        prefix + name for name in (silver_table, STAGING_VIEW, FACT_VIEW)
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {staging} AS {STAGING_SQL.format(silver=silver)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {facts} AS {HOURLY_FACTS_SQL.format(staging=staging)}"
    )
