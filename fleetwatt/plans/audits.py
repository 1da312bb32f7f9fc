"""Data quality reports for the telemetry and weather feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetwatt.functions.assets import asset_type
from fleetwatt.operators import monitoring, plausibility, quality, sketches
from fleetwatt.operators.deliveries import validate_deliveries
from fleetwatt.operators.groups import apply_per_group
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.schemas import (
    ASSETS,
    DELIVERIES,
    MEASURES,
    OBSERVATIONS,
    WEATHER,
    WEATHER_VALUES,
    Table,
)
from fleetwatt.sources.tables import read_table, read_tables


def csv_delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered CSV file and report invalid columns or records."""
    return validate_deliveries(read_table(spark, data_dir, DELIVERIES))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed batch. Duplicate keys and nulls are counted but don't fail a batch."""
    count_violations = partial(quality.quality_counts, by=["batch_id"])
    counts = apply_per_group(
        read_table(spark, data_dir, OBSERVATIONS), "batch_id", count_violations
    )
    accepted = (col("bad_rows") == 0).alias("accepted")
    return counts.select(
        "batch_id",
        "row_count",
        *quality.faults(),
        "duplicate_rows",
        "null_cells",
        accepted,
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values and the range of each measure by asset type."""
    observations = read_table(spark, data_dir, OBSERVATIONS).withColumn(
        "asset_type", asset_type()
    )
    return quality.profile_measures(observations, "asset_type")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate join keys that would make ``join_one_to_one`` fail on the raw feeds."""

    def audit(side: str, table: Table, value_cols: list[str]) -> DataFrame:
        find_duplicates = partial(
            quality.repeated_keys, arrival=table.arrival, values=value_cols
        )
        duplicates = apply_per_group(
            read_table(spark, data_dir, table), "asset_id", find_duplicates
        )
        return duplicates.select(lit(side).alias("side"), "*")

    telemetry_duplicates = audit("telemetry", OBSERVATIONS, MEASURES)
    return telemetry_duplicates.unionByName(audit("weather", WEATHER, WEATHER_VALUES))


def late_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and superseded telemetry, and the size of power corrections."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    return apply_per_group(observations, "asset_id", quality.late_corrections)


def telemetry_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours missing from each series, which silently lengthen lags and target horizons."""
    return apply_per_group(
        read_table(spark, data_dir, OBSERVATIONS), "asset_id", quality.missing_hours
    )


def sensor_fault_episodes(
    spark: SparkSession, data_dir: str, min_hours: int = plausibility.MIN_FAULT_HOURS
) -> DataFrame:
    """Detect periods when a temperature or wind sensor was stuck or dead."""
    return apply_per_group(
        read_table(spark, data_dir, OBSERVATIONS),
        "asset_id",
        lambda df: plausibility.detect_sensor_faults(
            get_latest_readings(df), min_hours
        ),
    )


def asset_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the asset register with the telemetry, and count implausible readings."""
    return plausibility.audit_asset_register(
        *read_tables(spark, data_dir, OBSERVATIONS, ASSETS)
    )


def approx_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset and reading counts per arrival date using low-cost sketches."""
    return sketches.estimate_daily_arrivals(read_table(spark, data_dir, OBSERVATIONS))


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weather forecasts used as model inputs against observed weather."""
    return monitoring.compute_weather_errors(
        *read_tables(spark, data_dir, OBSERVATIONS, WEATHER)
    )


def weather_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy lost because the models ignore revised weather forecasts."""
    observations, weather = read_tables(spark, data_dir, OBSERVATIONS, WEATHER)
    return monitoring.evaluate_weather_revisions(
        get_latest_readings(observations), weather
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the training and holdout periods."""
    return monitoring.compute_measure_drift(
        get_latest_readings(read_table(spark, data_dir, OBSERVATIONS))
    )
