"""Plausibility checks for incorrect telemetry that passes validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fleetwatt.functions import utc
from fleetwatt.operators.groups import apply_per_group
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.operators.series import hour_span_aggregates, with_run_id
from fleetwatt.schemas import POWER

# Power and cloud cover can legitimately stay at their limits for hours. These two measures cannot.
STUCK_CHECK_MEASURES = ("temperature_c", "wind_speed_ms")
MIN_FAULT_HOURS = 6


def detect_sensor_faults(
    silver: DataFrame, min_hours: int = MIN_FAULT_HOURS
) -> DataFrame:
    """Find runs of hours in which a reporting asset's sensor is constant (STUCK) or null (DEAD)."""

    def summarize_sensor(measure: str) -> Column:
        is_constant = equal_null(F.min(measure), F.max(measure)).alias("steady")
        return struct(
            lit(measure).alias("measure"), F.min(measure).alias("value"), is_constant
        )

    hourly_df = silver.groupBy("asset_id", utc.epoch_hour().alias("hour")).agg(
        array(*map(summarize_sensor, STUCK_CHECK_MEASURES)).alias("sensors")
    )
    constant_df = hourly_df.select("asset_id", "hour", inline("sensors")).where(
        "steady"
    )
    runs = with_run_id(
        constant_df, col("hour"), col("hour"), max_step=1, by=["measure", "value"]
    )
    fault = when(isnull("value"), "DEAD").otherwise("STUCK").alias("fault")
    episodes = runs.groupBy("asset_id", "measure", "value", "run").agg(
        fault, *hour_span_aggregates("hour")
    )
    return episodes.where(col("hour_count") >= min_hours).drop("run")


def audit_asset_register(observations: DataFrame, assets: DataFrame) -> DataFrame:
    """Reconcile the asset register with telemetry, for every asset that appears in either.

    Jobs that need a capacity silently fall back to the standard one for UNLISTED and NO_CAPACITY
    assets. Their peak power shows how inaccurate that default is.
    """

    def summarize_telemetry(df: DataFrame) -> DataFrame:
        abs_power = F.abs(POWER)
        return (
            with_capacity(get_latest_readings(df), assets)
            .groupBy("asset_id")
            .agg(
                F.max("ts").alias("last_ts"),
                F.max(abs_power).alias("peak_power_mw"),
                count("*").alias("readings"),
                count_if(abs_power > col("capacity_mw")).alias("over_capacity"),
                count_if(col("wind_speed_ms") < 0).alias("negative_speeds"),
                count_if(col("ts") != utc.truncate_to_hour()).alias("off_the_hour"),
            )
        )

    telemetry_stats = apply_per_group(observations, "asset_id", summarize_telemetry)
    registered_assets = with_capacity(
        assets.select("asset_id", lit(True).alias("listed")), assets
    )
    status = (
        when(isnull("listed"), "UNLISTED")
        .when(isnull("readings"), "SILENT")
        .when(isnull("capacity_mw"), "NO_CAPACITY")
        .otherwise("OK")
    )
    count_columns = ["readings", "over_capacity", "negative_speeds", "off_the_hour"]
    audit_df = registered_assets.join(telemetry_stats, "asset_id", "full").select(
        "asset_id",
        status.alias("status"),
        "capacity_mw",
        "peak_power_mw",
        "last_ts",
        *count_columns,
    )
    return audit_df.fillna(0, count_columns)
