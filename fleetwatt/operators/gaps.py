"""Resampling of telemetry to the hourly grid that lag features and day-ahead targets assume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    last,
    lead,
    sequence,
    size,
    when,
)

from fleetwatt.functions import utc
from fleetwatt.operators.groups import apply_per_group
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.schemas import MEASURES

MAX_GAP_HOURS = 6


def resample_hourly(
    observations: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Compute hourly means per asset and linearly interpolate short gaps in each measure.

    Gaps longer than ``max_gap_hours`` stay entirely null. Hours with neither a reading nor an
    interpolated value are omitted. ``filled_measures`` lists the interpolated measures.
    """
    return apply_per_group(
        observations, "asset_id", partial(_fill_gaps, max_gap_hours=max_gap_hours)
    )


def _fill_gaps(observations: DataFrame, max_gap_hours: int) -> DataFrame:
    hourly_means = (
        get_latest_readings(observations)
        .groupBy("asset_id", utc.epoch_hour().alias("reported"))
        .agg(
            count("*").alias("readings"), *[avg(name).alias(name) for name in MEASURES]
        )
    )
    # With one row per hour, window partition size is bounded by time span, not reporting frequency.
    window = Window.partitionBy("asset_id").orderBy("reported")
    window_cols = {"silence": lead("reported").over(window) - col("reported") - 1}
    for name in MEASURES:
        point_sql = (
            f"if({name} IS NULL, NULL, named_struct('hour', reported, 'value', {name}))"
        )
        window_cols[f"{name}_before"] = last(expr(point_sql), ignorenulls=True).over(
            window
        )
        window_cols[f"{name}_after"] = expr(
            f"lead({point_sql}) IGNORE NULLS OVER (PARTITION BY asset_id ORDER BY reported)"
        )
    hours_to_fill = when(col("silence") <= max_gap_hours, col("silence")).otherwise(0)
    grid = hourly_means.withColumns(window_cols).withColumn(
        "hour", explode(sequence("reported", col("reported") + hours_to_fill))
    )

    def is_observed(name: str) -> Column:
        return col(f"{name}_before.hour") == col("hour")

    def is_interpolated(name: str) -> Column:
        gap_hours = col(f"{name}_after.hour") - col(f"{name}_before.hour") - 1
        return ~is_observed(name) & (gap_hours <= max_gap_hours)

    def interpolate(name: str) -> Column:
        before = col(f"{name}_before")
        after = col(f"{name}_after")
        fraction = (col("hour") - before.hour) / (after.hour - before.hour)
        interpolated = before.value + (after.value - before.value) * fraction
        return when(is_observed(name), before.value).when(
            is_interpolated(name), interpolated
        )

    reading_count = when(col("hour") == col("reported"), col("readings")).otherwise(0)
    filled_measures = array_compact(
        array(*[when(is_interpolated(name), name) for name in sorted(MEASURES)])
    )
    return grid.select(
        utc.epoch_hour_to_timestamp("hour").alias("ts"),
        "asset_id",
        reading_count.alias("reading_count"),
        filled_measures.alias("filled_measures"),
        *[interpolate(name).alias(name) for name in MEASURES],
    ).where((col("reading_count") > 0) | (size("filled_measures") > 0))
