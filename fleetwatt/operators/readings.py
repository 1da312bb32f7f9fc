"""Clean and deduplicate raw feeds to one reading and one weather forecast per asset and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetwatt.functions import utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import (
    all_present,
    clip,
    finite,
    finite_columns,
    deterministic_randn,
)
from fleetwatt.operators.ranking import deduplicate_keep_first, deduplicate_keep_last
from fleetwatt.operators.series import plan_series_slices
from fleetwatt.schemas import FORECAST_COLUMN_BY_MEASURE, KEY, MEASURES, WEATHER_VALUES

SILVER_COLUMNS = [*KEY, "reading_id", "asset_type", *MEASURES]

# Simulated forecast error for backtests: (noise standard deviation, min forecast, max forecast).
BACKTEST_NOISE = {
    "temperature_c": (1.0, None, None),
    "wind_speed_ms": (1.2, 0.0, None),
    "cloud_cover": (0.12, 0.0, 1.0),
}
BACKTEST_SEED = 123


def clean_readings(observations: DataFrame) -> DataFrame:
    """Drop rows with a missing key and set non-finite measures to null. Duplicates are kept."""
    return observations.where(all_present(KEY)).withColumns(finite_columns(MEASURES))


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the last received reading per asset and timestamp, with ``asset_type`` added.

    A correction replaces the whole reading, so its nulls are not filled from earlier versions.
    """
    latest_df = deduplicate_keep_last(clean_readings(observations), KEY, "reading_id")
    return latest_df.withColumn("asset_type", asset_type())


def get_sorted_latest_readings(observations: DataFrame) -> DataFrame:
    """Return ``get_latest_readings`` sorted by asset and time. Skewed assets span partitions.

    The range shuffle for the sort also co-locates duplicates, so deduplication needs no extra
    shuffle, unless a key has so many duplicates that they must be removed first.
    """
    sort_columns = ["asset_id", "ts"]
    readings = clean_readings(observations)
    slice_plan = plan_series_slices(readings)
    if slice_plan and slice_plan.has_heavy_ties:
        return get_latest_readings(observations).orderBy(*sort_columns)
    latest_df = deduplicate_keep_last(
        readings.repartitionByRange(*sort_columns), sort_columns, "reading_id"
    )
    return latest_df.withColumn("asset_type", asset_type()).sortWithinPartitions(
        *sort_columns
    )


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``ts``."""
    return df.withColumn("event_date", utc.date_of())


def get_distinct_reading_keys(observations: DataFrame) -> DataFrame:
    """Return the distinct non-null (timestamp, asset) pairs."""
    return observations.where(all_present(KEY)).select(*KEY).distinct()


def align_forecasts(weather: DataFrame, lead_hours: int) -> DataFrame:
    """Shift each forecast's ``ts`` to ``lead_hours`` before its target hour.

    The target hour is kept as ``forecast_for_ts``. Revisions are kept, and rows with a missing key
    are dropped.
    """
    return (
        weather.where(all_present(KEY))
        .withColumns(finite_columns(WEATHER_VALUES) | {"forecast_for_ts": col("ts")})
        .withColumn("ts", utc.add_hours("ts", -lead_hours))
    )


def get_first_issued_forecasts(weather: DataFrame, lead_hours: int) -> DataFrame:
    """Return the first-issued aligned forecasts, so later revisions can't leak into training."""
    return deduplicate_keep_first(
        align_forecasts(weather, lead_hours), KEY, "weather_id"
    )


def perturb_weather(observations: DataFrame, seed: int = BACKTEST_SEED) -> DataFrame:
    """Generate synthetic forecasts for backtests by adding deterministic noise to observed weather."""
    forecast_columns = []
    for measure, (stddev, low, high) in BACKTEST_NOISE.items():
        noise = stddev * deterministic_randn(seed, lit(measure), col("reading_id"))
        forecast_columns.append(
            clip(finite(measure) + noise, low, high).alias(
                FORECAST_COLUMN_BY_MEASURE[measure]
            )
        )
    return observations.select("reading_id", *KEY, *forecast_columns)
