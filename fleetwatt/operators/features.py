"""Calendar, lag and rolling-mean features for each asset's time series.

Offsets are measured in rows, not hours, so they span more time when the telemetry has gaps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, desc, lag, lit, when

from fleetwatt.functions import utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import all_present
from fleetwatt.operators.readings import with_event_date, clean_readings
from fleetwatt.operators.series import with_series_window_columns
from fleetwatt.schemas import KEY, MEASURES, POWER, PRICE

HISTORY_ROWS = 24
ROLLING_ROWS = 6

CALENDAR_FEATURES = ["hour", "dayofweek"]
HISTORY_FEATURES = [
    "power_mw_lag_1",
    "power_mw_lag_24",
    "market_price_eur_mwh_lag_1",
    "power_roll_6",
    "price_roll_6",
]
FEATURE_COLUMNS = [*KEY, "asset_type", *MEASURES, *CALENDAR_FEATURES, *HISTORY_FEATURES]


def build_calendar_features() -> dict[str, Column]:
    """Build the UTC hour and day-of-week features from ``ts``."""
    return {"hour": utc.hour_of_day(), "dayofweek": utc.day_of_week()}


def series_features(series: WindowSpec) -> dict[str, Column]:
    """Build all feature expressions using the given per-asset time series window."""
    history = build_history_features(
        lambda measure, offset: lag(measure, offset).over(series)
    )
    return {"asset_type": asset_type()} | build_calendar_features() | history


def build_history_features(lag_fn: Callable[[str, int], Column]) -> dict[str, Column]:
    """Build lags and rolling means, using ``lag_fn(measure, offset)`` to look up earlier rows."""

    def rolling_mean(measure: str) -> Column:
        # A sum of lags is null if any lag is null, and is cheaper than a sliding window frame.
        return (
            sum(lag_fn(measure, offset) for offset in range(ROLLING_ROWS, 0, -1))
            / ROLLING_ROWS
        )

    return {
        "power_mw_lag_1": lag_fn(POWER, 1),
        "power_mw_lag_24": lag_fn(POWER, HISTORY_ROWS),
        "market_price_eur_mwh_lag_1": lag_fn(PRICE, 1),
        "power_roll_6": rolling_mean(POWER),
        "price_roll_6": rolling_mean(PRICE),
    }


def has_features() -> Column:
    """Return whether power and all history features are present, as every model requires."""
    return all_present([POWER, *HISTORY_FEATURES])


def with_features(observations: DataFrame) -> DataFrame:
    """Keep the last received reading per asset and timestamp and add features, null if unknown.

    Input without ``reading_id`` must already be unique by asset and timestamp.
    """
    dedup_order = desc("reading_id") if "reading_id" in observations.columns else None
    return with_series_window_columns(
        clean_readings(observations), series_features, -HISTORY_ROWS, dedup_order
    )


def build_complete_features(observations: DataFrame) -> DataFrame:
    """Return readings with complete features. Excluded readings still count as history."""
    return with_features(observations).where(has_features()).select(*FEATURE_COLUMNS)


def recompute_affected_features(observations: DataFrame) -> DataFrame:
    """Return ``with_features`` output for only the rows affected by readings flagged ``is_new``."""

    def build_window_columns(series: WindowSpec) -> dict[str, Column]:
        is_affected = F.max("is_new").over(series.rowsBetween(-HISTORY_ROWS, 0))
        return series_features(series) | {"_affected": is_affected}

    df = with_series_window_columns(
        clean_readings(observations),
        build_window_columns,
        -HISTORY_ROWS,
        desc("reading_id"),
    )
    return df.where("_affected").drop("_affected", "is_new")


def compute_reported_hour_masks(observations: DataFrame) -> DataFrame:
    """Compute a bitmask of the ``hours`` that have a reading, per asset and ``event_date``.

    A distinct count would shuffle every reading. The number of hours is a safe lower bound on that
    count, and merging masks is idempotent, so nothing is double counted.
    """
    hour_bit = call_function("shiftleft", lit(1), utc.hour_of_day())
    return combine_hours(
        with_event_date(clean_readings(observations)).withColumn("hours", hour_bit)
    )


def combine_hours(masks: DataFrame) -> DataFrame:
    """Merge the hour masks for each asset and date with a bitwise OR."""
    return masks.groupBy("asset_id", "event_date").agg(bit_or("hours").alias("hours"))


def find_days_to_reprocess(days: DataFrame) -> DataFrame:
    """Return the assets and dates ``recompute_affected_features`` needs, so it can skip the rest.

    ``days`` has one row per asset and ``event_date`` with ``has_new`` and ``readings``, a lower
    bound on that day's distinct readings. A day is needed if fewer than 24 readings separate it
    from a day with new readings, regardless of any telemetry gap in between.
    """
    asc_window = Window.partitionBy("asset_id").orderBy("event_date")
    desc_window = Window.partitionBy("asset_id").orderBy(desc("event_date"))
    for flag, window in (("_follows", asc_window), ("_precedes", desc_window)):
        days = days.withColumn("_total", F.sum("readings").over(window))
        total_at_last_update = F.max(when(col("has_new"), col("_total"))).over(window)
        readings_between = col("_total") - col("readings") - total_at_last_update
        days = days.withColumn(flag, readings_between < HISTORY_ROWS)
    return days.where(col("_follows") | col("_precedes")).select(
        "asset_id", "event_date"
    )
