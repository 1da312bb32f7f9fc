"""Joins with key uniqueness checks, and asset capacity lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    assert_true,
    col,
    desc,
    desc_nulls_last,
    equal_null,
    format_string,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from fleetwatt.functions.assets import STANDARD_CAPACITY_MW
from fleetwatt.functions.numeric import finite
from fleetwatt.schemas import KEY


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side_names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Inner-join two DataFrames, failing if either has duplicate join keys.

    The check is part of the query plan and reuses the join's shuffle and sort, so neither side is
    read twice. The error is raised when the result is computed and reports the side and the key.
    Rows with a null key never match.
    """
    keys = list(keys)
    is_duplicate = row_number().over(Window.partitionBy(*keys).orderBy(*keys)) > 1

    def validate_keys(df: DataFrame, side: str) -> DataFrame:
        flagged_df = df.dropna(subset=keys).withColumn("_repeated", is_duplicate)
        return _assert_unique_keys(flagged_df, lit(side), keys)

    return validate_keys(left, side_names[0]).join(
        validate_keys(right, side_names[1]), keys
    )


def join_weather_one_to_one(
    readings: DataFrame, forecasts: DataFrame, series_window: WindowSpec
) -> DataFrame:
    """Left-join the latest reading per asset and timestamp to its first-issued forecast.

    Both feeds are unioned and sorted so that, within a timestamp, forecasts come before readings
    and each is ordered newest first. The first-issued forecast is then adjacent to the last
    received reading. Deduplication, the join and any further windows over the series share a single
    shuffle, where separate steps would take four.

    Like ``join_one_to_one``, this fails on duplicate keys, unless their ids break the tie.
    """
    combined_df = readings.unionByName(forecasts, allowMissingColumns=True)
    ordered_window = series_window.orderBy(
        "ts", desc_nulls_last("weather_id"), desc("reading_id")
    )
    is_reading = col("reading_id").isNotNull()

    def lag_column(name: str) -> Column:
        return lag(name).over(ordered_window)

    def equals_previous(name: str) -> Column:
        return equal_null(lag_column(name), name)

    is_same_ts = equals_previous("ts")
    forecast_columns = [
        name for name in forecasts.columns if name not in readings.columns
    ]
    flagged_df = combined_df.withColumns(
        {name: when(is_same_ts, lag_column(name)) for name in forecast_columns}
        | {
            "_repeated": is_same_ts
            & equals_previous("reading_id")
            & equals_previous("weather_id"),
            "_superseded": is_same_ts & lag_column("reading_id").isNotNull(),
        }
    )
    # Keep duplicates so that the uniqueness check sees them even if this filter runs first.
    latest_df = flagged_df.where(col("_repeated") | (is_reading & ~col("_superseded")))
    side = when(is_reading, "telemetry").otherwise("weather")
    return _assert_unique_keys(latest_df, side, KEY).drop("_superseded")


def get_registered_capacities(assets: DataFrame) -> DataFrame:
    """Return the registered assets that have a finite, positive ``capacity_mw``."""
    return assets.where(finite("capacity_mw") > 0).select("asset_id", "capacity_mw")


def with_capacity(
    df: DataFrame, assets: DataFrame, asset_type: str | None = None
) -> DataFrame:
    """Add each asset's registered ``capacity_mw``.

    Missing capacities default to the standard capacity of ``asset_type``, or null if it is omitted.
    """
    joined_df = df.join(get_registered_capacities(assets), "asset_id", "left")
    joined_df = joined_df.select(*df.columns, "capacity_mw")
    return (
        joined_df.fillna({"capacity_mw": STANDARD_CAPACITY_MW[asset_type]})
        if asset_type
        else joined_df
    )


def _assert_unique_keys(
    flagged_df: DataFrame, side: Column, keys: Sequence[str]
) -> DataFrame:
    message = format_string(
        "Join is not one to one: the %s side repeats the key %s",
        side,
        to_json(struct(*keys)),
    )
    return flagged_df.where(assert_true(~col("_repeated"), message).isNull()).drop(
        "_repeated"
    )
