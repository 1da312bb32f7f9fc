"""Modelling datasets: features joined to weather forecasts and labelled with day-ahead power.

All datasets are built from raw or silver telemetry and the raw weather feed. Rows of non-skewed
assets are shuffled only once, end to end.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import asc, col, desc, greatest, lead, lit, unix_micros

from fleetwatt.functions.assets import WIND, is_type
from fleetwatt.functions.numeric import all_present
from fleetwatt.functions.physics import power_curve
from fleetwatt.models import specs
from fleetwatt.operators.features import HISTORY_ROWS, has_features, series_features
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import join_weather_one_to_one, with_capacity
from fleetwatt.operators.readings import align_forecasts, clean_readings
from fleetwatt.operators.series import (
    split_into_slices,
    drop_slice_overlap,
    with_series_window_columns,
    series_window,
)
from fleetwatt.operators.slicing import Slicing, detect_skew
from fleetwatt.schemas import (
    FORECAST_SPEED,
    HORIZON_HOURS,
    KEY,
    MEASURES,
    POWER,
    TARGET,
    WEATHER,
    WIND_TARGET,
    require_columns,
)
from fleetwatt.session import run_concurrently
from fleetwatt.sources.scratch import materialize

TARGET_ROWS_AHEAD = 24


def features_with_weather(
    observations: DataFrame, weather: DataFrame, weather_lead_hours: int = HORIZON_HOURS
) -> SkewAwareGroups:
    """Return deduplicated readings by asset, with features and first forecast (null if missing)."""
    require_columns(observations, [*KEY, *MEASURES], "the telemetry")
    require_columns(weather, WEATHER.columns, "the weather forecasts")
    readings = clean_readings(observations)
    if "reading_id" not in readings.columns:
        readings = readings.withColumn("reading_id", lit(0))
    forecasts = align_forecasts(weather, weather_lead_hours)

    skew = detect_skew(_union_keys(readings, forecasts), ["asset_id"])
    if skew is None:
        return SkewAwareGroups(
            ("asset_id",), _join_readings_with_forecasts(readings, forecasts)
        )
    # Materialize the skewed assets' rows, since building overlapping slices scans them repeatedly.
    feeds = (readings, forecasts)
    materialize_jobs = [
        partial(materialize, feed.where(skew.is_heavy)) for feed in feeds
    ]
    heavy_feeds = run_concurrently(readings.sparkSession, materialize_jobs)
    slicing = skew.cut(_union_keys(*heavy_feeds), unix_micros("ts"))
    light_df = _join_readings_with_forecasts(
        *(feed.where(~skew.is_heavy) for feed in feeds)
    )
    return SkewAwareGroups(
        ("asset_id",),
        light_df,
        _join_readings_with_forecasts(*heavy_feeds, slicing),
        skew,
    )


def has_history_and_weather() -> Column:
    """Return whether a ``features_with_weather`` row has full history and a weather forecast."""
    return has_features() & col("weather_id").isNotNull()


def labelled_rows(
    observations: DataFrame, weather: DataFrame, weather_lead_hours: int = HORIZON_HOURS
) -> SkewAwareGroups:
    """Label each asset's feature rows that have a forecast with the power 24 such rows ahead.

    The target is computed after the join, so hours without a forecast extend the horizon, as
    reflected in ``target_ts``. The last 24 rows of each asset have a null target.
    """

    def build_target_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            TARGET: lead(POWER, TARGET_ROWS_AHEAD).over(window),
            "target_ts": lead("ts", TARGET_ROWS_AHEAD).over(window),
        }

    features = features_with_weather(observations, weather, weather_lead_hours).where(
        has_history_and_weather()
    )
    return features.store_heavy().transform(
        lambda df: df.withColumns(build_target_columns(series_window())),
        for_heavy=lambda df: with_series_window_columns(
            df, build_target_columns, TARGET_ROWS_AHEAD
        ),
    )


def day_ahead_rows(labelled: DataFrame) -> DataFrame:
    """Select the columns for the fleet's day-ahead model and drop rows with missing values."""
    return labelled.select(
        *KEY, *specs.DAY_AHEAD.features, POWER, TARGET, "target_ts"
    ).dropna()


def has_type_features() -> Column:
    """Return whether the asset type has a day-ahead model and the row has all of its features."""
    conditions = [
        is_type(asset_type) & all_present(spec.features)
        for asset_type, spec in specs.SPECS_BY_TYPE.items()
    ]
    return greatest(*conditions)


def typed_day_ahead_rows(
    observations: DataFrame, weather: DataFrame
) -> SkewAwareGroups:
    """Return labelled solar, wind and battery rows with all features for their type, by asset."""
    has_model = is_type(*specs.SPECS_BY_TYPE)
    labelled = labelled_rows(observations.where(has_model), weather.where(has_model))
    feature_cols = dict.fromkeys(
        name for spec in specs.SPECS_BY_TYPE.values() for name in spec.features
    )
    complete = labelled.where(col(TARGET).isNotNull() & has_type_features())
    return complete.transform(
        lambda df: df.select(*KEY, "asset_type", POWER, TARGET, *feature_cols)
    )


def wind_physics_rows(
    observations: DataFrame, weather: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return complete wind rows with physics features from the day-ahead wind forecast."""
    df = _wind_rows(observations, weather, assets, HORIZON_HOURS)
    df = df.withColumnRenamed("physics_forecast_mw", "physics_wind_power_mw")
    return df.select(*KEY, *specs.WIND_PHYSICS.features, TARGET, POWER).dropna()


def wind_residual_rows(
    observations: DataFrame,
    weather: DataFrame,
    assets: DataFrame,
    weather_lead_hours: int = 0,
) -> DataFrame:
    """Return complete wind rows with the residual: day-ahead power minus the physics forecast."""
    speed = col(FORECAST_SPEED)
    df = _wind_rows(observations, weather, assets, weather_lead_hours).withColumns(
        {
            "wind_speed_squared": speed * speed,
            "wind_speed_cubed": speed * speed * speed,
            WIND_TARGET: col(TARGET),
            "physics_residual_mw": col(TARGET) - col("physics_forecast_mw"),
        }
    )
    columns = [
        *specs.WIND_RESIDUAL.features,
        WIND_TARGET,
        "physics_residual_mw",
        "capacity_mw",
    ]
    return df.select(*KEY, *columns).dropna()


def with_wind_physics(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add the farm's capacity and the standard power curve output at the forecast wind speed."""
    return (
        with_capacity(df, assets, WIND)
        .withColumn("wind_power_curve_factor", power_curve(FORECAST_SPEED))
        .withColumn(
            "physics_forecast_mw", col("capacity_mw") * col("wind_power_curve_factor")
        )
    )


def _union_keys(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    return readings.select(*KEY).union(forecasts.select(*KEY))


def _join_readings_with_forecasts(
    readings: DataFrame, forecasts: DataFrame, slicing: Slicing | None = None
) -> DataFrame:
    window = series_window(slicing)
    joined = join_weather_one_to_one(
        split_into_slices(readings, slicing, -HISTORY_ROWS, desc("reading_id")),
        split_into_slices(forecasts, slicing, precedence=asc("weather_id")),
        window,
    )
    return drop_slice_overlap(joined.withColumns(series_features(window)), slicing)


def _wind_rows(
    observations: DataFrame,
    weather: DataFrame,
    assets: DataFrame,
    weather_lead_hours: int,
) -> DataFrame:
    is_wind = is_type(WIND)
    farms = labelled_rows(
        observations.where(is_wind), weather.where(is_wind), weather_lead_hours
    )
    df = farms.transform(lambda labelled: with_wind_physics(labelled, assets)).rows()
    return df.withColumns(
        {
            "historical_capacity_factor": col("power_mw_lag_1") / col("capacity_mw"),
            "historical_capacity_factor_24h": col("power_mw_lag_24")
            / col("capacity_mw"),
        }
    )
