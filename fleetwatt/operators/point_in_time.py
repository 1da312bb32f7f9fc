"""Point-in-time day-ahead samples, using only data available 24 hours before the delivery hour.

A reading is available from the later of its ``ts`` and ``received_at``, and a weather forecast from
its issue time. Cutoffs are whole hours, so readings are pre-aggregated to one row per asset and
cutoff. An asset's window size is then bounded by its time range, regardless of reporting frequency.
The same window selects each hour's latest reading and forecast, avoiding a separate sort or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwatt.functions import physics, utc
from fleetwatt.functions.assets import SOLAR, WIND, is_type
from fleetwatt.models.specs import POINT_IN_TIME, TYPE_FLAGS
from fleetwatt.operators.features import build_calendar_features
from fleetwatt.operators.ranking import deduplicate_keep_last
from fleetwatt.operators.readings import align_forecasts, clean_readings
from fleetwatt.operators.slicing import profile_group_sizes
from fleetwatt.schemas import (
    FORECAST_SPEED,
    HORIZON_HOURS,
    KEY,
    POWER,
    PRICE,
    WEATHER_VALUES,
)
from fleetwatt.session import estimate_task_count

# Event types on an asset's timeline, in their sort order within a cutoff.
_ARRIVAL, _FORECAST, _OUTCOME = range(3)


def build_point_in_time_samples(
    observations: DataFrame, weather: DataFrame, issue_times: DataFrame
) -> DataFrame:
    """Build one feature row per asset and whole hour whose last received reading has power.

    ``target_known_at`` is the earliest time at which the sample may be used for training.
    """
    readings = clean_readings(observations).withColumn(
        "known_at", greatest("ts", "received_at")
    )
    forecasts = align_forecasts(weather, 0)
    asset_ids = readings.select("asset_id").union(forecasts.select("asset_id"))
    light_row_count, skew = profile_group_sizes(asset_ids, ["asset_id"])

    def deduplicate_skewed_assets(df: DataFrame, arrival_col: str) -> DataFrame:
        """Deduplicate skewed assets before each one's rows are shuffled into a single task."""
        if skew is None:
            return df
        return df.where(~skew.is_heavy).union(
            deduplicate_keep_last(df.where(skew.is_heavy), KEY, arrival_col)
        )

    outcome_events = deduplicate_skewed_assets(
        readings.where(col("ts") == utc.truncate_to_hour()), "reading_id"
    ).select(
        *[
            "asset_id",
            _cutoff().alias("cutoff"),
            lit(_OUTCOME).alias("kind"),
            "reading_id",
        ],
        col("known_at").alias("target_known_at"),
        col(POWER).alias(POINT_IN_TIME.label),
    )
    available_forecasts = forecasts.join(issue_times, "weather_id").where(
        col("issued_at") <= _cutoff()
    )
    forecast_events = deduplicate_skewed_assets(
        available_forecasts, "weather_id"
    ).select(
        *[
            "asset_id",
            _cutoff().alias("cutoff"),
            lit(_FORECAST).alias("kind"),
            "weather_id",
        ],
        *WEATHER_VALUES,
    )
    events = outcome_events.unionByName(
        forecast_events, allowMissingColumns=True
    ).unionByName(
        _aggregate_telemetry_as_of_cutoff(readings.dropna(subset=POWER)),
        allowMissingColumns=True,
    )
    samples = _build_samples_from_events(
        events.repartition(
            estimate_task_count(events.sparkSession, light_row_count), "asset_id"
        )
    )

    solar_power = physics.solar_power(
        "ts", "cloud_cover_forecast", "temperature_forecast_c", "known_peak_mw"
    )
    wind_power = col("known_peak_mw") * physics.power_curve(FORECAST_SPEED)
    weather_power = when(is_type(SOLAR), solar_power).when(
        is_type(WIND) & isnotnull(FORECAST_SPEED), wind_power
    )
    type_flags = {
        flag: is_type(asset_type).cast("int") for flag, asset_type in TYPE_FLAGS.items()
    }
    features = (
        build_calendar_features() | type_flags | {"weather_power_mw": weather_power}
    )
    return samples.withColumns(features)


def _cutoff() -> Column:
    return utc.add_hours("ts", -HORIZON_HOURS)


def _aggregate_telemetry_as_of_cutoff(readings: DataFrame) -> DataFrame:
    """Return the latest reading and running mean and peak power at each cutoff with new data."""
    known_at_micros = unix_micros("known_at")
    next_cutoff = timestamp_micros(
        known_at_micros + pmod(-known_at_micros, utc.HOUR_MICROS)
    ).alias("cutoff")
    arrivals = readings.groupBy("asset_id", next_cutoff).agg(
        F.max(struct("ts", "reading_id", POWER, PRICE)).alias("newest"),
        # Use decimals so that summation order can't change the training features.
        avg(col(POWER).try_cast("decimal(12, 3)")).alias("mean"),
        F.max(F.abs(POWER)).alias("peak"),
    )
    cumulative_window = Window.partitionBy("asset_id").orderBy("cutoff")
    snapshot = struct(
        F.max("newest").over(cumulative_window).alias("newest"),
        avg("mean").over(cumulative_window).cast("double").alias("mean"),
        F.max("peak").over(cumulative_window).alias("peak"),
    ).alias("known")
    return arrivals.select("asset_id", "cutoff", lit(_ARRIVAL).alias("kind"), snapshot)


def _build_samples_from_events(events: DataFrame) -> DataFrame:
    """Combine each hour's latest outcome with the data available at its cutoff.

    The sort order puts the hour's latest forecast immediately before that outcome.
    """
    ordered_window = Window.partitionBy("asset_id").orderBy(
        "cutoff", "kind", "weather_id", desc("reading_id")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def lag_within_cutoff(name: str) -> Column:
        return when(
            lag("cutoff").over(ordered_window) == col("cutoff"),
            lag(name).over(ordered_window),
        )

    timeline = events.withColumns(
        {name: lag_within_cutoff(name) for name in ("weather_id", *WEATHER_VALUES)}
        | {
            "superseded": lag_within_cutoff("kind").eqNullSafe(_OUTCOME),
            "known": last("known", ignorenulls=True).over(cumulative_window),
        }
    )
    samples = timeline.where(~col("superseded")).dropna(subset=POINT_IN_TIME.label)
    latest_reading = col("known.newest")
    age_hours = (
        unix_micros("cutoff") - unix_micros(latest_reading.ts)
    ) / utc.HOUR_MICROS
    return samples.withColumn("ts", utc.add_hours("cutoff", HORIZON_HOURS)).select(
        *[
            *KEY,
            "cutoff",
            "target_known_at",
            POINT_IN_TIME.label,
            "weather_id",
            *WEATHER_VALUES,
        ],
        col("known.mean").alias("known_mean_mw"),
        col("known.peak").alias("known_peak_mw"),
        latest_reading.ts.alias("known_ts"),
        latest_reading[POWER].alias("known_power_mw"),
        latest_reading[PRICE].alias("known_price"),
        age_hours.alias("known_age_hours"),
    )
