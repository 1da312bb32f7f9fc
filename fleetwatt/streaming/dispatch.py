"""Live wind forecasts and dispatch advice, recalibrated as actuals arrive.

A reading at T and the weather forecast for T + 24 hours produce a forecast: a physics baseline plus
a learned residual correction. The reading at T + 24 hours later provides the actual. Errors over
the trailing week of known actuals give a conformal radius per farm, date and wind regime. That
radius is the distance from P50 to P10 and P90, from which the risk class is derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetwatt.functions import utc
from fleetwatt.functions.assets import WIND, is_type
from fleetwatt.functions.physics import wind_regime
from fleetwatt.models.boosting import BoostedModel, apply_residual_correction
from fleetwatt.models.specs import LIVE_WIND, BoostingParams
from fleetwatt.operators import conformal, risk
from fleetwatt.operators.datasets import with_wind_physics
from fleetwatt.operators.groups import SkewAwareGroups, apply_per_group
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.readings import with_event_date
from fleetwatt.operators.reporting import ALL, with_pooled_group
from fleetwatt.operators.splits import compute_fleet_cutoff
from fleetwatt.plans import training
from fleetwatt.plans.dispatch import DISPATCH_COLUMNS
from fleetwatt.schemas import (
    ASSETS,
    FORECAST_SPEED,
    HORIZON_HOURS,
    KEY,
    OBSERVATIONS,
    POWER,
    WEATHER,
    WEATHER_VALUES,
    WIND_LOG,
    WIND_PREDICTION,
    WIND_TARGET,
)
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.shards import count_rows_by_date, repartition_by_shard
from fleetwatt.sources.tables import read_tables
from fleetwatt.sources.versioned import DATE, VersionedTable, expand_dates
from fleetwatt.streaming.feeds import run_available_now, for_each_batch, replay
from fleetwatt.streaming.ingestion import combine_halves, union_readings_and_forecasts

WIND_JOIN_SIDES = "silver/live_wind_pair_halves"
LIVE_WIND_FORECASTS = "gold/live_wind_forecasts"
LIVE_DISPATCH = "gold/live_dispatch"

TRAINING_SHARE = 0.2

_FORECAST_COLUMNS = [*KEY, "reading_id", POWER, *WEATHER_VALUES]


def stream_live_dispatch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
    training_share: float = TRAINING_SHARE,
) -> DataFrame:
    """Stream wind forecasts, prediction intervals and dispatch advice from telemetry and weather.

    Emits one row per reading with a wind forecast. If no model is saved, one is trained on the
    earliest ``training_share`` of the history. To prevent data leakage, it is applied only from the
    time all its training labels were known. Earlier forecasts use the physics baseline alone;
    ``forecast_source`` records which was used.
    """
    observations, weather, assets = read_tables(
        spark, data_dir, OBSERVATIONS, WEATHER, ASSETS
    )
    lake = Lake(spark, output_dir)
    if not training.is_published(lake, LIVE_WIND):
        publish_live_model(
            observations, weather, assets, lake, settings, training_share
        )
    streams = [replay(data_dir, table, lake) for table in (OBSERVATIONS, WEATHER)]
    run_available_now(maintain_dispatch(*streams, assets, lake))
    return VersionedTable(lake, LIVE_DISPATCH).read().drop(DATE)


@scratch_scope()
def publish_live_model(
    observations: DataFrame,
    weather: DataFrame,
    assets: DataFrame,
    lake: Lake,
    settings: BoostingParams | None = None,
    share: float = TRAINING_SHARE,
) -> None:
    """Train the live model on the earliest ``share`` of the history and save it."""
    unioned_df = _build_wind_join_sides(observations, weather)
    join_sides = combine_halves(
        repartition_by_shard(unioned_df, count_rows_by_date(unioned_df))
    )
    inputs_df = _build_forecast_inputs(
        materialize(join_sides.select(*_FORECAST_COLUMNS)), assets
    )
    labeled_df = inputs_df.dropna(subset=WIND_TARGET)
    dataset = materialize(labeled_df.select(*KEY, *LIVE_WIND.features, LIVE_WIND.label))
    cutoff = utc.timestamp_literal(compute_fleet_cutoff(dataset, share))
    result = training.TrainingResult.on(
        dataset.where(col("ts") <= cutoff), LIVE_WIND, settings
    )
    usable_from = unix_micros(utc.add_hours(cutoff, HORIZON_HOURS))
    result.publish(
        lake, lake.spark.range(1).select(usable_from.alias("usable_from_micros"))
    )


def maintain_dispatch(
    observations: DataFrame, weather: DataFrame, assets: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Build a writer that updates forecasts and advice. Late data rewrites only affected dates."""
    model = BoostedModel.load(lake.spark, training.model_path(lake, LIVE_WIND))
    metadata = lake.read_report(
        training.get_metadata_report_name(LIVE_WIND.name)
    ).first()
    use_model = col("ts") >= utc.timestamp_literal(metadata.usable_from_micros)
    forecast = when(use_model, col(WIND_PREDICTION)).otherwise(
        col("physics_forecast_mw")
    )
    source = when(use_model, "model").otherwise("physics")
    join_sides_table = VersionedTable(lake, WIND_JOIN_SIDES)
    forecast_table = VersionedTable(lake, LIVE_WIND_FORECASTS)
    dispatch_table = VersionedTable(lake, LIVE_DISPATCH)
    calibration_days = conformal.TRAILING_WINDOW_DAYS_BACK[1]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A reading is also the actual for the previous day's forecast.
        forecast_dates = expand_dates(
            join_sides_table.merge(batch_df, combine_halves, batch_id), before=1
        )
        inputs_df = _build_forecast_inputs(
            join_sides_table.read(expand_dates(forecast_dates, after=1)), assets
        )
        corrected_df = apply_residual_correction(
            model, inputs_df.where(col(DATE).isin(forecast_dates))
        )
        forecast_log = corrected_df.withColumn(WIND_PREDICTION, forecast).select(
            *WIND_LOG.columns, DATE
        )
        forecast_table.replace(forecast_log, forecast_dates, batch_id)

        advice_dates = (
            expand_dates(forecast_dates, after=calibration_days)
            & forecast_table.dates()
        )
        calibration_df = forecast_table.read(
            expand_dates(advice_dates, before=calibration_days)
        )
        advice_df = _compute_dispatch_advice(
            forecast_table.read(advice_dates), calibration_df, assets
        )
        advice_df = advice_df.withColumn("forecast_source", source)
        dispatch_table.replace(advice_df, advice_dates, batch_id, rebalance=False)

    return for_each_batch(
        _build_wind_join_sides(observations, weather),
        lake,
        "live_dispatch",
        process_batch,
    )


def _build_wind_join_sides(observations: DataFrame, weather: DataFrame) -> DataFrame:
    return union_readings_and_forecasts(observations, weather).where(is_type(WIND))


def _build_forecast_inputs(join_sides: DataFrame, assets: DataFrame) -> DataFrame:
    """Return readings with a wind forecast, adding the physics baseline and the actual if known."""
    time_of_day = pmod(unix_micros("ts"), HORIZON_HOURS * utc.HOUR_MICROS)
    time_of_day_window = Window.partitionBy("asset_id", time_of_day).orderBy("ts")
    is_next_day = lead("ts").over(time_of_day_window) == utc.add_hours(
        "ts", HORIZON_HOURS
    )
    actual = when(is_next_day, lead(POWER).over(time_of_day_window))
    residual = col(WIND_TARGET) - col("physics_forecast_mw")

    def with_target_and_physics(readings: DataFrame) -> DataFrame:
        df = readings.withColumn(WIND_TARGET, actual).dropna(subset=FORECAST_SPEED)
        return with_wind_physics(df, assets).withColumn("physics_residual_mw", residual)

    return apply_per_group(
        join_sides.dropna(subset="reading_id"), "asset_id", with_target_and_physics
    )


def _compute_dispatch_advice(
    forecasts: DataFrame, known: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute dispatch advice, rebalanced by date and calibrated on earlier ``known`` forecasts.

    A regime with too few error samples falls back to the farm's pooled radius. Until a farm has
    enough samples for that, it gets a point forecast with no prediction interval or risk class.
    """
    farm_groups = SkewAwareGroups.of(
        with_event_date(conformal.prepare_wind_forecasts(known)), "asset_id"
    )
    errors = farm_groups.transform(lambda df: with_pooled_group(df, "wind_regime"))
    radius_by_regime = map_from_entries(
        collect_list(struct("wind_regime", "radius_mw"))
    )
    grouped_radii = conformal.trailing_radii(errors, "wind_regime").groupBy(
        "asset_id", DATE
    )
    radius = coalesce(
        try_element_at("radii", "wind_regime"), try_element_at("radii", lit(ALL))
    )
    join_keys = ["asset_id", DATE]
    farm_days = with_capacity(forecasts.select(*join_keys).distinct(), assets, WIND)
    farm_days = materialize(
        farm_days.join(
            grouped_radii.agg(radius_by_regime.alias("radii")), join_keys, "left"
        )
    )
    # Add the advice columns after the shuffle, since they make rows several times wider.
    regime = wind_regime(FORECAST_SPEED)
    calibrated_df = (
        with_event_date(conformal.prepare_wind_forecasts(forecasts))
        .join(farm_days, join_keys)
        .withColumn("wind_regime", regime)
        .select(
            *WIND_LOG.columns, DATE, "capacity_mw", radius.alias("conformal_radius_mw")
        )
        .hint("rebalance", DATE)
        .withColumns(
            {"wind_regime": regime, risk.SIGMA: col("conformal_radius_mw") / risk.P90_Z}
        )
    )
    delivery_ts = utc.add_hours("ts", HORIZON_HOURS).alias("delivery_ts")
    return risk.with_advice(calibrated_df).select(
        *DISPATCH_COLUMNS, delivery_ts, "wind_regime", "conformal_radius_mw", DATE
    )
