"""Conformal prediction intervals for wind farms, and reports on their empirical coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from fleetwatt.functions import accuracy
from fleetwatt.functions.assets import WIND
from fleetwatt.operators import conformal
from fleetwatt.operators.adaptive_radius import compute_adaptive_radii
from fleetwatt.operators.conformal import SCORE_COL, TARGET_COVERAGE
from fleetwatt.operators.evaluation import get_top_errors_per_asset
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.readings import with_event_date
from fleetwatt.operators.reporting import (
    nest_records,
    require_rows,
    round_doubles,
    with_pooled_group,
)
from fleetwatt.operators.risk import residual
from fleetwatt.operators.splits import is_test
from fleetwatt.schemas import (
    ASSETS,
    FORECAST_SPEED,
    KEY,
    WIND_LOG,
    WIND_PREDICTION,
    WIND_TARGET,
)
from fleetwatt.session import run_concurrently
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.tables import read_table, read_tables

CONFORMAL_TABLE = "gold/wind_uncertainty_predictions"
CONFORMAL_METADATA = "reports/wind_uncertainty_metadata"
UNCALIBRATED_FARMS = "reports/farms_without_intervals"
REGIME_TABLE = "gold/wind_calibrated_predictions"
REGIME_METADATA = "reports/wind_calibration_metadata"

FLEET_LEVELS_PCT = (50, 80, 90, 95)
CURVE_LEVELS_PCT = (50, 60, 70, 80, 90, 95)

_PERCENTILE_COLUMN_RENAMES = {
    "lower_bound_mw": "lower_10_mw",
    "upper_bound_mw": "upper_90_mw",
}
_INTERVAL_COLUMNS = [
    "lower_bound_mw",
    "upper_bound_mw",
    "interval_width_mw",
    SCORE_COL,
    "covered",
]


def wind_conformal_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute 80% intervals for each farm's holdout forecasts, calibrated on its earlier errors."""
    log, assets = read_tables(spark, data_dir, WIND_LOG, ASSETS)
    return publish_conformal_intervals(log, assets, Lake(spark, output_dir))


def wind_regime_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each farm's 80% intervals separately for low, medium, high and extreme wind."""
    log, assets = read_tables(spark, data_dir, WIND_LOG, ASSETS)
    return publish_regime_intervals(log, assets, Lake(spark, output_dir))


def conformal_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the empirical coverage of each farm's 80% intervals on its holdout forecasts."""
    report = conformal.interval_report(
        conformal.holdout_intervals(*read_wind_inputs(spark, data_dir))
    )
    leading_columns = ["asset_id", "calibration_rows", "test_rows"]
    return report.select(*leading_columns, *report.drop(*leading_columns).columns)


def worst_interval_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm's ten worst holdout forecasts, with their intervals and coverage flags."""
    intervals = conformal.holdout_intervals(*read_wind_inputs(spark, data_dir))
    return _get_worst_forecasts(intervals).withColumnsRenamed(
        _PERCENTILE_COLUMN_RENAMES
    )


def regime_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the radius, empirical coverage and fallback status per farm and wind regime."""
    return conformal.regime_coverage(
        conformal.regime_intervals(*read_wind_inputs(spark, data_dir))
    )


def fleet_conformal_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet-wide radii at several coverage levels, per regime and pooled."""
    forecasts = conformal.prepare_wind_forecasts(read_table(spark, data_dir, WIND_LOG))
    regimes = SkewAwareGroups.of(
        with_pooled_group(forecasts, "wind_regime"), "wind_regime"
    )
    return conformal.compute_radii_at_levels(regimes, FLEET_LEVELS_PCT)


def coverage_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare empirical with nominal interval coverage at each target level."""
    return conformal.calibration_curve(
        *read_wind_inputs(spark, data_dir), CURVE_LEVELS_PCT
    )


def rolling_conformal_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each farm's radius daily from the trailing week of known outcomes."""
    forecasts, assets = read_wind_inputs(spark, data_dir)
    scored = with_event_date(forecasts).dropna(subset=SCORE_COL)
    radii = conformal.trailing_radii(SkewAwareGroups.of(scored, "asset_id"))
    radii = materialize(with_capacity(radii, assets, WIND))
    intervals = conformal.with_interval(scored.join(radii, ["asset_id", "event_date"]))
    daily_coverage = intervals.groupBy(*radii.columns).agg(
        *conformal.coverage_metrics()
    )
    return daily_coverage.drop("capacity_mw", "mean_interval_width_mw")


def adaptive_conformal_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt each farm's radius toward 80% coverage: widen it after misses, narrow it otherwise."""
    return compute_adaptive_radii(*read_wind_inputs(spark, data_dir))


def read_wind_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned wind forecast log and the assets table."""
    log, assets = read_tables(spark, data_dir, WIND_LOG, ASSETS)
    return conformal.prepare_wind_forecasts(log), assets


@scratch_scope()
def publish_conformal_intervals(
    log: DataFrame, assets: DataFrame, lake: Lake
) -> DataFrame:
    """Write the holdout intervals and their metadata, and report farms without intervals."""
    forecasts = conformal.prepare_wind_forecasts(log)
    intervals = materialize(conformal.holdout_intervals(forecasts, assets))
    require_rows(
        intervals, "No farm has both errors to calibrate on and later forecasts"
    )

    report = conformal.interval_report(intervals)
    skipped_farms = (
        forecasts.select("asset_id").distinct().join(report, "asset_id", "anti")
    )
    skip_message = "Farms without calibration errors or without later forecasts"
    metadata = report.withColumn("target_coverage_pct", lit(100 * TARGET_COVERAGE))
    point_forecast = col(WIND_PREDICTION).alias("point_forecast_mw")
    predictions = intervals.select(
        *KEY, WIND_TARGET, point_forecast, *_INTERVAL_COLUMNS
    )
    writes = [
        partial(
            lake.write,
            CONFORMAL_TABLE,
            predictions.withColumnsRenamed(_PERCENTILE_COLUMN_RENAMES),
        ),
        partial(
            lake.write_report,
            CONFORMAL_METADATA,
            _with_worst_forecasts(metadata, intervals),
        ),
        partial(lake.report_problems, UNCALIBRATED_FARMS, skipped_farms, skip_message),
    ]
    return run_concurrently(lake.spark, writes)[0]


@scratch_scope()
def publish_regime_intervals(
    log: DataFrame, assets: DataFrame, lake: Lake
) -> DataFrame:
    """Write the per-regime intervals, and metadata with each regime's radius and coverage.

    In this metadata ``bias_mw`` is the mean residual, so under-prediction is positive.
    """
    calibrated = materialize(
        conformal.regime_intervals(conformal.prepare_wind_forecasts(log), assets)
    )
    intervals = calibrated.where(is_test())
    farm_metrics = intervals.groupBy("asset_id").agg(
        lit(100 * TARGET_COVERAGE).alias("target_coverage_pct"),
        *conformal.coverage_metrics(),
        *accuracy.mae_and_rmse(WIND_TARGET, WIND_PREDICTION),
        avg(residual()).alias("bias_mw"),
        F.max("overall_radius_mw").alias("overall_radius_mw"),
    )
    regime_metrics = nest_records(
        round_doubles(conformal.regime_coverage(calibrated)), ["asset_id"], "regimes"
    )
    metadata = _with_worst_forecasts(
        farm_metrics.join(regime_metrics, "asset_id"), intervals
    )

    radius = col("radius_mw").alias("conformal_radius_mw")
    columns = [
        *KEY,
        FORECAST_SPEED,
        WIND_TARGET,
        WIND_PREDICTION,
        "wind_regime",
        radius,
    ]
    writes = [
        partial(
            lake.write, REGIME_TABLE, intervals.select(*columns, *_INTERVAL_COLUMNS)
        ),
        partial(lake.write_report, REGIME_METADATA, metadata),
    ]
    return run_concurrently(lake.spark, writes)[0]


def _get_worst_forecasts(intervals: DataFrame) -> DataFrame:
    renamed = intervals.withColumnsRenamed(
        {WIND_TARGET: "actual_mw", WIND_PREDICTION: "forecast_mw"}
    )
    forecasts = renamed.select(*KEY, "actual_mw", "forecast_mw", *_INTERVAL_COLUMNS)
    return get_top_errors_per_asset(forecasts.drop("interval_width_mw"))


def _with_worst_forecasts(farm_metrics: DataFrame, intervals: DataFrame) -> DataFrame:
    worst_forecasts = nest_records(
        round_doubles(_get_worst_forecasts(intervals)), ["asset_id"], "worst_forecasts"
    )
    return round_doubles(farm_metrics).join(worst_forecasts, "asset_id", "left")
