"""Conformal prediction intervals for wind forecasts.

The interval radius is the k-th smallest of n absolute errors, k = min(n, ceil((n + 1) * coverage)).
The coverage guarantee depends on that exact rank, so radii are never interpolated or approximated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from fleetwatt.functions import ColumnOrName, accuracy, as_column
from fleetwatt.functions.assets import WIND
from fleetwatt.functions.numeric import ceil_fraction, clip, finite_columns
from fleetwatt.functions.physics import REGIME_LIMITS_MS, wind_regime
from fleetwatt.operators.groups import SkewAwareGroups, Rank
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.splits import (
    is_test,
    is_train,
    positional_rank,
    quantile_rank,
    split_each_asset,
)
from fleetwatt.schemas import (
    FORECAST_SPEED,
    KEY,
    WIND_PREDICTION,
    WIND_TARGET,
    require_columns,
)

TARGET_COVERAGE = 0.8
MIN_CALIBRATION_ROWS = 10
SCORE_COL = "absolute_error_mw"

# Lookback range in days: the latest week whose day-ahead actuals are all known when a date begins.
TRAILING_WINDOW_DAYS_BACK = (2, 8)


def prepare_wind_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Clean wind forecasts and add the wind regime and absolute error."""
    numeric_cols = [FORECAST_SPEED, WIND_TARGET, WIND_PREDICTION]
    require_columns(forecast_log, [*KEY, *numeric_cols], "the wind forecasts")
    df = forecast_log.select(*KEY, *numeric_cols).withColumns(
        finite_columns(numeric_cols)
    )
    return df.withColumns(
        {
            "wind_regime": wind_regime(FORECAST_SPEED),
            SCORE_COL: accuracy.absolute_error(WIND_TARGET, WIND_PREDICTION),
        }
    )


def join_farm_capacity(farms: SkewAwareGroups, assets: DataFrame) -> DataFrame:
    """Add ``capacity_mw``, joining while the rows are still partitioned by farm."""
    return farms.transform(lambda df: with_capacity(df, assets, WIND)).rows()


def conformal_rank(coverage: float = TARGET_COVERAGE) -> Rank:
    """Return a function mapping the error count to the rank of the error used as the radius."""
    return lambda count: least(count, ceil_fraction(count + 1, coverage))


def compute_radii(
    groups: SkewAwareGroups, by: Sequence[str] = (), coverage: float = TARGET_COVERAGE
) -> DataFrame:
    """Compute ``radius_mw`` and ``value_count`` for each group with a non-null error."""
    return groups.order_statistics(
        SCORE_COL, {"radius_mw": conformal_rank(coverage)}, by
    )


def compute_radii_at_levels(
    groups: SkewAwareGroups, levels_pct: Sequence[int]
) -> DataFrame:
    """Compute one radius per group and ``coverage_pct``, with all levels in the same pass."""
    ranks = _ranks_by_level(levels_pct)
    level_structs = [
        struct(
            lit(level).alias("coverage_pct"),
            col("value_count").alias("score_count"),
            rank(col("value_count")).alias("score_rank"),
            col(name).alias("radius_mw"),
        )
        for level, (name, rank) in zip(levels_pct, ranks.items())
    ]
    return groups.order_statistics(SCORE_COL, ranks).select(
        *groups.keys, inline(array(*level_structs))
    )


def is_covered(lower: ColumnOrName, upper: ColumnOrName) -> Column:
    """Return whether the actual value is within the inclusive bounds. Never null."""
    return coalesce(
        col(WIND_TARGET).between(as_column(lower), as_column(upper)), lit(False)
    )


def with_interval(df: DataFrame) -> DataFrame:
    """Add bounds from ``radius_mw`` clipped to the farm's limits, their width and ``covered``."""
    forecast = col(WIND_PREDICTION)
    radius = col("radius_mw")
    return df.withColumns(
        {
            "lower_bound_mw": clip(forecast - radius, low=0.0),
            "upper_bound_mw": clip(forecast + radius, high=col("capacity_mw")),
        }
    ).withColumns(
        {
            "interval_width_mw": col("upper_bound_mw") - col("lower_bound_mw"),
            "covered": is_covered("lower_bound_mw", "upper_bound_mw"),
        }
    )


def coverage_metrics() -> list[Column]:
    """Return aggregate expressions for interval count, empirical coverage and mean width."""
    return [
        F.count("*").alias("test_rows"),
        (100 * accuracy.share("covered")).alias("coverage_pct"),
        avg("interval_width_mw").alias("mean_interval_width_mw"),
    ]


def holdout_intervals(
    forecasts: DataFrame, assets: DataFrame, coverage: float = TARGET_COVERAGE
) -> DataFrame:
    """Compute each farm's test intervals, calibrated on its first ``calibration_rows`` rows.

    Farms with no non-null calibration errors are excluded.
    """
    farms = (
        _split_farms(forecasts, quantile_rank())
        .with_ranked(_calibration_score(), {"radius_mw": conformal_rank(coverage)})
        .with_totals({"calibration_rows": count_if(is_train())})
    )
    test_groups = farms.where(is_test() & col("radius_mw").isNotNull())
    return with_interval(join_farm_capacity(test_groups, assets))


def interval_report(intervals: DataFrame) -> DataFrame:
    """Summarize calibration and test sizes, interval coverage and forecast errors per farm."""
    return intervals.groupBy("asset_id").agg(
        F.max("calibration_rows").alias("calibration_rows"),
        F.max("radius_mw").alias("radius_mw"),
        *coverage_metrics(),
        *accuracy.mae_and_rmse(WIND_TARGET, WIND_PREDICTION),
        accuracy.bias(WIND_TARGET, WIND_PREDICTION).alias("bias_mw"),
    )


def calibration_curve(
    forecasts: DataFrame, assets: DataFrame, levels_pct: Sequence[int]
) -> DataFrame:
    """Compute fleet-wide coverage and interval width per target level, using per-farm radii."""
    farms = _split_farms(forecasts, quantile_rank())
    ranks = _ranks_by_level(levels_pct)
    test_groups = farms.with_ranked(_calibration_score(), ranks).where(
        is_test() & isnotnull(SCORE_COL)
    )
    level_radii = explode(map_from_arrays(lit(list(levels_pct)), array(*ranks)))
    df = join_farm_capacity(test_groups, assets).select(
        "*", level_radii.alias("target_pct", "radius_mw")
    )
    intervals = with_interval(df.dropna(subset="radius_mw"))
    return intervals.groupBy("target_pct").agg(*coverage_metrics())


def regime_intervals(
    forecasts: DataFrame, assets: DataFrame, coverage: float = TARGET_COVERAGE
) -> DataFrame:
    """Return all rows with their ``split`` and an interval calibrated per farm and wind regime.

    The first 80% of a farm's rows form the calibration set. A regime with too few calibration rows
    falls back to the farm's ``overall_radius_mw``. The radius is 0 if no errors are available.
    """
    score = _calibration_score()
    rank = conformal_rank(coverage)
    farms = (
        _split_farms(forecasts, positional_rank())
        .with_ranked_within_and_across(
            score, rank, "wind_regime", "radius_mw", "overall_radius_mw"
        )
        .with_totals({"calibration_rows": count_if(is_train())}, by=["wind_regime"])
    )
    overall_radius = zeroifnull("overall_radius_mw")
    regime_radius = zeroifnull("radius_mw")
    use_fallback = col("calibration_rows") < MIN_CALIBRATION_ROWS
    radius = when(
        isnotnull("wind_regime"),
        when(use_fallback, overall_radius).otherwise(regime_radius),
    )
    farms = farms.with_columns(
        {"overall_radius_mw": overall_radius, "radius_mw": radius}
    )
    return with_interval(join_farm_capacity(farms, assets))


def regime_coverage(intervals: DataFrame) -> DataFrame:
    """Summarize ``regime_intervals`` as the radius and empirical coverage per farm and regime."""

    def build_regime_metrics(regime: str) -> Column:
        in_regime = col("wind_regime") == regime
        calibration_rows = count_if(in_regime & is_train())
        is_test_row = in_regime & is_test()
        radius = coalesce(
            F.max(when(in_regime, col("radius_mw"))), F.max("overall_radius_mw")
        )
        return struct(
            lit(regime).alias("wind_regime"),
            calibration_rows.alias("calibration_rows"),
            count_if(is_test_row).alias("test_rows"),
            (calibration_rows < MIN_CALIBRATION_ROWS).alias("used_fallback"),
            radius.alias("radius_mw"),
            (100 * accuracy.share(when(is_test_row, col("covered")))).alias(
                "coverage_pct"
            ),
        )

    regime_metrics = array(*map(build_regime_metrics, REGIME_LIMITS_MS)).alias(
        "regimes"
    )
    return (
        intervals.groupBy("asset_id")
        .agg(regime_metrics)
        .select("asset_id", inline("regimes"))
    )


def trailing_radii(farms: SkewAwareGroups, *by: str) -> DataFrame:
    """Compute the radius per farm and ``event_date`` from the latest week of actuals known by then.

    After the shuffle, each error is exploded to the seven dates it calibrates. Dates with too few
    errors are excluded.
    """
    min_days, max_days = TRAILING_WINDOW_DAYS_BACK
    target_dates = array(
        *[date_add("event_date", days) for days in range(min_days, max_days + 1)]
    )
    radii = compute_radii(
        farms.with_columns({"event_date": explode(target_dates)}), ["event_date", *by]
    )
    radii = radii.withColumnRenamed("value_count", "calibration_rows")
    return radii.where(col("calibration_rows") >= MIN_CALIBRATION_ROWS)


def _split_farms(forecasts: DataFrame, last_train_rank: Rank) -> SkewAwareGroups:
    return split_each_asset(
        SkewAwareGroups.of(forecasts, "asset_id").store_heavy(), last_train_rank
    )


def _calibration_score() -> Column:
    return when(is_train(), col(SCORE_COL))


def _ranks_by_level(levels_pct: Sequence[int]) -> dict[str, Rank]:
    return {f"radius_{level}": conformal_rank(level / 100) for level in levels_pct}
