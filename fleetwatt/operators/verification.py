"""Forecast verification of wind quantiles, risk classes and ramps against actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    signum,
    try_divide,
    when,
)

from fleetwatt.functions import accuracy, utc
from fleetwatt.functions.assets import WIND
from fleetwatt.operators.conformal import SCORE_COL
from fleetwatt.operators.evaluation import get_latest_per_delivery_hour
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.reporting import with_overall_scope
from fleetwatt.operators.risk import LOW_GENERATION_SHARE, SIGMA
from fleetwatt.schemas import WIND_PREDICTION, WIND_TARGET

QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A ramp is an hour-over-hour change of at least this fraction of capacity.
RAMP_SHARE = 0.3


def compute_quantile_scores(advice: DataFrame) -> DataFrame:
    """Compute each quantile's pinball loss and fraction of actuals below it, per farm and overall.

    Coverage alone rewards wide intervals and doesn't show which bound is violated.
    """
    metrics = []
    for name, level in QUANTILE_LEVELS.items():
        quantile = col(f"{name}_mw")
        metrics += [
            accuracy.pinball_loss(WIND_TARGET, quantile, level).alias(
                f"{name}_loss_mw"
            ),
            accuracy.share(col(WIND_TARGET) < quantile).alias(f"share_below_{name}"),
        ]
    grouped = with_overall_scope(_filter_scorable_advice(advice)).groupBy(
        "scope", "asset_id"
    )
    return grouped.agg(count("*").alias("row_count"), *metrics)


def compute_risk_class_reliability(advice: DataFrame) -> DataFrame:
    """Compare the predicted probability and observed frequency of low generation per risk class."""
    is_low_generation = col(WIND_TARGET) <= LOW_GENERATION_SHARE * col("capacity_mw")
    probability_error = col("prob_low_generation") - is_low_generation.cast("double")
    return (
        _filter_scorable_advice(advice)
        .groupBy("risk_class")
        .agg(
            count("*").alias("row_count"),
            avg("prob_low_generation").alias("stated_probability"),
            accuracy.share(is_low_generation).alias("observed_frequency"),
            avg(probability_error * probability_error).alias("brier_score"),
        )
    )


def compute_ramp_skill(
    forecasts: DataFrame, assets: DataFrame, ramp_fraction: float = RAMP_SHARE
) -> DataFrame:
    """Count actual, forecast and matching hourly ramps per farm, with precision and recall.

    A ramp is a true positive if it was forecast for the same hour and in the same direction.
    """
    hourly = with_capacity(
        get_latest_per_delivery_hour(forecasts.dropna(subset=SCORE_COL)), assets, WIND
    )
    # With one row per hour, the time range bounds partition size regardless of forecast frequency.
    window = Window.partitionBy("asset_id").orderBy("delivery_hour")

    def diff(value: Column) -> Column:
        return value - lag(value).over(window)

    def ramp_direction(name: str) -> Column:
        return when(F.abs(name) >= ramp_fraction * col("capacity_mw"), signum(name))

    deltas = hourly.withColumns(
        {
            "hours": diff(utc.epoch_hour("delivery_hour")),
            "actual": diff(col(WIND_TARGET)),
            "forecast": diff(col(WIND_PREDICTION)),
        }
    )
    actual = ramp_direction("actual")
    forecast = ramp_direction("forecast")
    true_positives = count_if(actual == forecast)
    return (
        deltas.where(col("hours") == 1)
        .groupBy("asset_id")
        .agg(
            count("*").alias("hour_count"),
            count(actual).alias("actual_ramps"),
            count(forecast).alias("forecast_ramps"),
            true_positives.alias("caught_ramps"),
            try_divide(true_positives, count(actual)).alias("recall"),
            try_divide(true_positives, count(forecast)).alias("precision"),
        )
    )


def _filter_scorable_advice(advice: DataFrame) -> DataFrame:
    return advice.dropna(subset=[SIGMA, SCORE_COL])
