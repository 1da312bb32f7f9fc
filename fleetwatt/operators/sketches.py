"""Approximate aggregates from mergeable sketches, for monitoring where exact ones are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stddev_samp,
    xxhash64,
)

from fleetwatt.functions import accuracy, utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import all_present
from fleetwatt.operators import risk
from fleetwatt.operators.conformal import TARGET_COVERAGE
from fleetwatt.operators.reporting import ALL, with_pooled_group
from fleetwatt.operators.splits import TRAIN_SHARE
from fleetwatt.schemas import KEY, PREDICTION, TARGET
from fleetwatt.sources.scratch import materialize

# 2^16 registers give distinct counts a standard error of 0.4% for 64 KB per sketch.
HLL_PRECISION = 16
# A quantile's relative rank error is at most about 1 / accuracy.
ERROR_QUANTILE_ACCURACY = 1_000
CUTOFF_ACCURACY = 10_000


def estimate_daily_arrivals(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct assets and keys per arrival date, plus rows and keys to date.

    Readings are never shuffled. Tasks emit one sketch per day, and only the sketches are merged.
    """
    daily_sketches = (
        observations.where(all_present(KEY))
        .groupBy(utc.date_of("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("asset_id"), HLL_PRECISION).alias("assets"),
            hll_sketch_agg(xxhash64(*KEY), HLL_PRECISION).alias("keys"),
        )
    )
    cumulative = Window.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "received_date",
        "row_count",
        F.sum("row_count").over(cumulative).alias("rows_to_date"),
        hll_sketch_estimate("assets").alias("approx_assets"),
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(cumulative)).alias(
            "approx_keys_to_date"
        ),
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Estimate absolute error percentiles per asset type, by date and across all dates."""
    percentiles = (50, 90, 99)
    errors = predictions.select(
        asset_type().alias("asset_type"),
        utc.date_of().alias("event_date"),
        accuracy.absolute_error(TARGET, PREDICTION).alias("error"),
    )
    estimates = percentile_approx(
        "error", [p / 100 for p in percentiles], ERROR_QUANTILE_ACCURACY
    )
    grouping_sets = [["asset_type", "event_date"], ["asset_type"]]
    metrics = errors.groupingSets(grouping_sets, "asset_type", "event_date").agg(
        coalesce(col("event_date").cast("string"), lit(ALL)).alias("period"),
        count("*").alias("row_count"),
        *[
            estimates[i].alias(f"p{level}_error_mw")
            for i, level in enumerate(percentiles)
        ],
        F.max("error").alias("max_error_mw"),
    )
    return metrics.drop("event_date")


def estimate_cutoffs_by_type(reading_keys: DataFrame) -> DataFrame:
    """Estimate the 80% time cutoff per asset type, with exact train and test row counts."""
    timestamps = materialize(
        reading_keys.select(asset_type().alias("asset_type"), "ts")
    )
    cutoff = percentile_approx("ts", TRAIN_SHARE, CUTOFF_ACCURACY).alias("cutoff_ts")
    cutoffs = materialize(timestamps.groupBy("asset_type").agg(cutoff))
    return (
        timestamps.join(cutoffs, "asset_type")
        .groupBy("asset_type")
        .agg(
            count("*").alias("row_count"),
            F.max("cutoff_ts").alias("cutoff_ts"),
            count_if(col("ts") <= col("cutoff_ts")).alias("train_rows"),
            count_if(col("ts") > col("cutoff_ts")).alias("test_rows"),
        )
    )


def estimate_regime_uncertainty(forecasts: DataFrame) -> DataFrame:
    """Estimate fleet-wide robust error spread and 80% interval radius, by wind regime and pooled."""
    errors = forecasts.select("wind_regime", risk.residual().alias("error")).dropna(
        subset="error"
    )
    errors = with_pooled_group(errors, "wind_regime")

    def approx_quantile(column, level: float):
        return percentile_approx(column, level, ERROR_QUANTILE_ACCURACY)

    # Materialize so that the MAD uses the same approximate median that is reported.
    regime_stats = materialize(
        errors.groupBy("wind_regime").agg(
            count("*").alias("error_count"),
            approx_quantile("error", 0.5).alias("median_error_mw"),
            approx_quantile(F.abs("error"), TARGET_COVERAGE).alias("radius_mw"),
            stddev_samp("error").alias("stddev"),
        )
    )
    mad = approx_quantile(F.abs(col("error") - col("median_error_mw")), 0.5).alias(
        "mad_mw"
    )
    spreads = (
        errors.join(regime_stats, "wind_regime").groupBy(*regime_stats.columns).agg(mad)
    )
    return spreads.withColumns(risk.sigma_columns("mad_mw", "stddev")).select(
        "wind_regime",
        "error_count",
        "median_error_mw",
        "mad_mw",
        risk.SIGMA,
        "radius_mw",
    )
