"""Model input monitoring: weather forecast accuracy, drift and training data availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetwatt.functions import accuracy, utc
from fleetwatt.functions.assets import is_type
from fleetwatt.models import specs
from fleetwatt.operators import datasets, splits
from fleetwatt.operators.features import has_features
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.readings import align_forecasts
from fleetwatt.operators.slicing import with_running_totals
from fleetwatt.schemas import FORECAST_COLUMN_BY_MEASURE, HORIZON_HOURS, KEY, MEASURES
from fleetwatt.sources.scratch import materialize


def compute_weather_errors(observations: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of first-issued forecasts per asset and weather measure."""
    metrics = [
        struct(
            lit(observed).alias("measure"),
            F.count(accuracy.error(observed, forecast)).alias("pair_count"),
            accuracy.bias(observed, forecast).alias("bias"),
            accuracy.mae(observed, forecast).alias("mae"),
            accuracy.rmse(observed, forecast).alias("rmse"),
        )
        for observed, forecast in FORECAST_COLUMN_BY_MEASURE.items()
    ]
    pairs = datasets.features_with_weather(observations, weather, weather_lead_hours=0)
    asset_metrics = pairs.summarize(array(*metrics).alias("metrics"))
    return asset_metrics.select("asset_id", inline("metrics")).where(
        col("pair_count") > 0
    )


def evaluate_weather_revisions(silver: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare the errors of revised forecasts with those of their first issue, per measure."""
    revision_aggs = [
        struct(
            lit(observed).alias("measure"),
            min_by(forecast, "weather_id").alias("first"),
            max_by(forecast, "weather_id").alias("revised"),
        ).alias(forecast)
        for observed, forecast in FORECAST_COLUMN_BY_MEASURE.items()
    ]
    hourly_df = (
        align_forecasts(weather, 0)
        .groupBy(*KEY)
        .agg(F.count("*").alias("issues"), *revision_aggs)
    )
    measure_structs = [
        col(forecast).withField("observed", col(observed))
        for observed, forecast in FORECAST_COLUMN_BY_MEASURE.items()
    ]
    comparisons = silver.join(hourly_df.where(col("issues") > 1), KEY).select(
        inline(array(*measure_structs))
    )
    first_error, revised_error = (
        accuracy.absolute_error("observed", version) for version in ("first", "revised")
    )
    return (
        comparisons.where(isnotnull("observed") & (col("first") != col("revised")))
        .groupBy("measure")
        .agg(
            F.count("*").alias("revised_hours"),
            count_if(revised_error < first_error).alias("improved_hours"),
            avg(first_error).alias("first_mae"),
            avg(revised_error).alias("revised_mae"),
        )
    )


def summarize_target_horizons(labelled: SkewAwareGroups) -> DataFrame:
    """Summarize the actual forecast horizons of each asset's labelled rows."""
    horizon_hours = (unix_micros("target_ts") - unix_micros("ts")) / utc.HOUR_MICROS
    return labelled.where(isnotnull("target_ts")).summarize(
        F.count("*").alias("labelled_rows"),
        count_if(horizon_hours != HORIZON_HOURS).alias("off_horizon_rows"),
        F.min(horizon_hours).alias("min_horizon_hours"),
        avg(horizon_hours).alias("mean_horizon_hours"),
        F.max(horizon_hours).alias("max_horizon_hours"),
    )


def compute_measure_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact train/test Kolmogorov-Smirnov distance per asset type and measure.

    Readings are first aggregated to counts per distinct value. Both empirical CDFs are derived from
    the running totals of these counts.
    """
    keys = ["asset_type", "measure"]
    split_names = ("train", "test")
    readings = splits.split_fleet(
        materialize(silver.select("ts", "asset_type", *MEASURES))
    )
    unpivoted_df = readings.unpivot(
        ["asset_type", "split"], MEASURES, "measure", "value"
    ).dropna()
    histogram = materialize(
        unpivoted_df.groupBy(*keys, "value").agg(
            *[count_if(col("split") == split).alias(split) for split in split_names]
        )
    )
    totals = histogram.groupBy(*keys).agg(
        *[F.sum(split).alias(f"{split}_count") for split in split_names],
        *[
            accuracy.weighted_mean("value", split).alias(f"{split}_mean")
            for split in split_names
        ],
    )
    totals = materialize(
        totals.where((col("train_count") > 0) & (col("test_count") > 0))
    )
    cumulative_counts = with_running_totals(
        histogram, keys, "value", {f"{split}_so_far": split for split in split_names}
    )
    train_cdf, test_cdf = (
        col(f"{split}_so_far") / col(f"{split}_count") for split in split_names
    )
    ks_distance = F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance")
    return (
        cumulative_counts.join(totals, keys).groupBy(*totals.columns).agg(ks_distance)
    )


def compare_splits(reading_keys: DataFrame) -> DataFrame:
    """Compare each asset's training set under the fleet-wide, per-asset and positional cutoffs."""
    reading_keys = materialize(reading_keys)
    ranks = {"own": splits.quantile_rank(), "positional": splits.positional_rank()}
    asset_groups = SkewAwareGroups.of(reading_keys, "asset_id").with_ranked(
        unix_micros("ts"), ranks
    )
    cutoffs = {
        "fleet": utc.timestamp_literal(splits.compute_fleet_cutoff(reading_keys))
    }
    cutoffs |= {name: timestamp_micros(name) for name in ranks}
    metrics = []
    for name, cutoff in cutoffs.items():
        train_ts = when(col("ts") <= cutoff, col("ts"))
        metrics += [
            F.count(train_ts).alias(f"{name}_train_rows"),
            F.max(train_ts).alias(f"{name}_last_ts"),
        ]
    return asset_groups.summarize(F.count("*").alias("row_count"), *metrics)


def compute_readiness_funnel(
    observations: DataFrame, weather: DataFrame, assets: DataFrame
) -> DataFrame:
    """Count each modelled asset's rows after each step of preparing its day-ahead training data."""
    is_modelled = is_type(*specs.SPECS_BY_TYPE)

    def select_stage_columns(df: DataFrame) -> DataFrame:
        return df.select(
            "asset_id",
            has_features().alias("featured"),
            when(datasets.has_history_and_weather(), unix_micros("ts")).alias(
                "paired_at"
            ),
            datasets.has_type_features().alias("filled"),
        )

    last_labelled_rank = {
        "last_labelled": lambda count: count - datasets.TARGET_ROWS_AHEAD
    }
    is_complete = col("filled") & (col("paired_at") <= col("last_labelled"))
    counts = (
        datasets.features_with_weather(
            observations.where(is_modelled), weather.where(is_modelled)
        )
        .transform(select_stage_columns)
        .store_heavy()
        .with_ranked("paired_at", last_labelled_rank)
        .summarize(
            F.count("*").alias("readings"),
            count_if("featured").alias("feature_rows"),
            F.count("paired_at").alias("joined_rows"),
            count_if(is_complete).alias("complete_rows"),
        )
    )
    funnel = counts.join(
        assets.where(is_modelled).select("asset_id"), "asset_id", "full"
    ).fillna(0)
    return funnel.withColumn("ready", col("complete_rows") >= specs.MIN_ROWS_PER_MODEL)
