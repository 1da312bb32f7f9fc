"""Jobs that build feature tables, modelling datasets and pre-training reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.operators import datasets, gaps, monitoring, sketches
from fleetwatt.operators.features import build_complete_features
from fleetwatt.operators.readings import get_distinct_reading_keys
from fleetwatt.operators.splits import split_fleet
from fleetwatt.schemas import ASSETS, OBSERVATIONS, POWER, WEATHER
from fleetwatt.sources.scratch import materialize, materialize_measures
from fleetwatt.sources.tables import read_table, read_tables


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar, lag and rolling-mean features that every model uses."""
    return build_complete_features(read_table(spark, data_dir, OBSERVATIONS))


def hourly_gap_filling(
    spark: SparkSession, data_dir: str, max_gap_hours: int = gaps.MAX_GAP_HOURS
) -> DataFrame:
    """Resample each asset's telemetry to hourly, fill short gaps and flag the imputed data."""
    return gaps.resample_hourly(
        read_table(spark, data_dir, OBSERVATIONS), max_gap_hours
    )


def day_ahead_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine features with next-day weather forecasts and power targets, and split by time."""
    labelled = datasets.labelled_rows(
        *read_tables(spark, data_dir, OBSERVATIONS, WEATHER)
    )
    return split_fleet(materialize_measures(datasets.day_ahead_rows(labelled.rows())))


def wind_physics_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wind dataset with power-curve features from the day-ahead wind forecast."""
    observations, weather, assets = read_tables(
        spark, data_dir, OBSERVATIONS, WEATHER, ASSETS
    )
    df = datasets.wind_physics_rows(observations, weather, assets)
    return split_fleet(materialize(df.drop(POWER)))


def wind_residual_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for modelling the residuals of the physics forecast."""
    observations, weather, assets = read_tables(
        spark, data_dir, OBSERVATIONS, WEATHER, ASSETS
    )
    df = datasets.wind_residual_rows(observations, weather, assets)
    return split_fleet(materialize(df.drop("capacity_mw")))


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which assets have enough complete rows to train a per-asset day-ahead model."""
    return monitoring.compute_readiness_funnel(
        *read_tables(spark, data_dir, OBSERVATIONS, WEATHER, ASSETS)
    )


def target_horizon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far gaps shift each asset's target horizon from 24 hours."""
    labelled = datasets.labelled_rows(
        *read_tables(spark, data_dir, OBSERVATIONS, WEATHER)
    )
    return monitoring.summarize_target_horizons(labelled)


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's training set under three strategies for holding out the last 20%."""
    return monitoring.compare_splits(
        get_distinct_reading_keys(read_table(spark, data_dir, OBSERVATIONS))
    )


def approx_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 80% time cutoff between training and holdout for each asset type."""
    return sketches.estimate_cutoffs_by_type(
        get_distinct_reading_keys(read_table(spark, data_dir, OBSERVATIONS))
    )
