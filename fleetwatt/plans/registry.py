"""Model registry reports, built from the stored metadata documents of model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.functions.assets import asset_type
from fleetwatt.operators import registry
from fleetwatt.operators.reporting import require_rows, with_overall_scope
from fleetwatt.schemas import MODEL_RUNS
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize
from fleetwatt.sources.tables import read_table

CURRENT_MODELS = "reports/current_model_registry"


def current_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's current model with its features and metrics."""
    runs = read_table(spark, data_dir, MODEL_RUNS)
    valid_runs = registry.with_run_asset_id(runs).dropna(subset="asset_id")
    require_rows(valid_runs, "No usable model metadata is available")
    metric_columns = ["mae_mw", "rmse_mw", "train_rows", "test_rows"]
    return registry.get_current_models(runs).select(
        "asset_id",
        "run_id",
        "model",
        "features",
        *metric_columns,
        "top_feature",
        "run_count",
    )


def registry_weighted_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current model registry, and return weighted errors by asset type and overall."""
    models = materialize(
        registry.get_current_models(read_table(spark, data_dir, MODEL_RUNS))
    )
    Lake(spark, output_dir).write_report(
        CURRENT_MODELS, registry.build_registry_records(models)
    )
    evaluated_models = registry.filter_evaluated_models(models).withColumn(
        "asset_type", asset_type()
    )
    scoped_models = with_overall_scope(evaluated_models, "asset_type", "type")
    return scoped_models.groupBy("scope", "asset_type").agg(
        *registry.weighted_error_aggregates()
    )


def registry_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance across the current models of each asset type."""
    models = registry.get_current_models(read_table(spark, data_dir, MODEL_RUNS))
    return registry.rank_features(models)


def model_regression_report(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 10.0
) -> DataFrame:
    """Compare each asset's current and previous models, and flag regressions beyond tolerance."""
    return registry.compare_latest_model_runs(
        read_table(spark, data_dir, MODEL_RUNS), tolerance_pct
    )
