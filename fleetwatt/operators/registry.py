"""Build the model registry from the JSON metadata of past training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from fleetwatt.functions import accuracy
from fleetwatt.functions.assets import asset_type
from fleetwatt.operators.ranking import get_top_n_per_group
from fleetwatt.operators.reporting import round_doubles

METADATA_SCHEMA = """
    asset_id string, model string, forecast_horizon_hours int, features array<string>,
    mae_mw double, rmse_mw double, train_rows bigint, test_rows bigint,
    model_path string, prediction_path string,
    feature_importance array<struct<feature: string, importance: double>>
"""


def with_run_asset_id(model_runs: DataFrame) -> DataFrame:
    """Add ``asset_id`` for valid runs, whose metadata is a well-formed object with a string id.

    Parsing to a variant distinguishes strings from numbers, which ``from_json`` would coerce, and
    never returns partial results for a truncated document.
    """
    variant_id = try_variant_get(
        try_parse_json("metadata_json"), "$.asset_id", "variant"
    )
    string_id = when(
        schema_of_variant("asset_id") == "STRING", col("asset_id").cast("string")
    )
    return model_runs.withColumn("asset_id", variant_id).withColumn(
        "asset_id", string_id
    )


def get_current_models(model_runs: DataFrame) -> DataFrame:
    """Return each asset's latest valid run, with its ``top_feature`` and the valid run count.

    Only the id is extracted from every document. Other fields are read from the latest runs only.
    """
    latest_runs = (
        with_run_asset_id(model_runs)
        .groupBy("asset_id")
        .agg(
            _parse_metadata(max_by("metadata_json", "run_id")).alias("metadata"),
            F.max("run_id").alias("run_id"),
            count("asset_id").alias("run_count"),
        )
        # A filter on asset_id would be pushed down and parse every document a second time.
        .where(col("run_count") > 0)
    )
    valid_entries = F.filter(
        "feature_importance",
        lambda entry: entry.feature.isNotNull() & entry.importance.isNotNull(),
    )
    importances = col("feature_importance.importance")
    top_index = array_position(importances, array_max(importances)).cast("int") - 1
    return (
        latest_runs.select("metadata.*", "run_id", "run_count")
        .withColumn("feature_importance", valid_entries)
        .withColumn("top_feature", get("feature_importance.feature", top_index))
    )


def compare_latest_model_runs(model_runs: DataFrame, tolerance_pct: float) -> DataFrame:
    """Compare the MAE of the latest and previous runs for each retrained asset.

    Duplicate metadata documents count as one run, identified by their highest ``run_id``.
    """
    distinct_runs = model_runs.groupBy("metadata_json").agg(
        F.max("run_id").alias("run_id")
    )
    last_two_runs = get_top_n_per_group(
        with_run_asset_id(distinct_runs), ["asset_id"], [desc("run_id")], 2
    )
    comparisons = (
        last_two_runs.withColumn("mae_mw", _parse_metadata(col("metadata_json")).mae_mw)
        .groupBy("asset_id")
        .agg(
            F.max("run_id").alias("run_id"),
            max_by("mae_mw", "run_id").alias("mae_mw"),
            F.min("run_id").alias("previous_run_id"),
            min_by("mae_mw", "run_id").alias("previous_mae_mw"),
            count("asset_id").alias("runs"),
        )
    )
    change_metrics = {
        "improvement_pct": accuracy.improvement_pct("previous_mae_mw", "mae_mw"),
        "regressed": col("mae_mw") > col("previous_mae_mw") * (1 + tolerance_pct / 100),
    }
    return comparisons.where(col("runs") == 2).drop("runs").withColumns(change_metrics)


def filter_evaluated_models(models: DataFrame) -> DataFrame:
    """Keep the models that have an MAE, an RMSE and at least one test row."""
    return models.dropna(subset=["mae_mw", "rmse_mw"]).where(col("test_rows") > 0)


def weighted_error_aggregates() -> list[Column]:
    """Return aggregates for model count, total test rows, and errors weighted by test rows.

    The RMSE is a weighted mean of the models' RMSEs, not the RMSE of their pooled errors.
    """
    return [
        count("*").alias("model_count"),
        F.sum("test_rows").alias("test_rows"),
        accuracy.weighted_mean("mae_mw", "test_rows").alias("weighted_mae_mw"),
        accuracy.weighted_mean("rmse_mw", "test_rows").alias("weighted_rmse_mw"),
    ]


def build_registry_records(models: DataFrame) -> DataFrame:
    """Build one ``model``-scope record per model and an ``overall`` record of weighted errors."""
    overall = filter_evaluated_models(models).agg(
        lit("overall").alias("scope"), *weighted_error_aggregates()
    )
    records = models.select(lit("model").alias("scope"), "*")
    return records.unionByName(round_doubles(overall), allowMissingColumns=True)


def rank_features(models: DataFrame) -> DataFrame:
    """Rank features by their mean importance in the current models, per asset type."""
    importances = models.select("asset_id", "top_feature", inline("feature_importance"))
    top_feature_asset_id = when(col("feature") == col("top_feature"), col("asset_id"))
    feature_stats = importances.groupBy(
        asset_type().alias("asset_type"), "feature"
    ).agg(
        count("*").alias("entry_count"),
        avg("importance").alias("mean_importance"),
        count_distinct(top_feature_asset_id).alias("first_place_count"),
    )
    # Round so that floating-point summation order can't break a tie.
    order_by = [F.round("mean_importance", 9).desc(), "feature"]
    rank_window = Window.partitionBy("asset_type").orderBy(*order_by)
    return feature_stats.withColumn("feature_rank", row_number().over(rank_window))


def _parse_metadata(metadata_json: Column) -> Column:
    return try_variant_get(try_parse_json(metadata_json), "$", METADATA_SCHEMA)
