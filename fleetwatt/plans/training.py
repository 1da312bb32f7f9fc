"""Train the pooled models on a time-based split and publish their holdout predictions.

Every job accepts optional boosting hyperparameters as ``settings``; see
``fleetwatt.models.boosting.settings_for`` for the defaults. Model ``<name>`` is saved to
``models/<name>`` and its metadata to ``reports/<name>_metadata``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, struct

from fleetwatt.errors import NoUsableRowsError
from fleetwatt.functions import accuracy
from fleetwatt.models import boosting, specs
from fleetwatt.models.boosting import BoostedModel
from fleetwatt.models.specs import BoostingParams, ModelSpec
from fleetwatt.operators import datasets, evaluation
from fleetwatt.operators.features import build_complete_features
from fleetwatt.operators.registry import build_registry_records
from fleetwatt.operators.reporting import round_doubles
from fleetwatt.operators.splits import is_test, is_train, split_fleet
from fleetwatt.schemas import (
    ASSETS,
    FORECAST_SPEED,
    KEY,
    OBSERVATIONS,
    POWER,
    PREDICTION,
    TARGET,
    WEATHER,
    WIND_PREDICTION,
    WIND_TARGET,
)
from fleetwatt.session import run_concurrently
from fleetwatt.sources.csv_files import read_csv
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, materialize_measures, scratch_scope
from fleetwatt.sources.tables import read_table, read_tables

NOWCAST_TABLE = "gold/forecast_predictions"
DAY_AHEAD_TABLE = "gold/day_ahead_weather_predictions"
DAY_AHEAD_BY_ASSET = "reports/day_ahead_errors_by_asset"
TYPE_TABLE = "gold/type_day_ahead_predictions"
TYPE_REGISTRY = "reports/type_model_registry"
WIND_PHYSICS_TABLE = "gold/wind_physics_predictions"
WIND_RESIDUAL_TABLE = "gold/wind_residual_predictions"


def nowcast_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train a fleet-wide model that predicts same-hour power from observed weather and history."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    return publish_nowcast(observations, Lake(spark, output_dir), settings)


def day_ahead_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weather_csv: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train a fleet-wide model that predicts power 24 hours ahead using weather forecasts.

    If set, ``weather_csv`` is a forecast file that overrides the weather table in ``data_dir``.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    if weather_csv:
        weather = read_csv(spark, weather_csv, WEATHER)
    else:
        weather = read_table(spark, data_dir, WEATHER)
    return publish_day_ahead(observations, weather, Lake(spark, output_dir), settings)


def type_day_ahead_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train a day-ahead model per asset type (solar, wind, battery), shared by cold-start assets."""
    observations, weather = read_tables(spark, data_dir, OBSERVATIONS, WEATHER)
    return publish_type_models(observations, weather, Lake(spark, output_dir), settings)


def wind_physics_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train a wind model with a power curve feature and compare it with the physics baseline."""
    observations, weather, assets = read_tables(
        spark, data_dir, OBSERVATIONS, WEATHER, ASSETS
    )
    return publish_wind_physics(
        observations, weather, assets, Lake(spark, output_dir), settings
    )


def wind_residual_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
    weather_lead_hours: int = 0,
) -> DataFrame:
    """Train a model on the physics wind forecast's residuals and publish the corrected forecast.

    By default the model uses the weather forecast for the hour in which it runs. Set
    ``weather_lead_hours`` to 24 to use the forecast for the target hour instead.
    """
    inputs = read_tables(spark, data_dir, OBSERVATIONS, WEATHER, ASSETS)
    return publish_wind_residual(
        *inputs, Lake(spark, output_dir), settings, weather_lead_hours
    )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its spec, hyperparameters and training row count."""

    spec: ModelSpec
    settings: BoostingParams
    model: BoostedModel
    train_rows: int

    @classmethod
    def on(
        cls, df: DataFrame, spec: ModelSpec, settings: BoostingParams | None = None
    ) -> TrainingResult:
        """Fit a model on all rows of ``df``."""
        settings = settings or boosting.settings_for(df.sparkSession, spec)
        return cls.for_each(df, spec, [settings])[0]

    @classmethod
    def for_each(
        cls, df: DataFrame, spec: ModelSpec, candidates: Sequence[BoostingParams]
    ) -> list[TrainingResult]:
        """Fit one model per candidate concurrently, sharing one prepared copy of ``df``."""
        models, row_count = boosting.fit(df, spec, *candidates)
        return [cls(spec, *fitted, row_count) for fitted in zip(candidates, models)]

    def publish(self, lake: Lake, holdout_metrics: DataFrame) -> DataFrame:
        """Save the model and its metadata, including the single-row ``holdout_metrics``.

        The previous model remains loadable until the new one is fully written.
        """
        model_name, report_name = get_model_output_names(self.spec)
        importances = self.model.importances()
        importance_structs = [
            _literal_struct(feature=name, importance=value)
            for name, value in importances
        ]
        metadata = round_doubles(holdout_metrics).select(
            lit(self.spec.name).alias("name"),
            lit(boosting.MODEL_KIND).alias("model"),
            _literal_struct(**asdict(self.settings)).alias("settings"),
            lit(self.spec.horizon_hours).alias("forecast_horizon_hours"),
            lit(list(self.spec.features)).alias("features"),
            lit(self.train_rows).cast("long").alias("train_rows"),
            "*",
            lit(lake.path(model_name)).alias("model_path"),
            array(*importance_structs).alias("feature_importance"),
        )
        with lake.replacing(model_name) as path:
            self.model.save(lake.spark, path)
        return lake.write_report(report_name, metadata)


def model_path(lake: Lake, spec: ModelSpec) -> str:
    """Return the storage path of a pooled model."""
    return lake.path(get_model_output_names(spec)[0])


def get_model_output_names(spec: ModelSpec) -> list[str]:
    """Return the output names of a pooled model and its metadata report."""
    return [f"models/{spec.name}", get_metadata_report_name(spec.name)]


def get_metadata_report_name(model_name: str) -> str:
    """Return the name of a pooled model's metadata report."""
    return f"reports/{model_name}_metadata"


def is_published(lake: Lake, spec: ModelSpec) -> bool:
    """Return whether a pooled model and its metadata are both fully written."""
    return all(map(lake.has, get_model_output_names(spec)))


def train_with_time_split(
    materialized_df: DataFrame, spec: ModelSpec, settings: BoostingParams | None
) -> tuple[TrainingResult, DataFrame]:
    """Fit on rows up to the fleet-wide time cutoff; return the result and the later test rows."""
    split_df = split_fleet(materialized_df)
    result = TrainingResult.on(split_df.where(is_train()), spec, settings)
    return result, split_df.where(is_test()).drop("split")


def holdout_error_aggregates(
    actual: str = TARGET, predicted: str = PREDICTION
) -> list[Column]:
    """Return the ``test_rows``, ``mae_mw`` and ``rmse_mw`` aggregates used in all model metadata."""
    return [count("*").alias("test_rows"), *accuracy.mae_and_rmse(actual, predicted)]


def format_day_ahead_predictions(scored_df: DataFrame) -> DataFrame:
    """Project day-ahead predictions to the published schema."""
    return evaluation.with_errors(
        scored_df.select(*KEY, POWER, TARGET, PREDICTION)
    ).drop("error_mw")


@scratch_scope()
def publish_nowcast(
    observations: DataFrame, lake: Lake, settings: BoostingParams | None = None
) -> DataFrame:
    """Train and save the nowcast model, and overwrite its holdout predictions."""
    df = build_complete_features(observations).select(
        *KEY, POWER, *specs.NOWCAST.features
    )
    result, test_df = train_with_time_split(
        materialize_measures(df), specs.NOWCAST, settings
    )
    abs_error = accuracy.absolute_error(POWER, PREDICTION).alias("absolute_error_mw")
    scored_df = result.model.predict(test_df).select(*KEY, POWER, PREDICTION, abs_error)
    published_df = lake.write(NOWCAST_TABLE, scored_df)
    result.publish(lake, published_df.agg(*holdout_error_aggregates(POWER)))
    return published_df


@scratch_scope()
def publish_day_ahead(
    observations: DataFrame,
    weather: DataFrame,
    lake: Lake,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train and save the fleet-wide day-ahead model, and overwrite its holdout predictions."""
    df = datasets.day_ahead_rows(datasets.labelled_rows(observations, weather).rows())
    result, test_df = train_with_time_split(
        materialize_measures(df), specs.DAY_AHEAD, settings
    )
    return publish_day_ahead_model(result, test_df, lake)


def publish_day_ahead_model(
    result: TrainingResult, test_df: DataFrame, lake: Lake
) -> DataFrame:
    """Publish a fitted model as the fleet-wide day-ahead model, with its holdout predictions."""
    published_df = lake.write(
        DAY_AHEAD_TABLE, format_day_ahead_predictions(result.model.predict(test_df))
    )
    asset_metrics = published_df.groupBy("asset_id").agg(*holdout_error_aggregates())
    lake.write_report(DAY_AHEAD_BY_ASSET, round_doubles(asset_metrics))
    result.publish(lake, published_df.agg(*holdout_error_aggregates()))
    return published_df


@scratch_scope()
def publish_type_models(
    observations: DataFrame,
    weather: DataFrame,
    lake: Lake,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train and save a model for each asset type with enough rows, using a per-type time cutoff."""
    df = materialize(datasets.typed_day_ahead_rows(observations, weather).rows())
    row_counts = dict(df.groupBy("asset_type").count().collect())
    asset_types = [
        t
        for t in specs.SPECS_BY_TYPE
        if row_counts.get(t, 0) >= specs.MIN_ROWS_PER_MODEL
    ]
    if not asset_types:
        raise NoUsableRowsError(
            f"No asset type has {specs.MIN_ROWS_PER_MODEL} complete rows"
        )

    def train(asset_type: str) -> tuple[TrainingResult, DataFrame]:
        type_df = df.where(col("asset_type") == asset_type)
        result, test_df = train_with_time_split(
            type_df, specs.SPECS_BY_TYPE[asset_type], settings
        )
        scored_df = result.model.predict(test_df).select(
            *KEY, "asset_type", POWER, TARGET, PREDICTION
        )
        return result, scored_df

    results, predictions = zip(
        *run_concurrently(lake.spark, [partial(train, t) for t in asset_types])
    )
    published_df = lake.write(TYPE_TABLE, reduce(DataFrame.unionByName, predictions))

    def publish(asset_type: str, result: TrainingResult) -> DataFrame:
        type_df = published_df.where(col("asset_type") == asset_type)
        metrics = type_df.agg(
            lit(asset_type).alias("asset_type"), *holdout_error_aggregates()
        )
        return result.publish(lake, metrics)

    reports = run_concurrently(
        lake.spark, [partial(publish, *pair) for pair in zip(asset_types, results)]
    )
    lake.write_report(
        TYPE_REGISTRY, build_registry_records(reduce(DataFrame.unionByName, reports))
    )
    return published_df


@scratch_scope()
def publish_wind_physics(
    observations: DataFrame,
    weather: DataFrame,
    assets: DataFrame,
    lake: Lake,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train and save the physics-informed wind model, and overwrite its holdout predictions."""
    physics_col = "physics_wind_power_mw"
    df = materialize(datasets.wind_physics_rows(observations, weather, assets))
    result, test_df = train_with_time_split(df, specs.WIND_PHYSICS, settings)
    scored_df = result.model.predict(test_df).select(
        *[
            *KEY,
            FORECAST_SPEED,
            "wind_power_curve_factor",
            physics_col,
            POWER,
            TARGET,
            PREDICTION,
        ],
        accuracy.absolute_error(TARGET, PREDICTION).alias("absolute_error_mw"),
        accuracy.absolute_error(TARGET, physics_col).alias("physics_absolute_error_mw"),
    )
    published_df = lake.write(WIND_PHYSICS_TABLE, scored_df)
    result.publish(
        lake, _compare_with_physics(published_df, TARGET, physics_col, PREDICTION)
    )
    return published_df


@scratch_scope()
def publish_wind_residual(
    observations: DataFrame,
    weather: DataFrame,
    assets: DataFrame,
    lake: Lake,
    settings: BoostingParams | None = None,
    weather_lead_hours: int = 0,
) -> DataFrame:
    """Train and save the residual wind model, and overwrite its holdout predictions."""
    physics_col = "physics_forecast_mw"
    df = datasets.wind_residual_rows(observations, weather, assets, weather_lead_hours)
    result, test_df = train_with_time_split(
        materialize(df), specs.WIND_RESIDUAL, settings
    )
    scored_df = boosting.apply_residual_correction(result.model, test_df).select(
        *[
            *KEY,
            FORECAST_SPEED,
            physics_col,
            WIND_TARGET,
            "predicted_correction_mw",
            WIND_PREDICTION,
        ],
        col("physics_residual_mw").alias("physics_error_mw"),
        (col(WIND_TARGET) - col(WIND_PREDICTION)).alias("final_error_mw"),
        accuracy.absolute_error(WIND_TARGET, WIND_PREDICTION).alias(
            "absolute_error_mw"
        ),
    )
    published_df = lake.write(WIND_RESIDUAL_TABLE, scored_df)
    result.publish(
        lake,
        _compare_with_physics(published_df, WIND_TARGET, physics_col, WIND_PREDICTION),
    )
    return published_df


def _compare_with_physics(
    scored_df: DataFrame, actual: str, physics: str, predicted: str
) -> DataFrame:
    metrics = evaluation.compute_skill_vs_physics(
        scored_df, actual, physics, predicted
    ).withColumnsRenamed(
        {"row_count": "test_rows", "model_mae_mw": "mae_mw", "model_rmse_mw": "rmse_mw"}
    )
    return round_doubles(metrics, mae_improvement_pct=2, rmse_improvement_pct=2)


def _literal_struct(**fields: object) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
