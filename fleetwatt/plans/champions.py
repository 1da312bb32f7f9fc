"""Champion selection: choose the most accurate day-ahead model for each asset."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetwatt.errors import MissingInputError, NoUsableRowsError
from fleetwatt.models import specs
from fleetwatt.models.specs import BoostingParams, ModelSpec
from fleetwatt.operators.selection import compare_candidates
from fleetwatt.plans import asset_training, training
from fleetwatt.schemas import (
    ASSETS,
    KEY,
    OBSERVATIONS,
    PREDICTION,
    TARGET,
    WEATHER,
    WIND_PREDICTION,
    WIND_TARGET,
)
from fleetwatt.session import run_concurrently
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import scratch_scope
from fleetwatt.sources.tables import read_tables

log = logging.getLogger(__name__)

MODEL_COMPARISON = "gold/model_comparison"
CHAMPION_REGISTRY = "reports/champion_registry"
UNCOMPARED_ASSETS = "reports/assets_with_too_few_shared_hours"


class _Candidate(NamedTuple):
    """A training job's prediction table. Per-asset models use a registry instead of a ``spec``."""

    table: str
    spec: ModelSpec | None
    actual: str = TARGET
    predicted: str = PREDICTION


# Listed in tie-breaking order.
_CANDIDATES = {
    "day_ahead_training": _Candidate(training.DAY_AHEAD_TABLE, specs.DAY_AHEAD),
    "asset_day_ahead_training": _Candidate(asset_training.ASSET_PREDICTIONS, None),
    "wind_physics_training": _Candidate(
        training.WIND_PHYSICS_TABLE, specs.WIND_PHYSICS
    ),
    "wind_residual_training": _Candidate(
        training.WIND_RESIDUAL_TABLE, specs.WIND_RESIDUAL, WIND_TARGET, WIND_PREDICTION
    ),
}


def champion_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train the fleet, per-asset, physics and residual models, and publish each asset's champion.

    Models with no usable training rows, such as a wind model in a solar fleet, are skipped.
    """
    observations, weather, assets = read_tables(
        spark, data_dir, OBSERVATIONS, WEATHER, ASSETS
    )
    lake = Lake(spark, output_dir)

    def train(publish: Callable[..., DataFrame], *args: object) -> None:
        try:
            publish(observations, weather, *args)
        except NoUsableRowsError as exc:
            log.warning("A candidate isn't trained: %s", exc)

    training_tasks = [
        partial(train, training.publish_day_ahead, lake, settings),
        partial(train, asset_training.publish_asset_models, lake),
        partial(train, training.publish_wind_physics, assets, lake, settings),
        partial(train, training.publish_wind_residual, assets, lake, settings),
    ]
    run_concurrently(spark, training_tasks)
    return select_champions(spark, lake.root)


@scratch_scope()
def select_champions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compare stored day-ahead predictions and register each asset's champion without training."""
    lake = Lake(spark, output_dir)
    available = {
        job: candidate
        for job, candidate in _CANDIDATES.items()
        if lake.has(candidate.table)
    }
    if not available:
        raise MissingInputError(f"No day-ahead model has predictions under {lake.root}")
    prediction_dfs = [
        lake.read(candidate.table).select(
            *KEY, lit(job), candidate.actual, candidate.predicted
        )
        for job, candidate in available.items()
    ]
    predictions = reduce(DataFrame.union, prediction_dfs).toDF(
        *KEY, "job", TARGET, PREDICTION
    )
    comparison = lake.write(
        MODEL_COMPARISON, compare_candidates(predictions, list(available))
    )

    uncompared = (
        predictions.select("asset_id").distinct().join(comparison, "asset_id", "anti")
    )
    lake.report_problems(
        UNCOMPARED_ASSETS, uncompared, "Assets with under two shared hours"
    )
    champions = comparison.where("champion").drop("champion")
    registry_dfs = [
        _with_model_path(champions.where(col("job") == job), candidate.spec, lake)
        for job, candidate in available.items()
    ]
    lake.write_report(CHAMPION_REGISTRY, reduce(DataFrame.unionByName, registry_dfs))
    return comparison


def _with_model_path(
    champions: DataFrame, spec: ModelSpec | None, lake: Lake
) -> DataFrame:
    if spec:
        return champions.withColumn("model_path", lit(training.model_path(lake, spec)))
    paths = asset_training.registered_models(lake).select("asset_id", "model_path")
    return champions.join(paths, "asset_id", "left")
