"""Feature importance, backtesting and hyperparameter search for the fleet's day-ahead model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from fleetwatt.errors import NoUsableRowsError
from fleetwatt.functions import accuracy, utc
from fleetwatt.models.boosting import settings_for
from fleetwatt.models.specs import DAY_AHEAD, BoostingParams
from fleetwatt.operators.reporting import require_rows
from fleetwatt.operators.splits import is_test, is_train, split_fleet
from fleetwatt.plans.datasets import day_ahead_dataset
from fleetwatt.plans.training import (
    TrainingResult,
    holdout_error_aggregates,
    publish_day_ahead_model,
)
from fleetwatt.schemas import KEY, POWER, PREDICTION, TARGET
from fleetwatt.session import run_concurrently
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import scratch_scope

BACKTEST_TABLE = "gold/backtest_predictions"


@scratch_scope()
def day_ahead_feature_importance(
    spark: SparkSession, data_dir: str, settings: BoostingParams | None = None
) -> DataFrame:
    """Rank the features of the fleet's day-ahead model by importance."""
    train = day_ahead_dataset(spark, data_dir).where(is_train())
    importances = TrainingResult.on(train, DAY_AHEAD, settings).model.importances()
    return spark.createDataFrame(
        [
            (feature, score, rank)
            for rank, (feature, score) in enumerate(importances, start=1)
        ],
        "feature string, importance double, feature_rank int",
    )


@scratch_scope()
def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 3,
    fold_hours: int = 72,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Retrain the day-ahead model at successive origins, and evaluate each on the following days.

    Each fold trains only on rows whose target was known at its origin. Folds with no training
    rows or no test rows are skipped.
    """
    dataset = day_ahead_dataset(spark, data_dir)
    max_ts = utc.timestamp_literal(dataset.agg(F.max(unix_micros("ts"))).first()[0])

    def run_fold(fold: int) -> list[DataFrame]:
        origin = utc.add_hours(max_ts, -fold_hours * (folds - fold + 1))
        train = dataset.where(col("target_ts") <= origin)
        fold_end = utc.add_hours(origin, fold_hours)
        test = dataset.where((col("ts") > origin) & (col("ts") <= fold_end))
        if train.isEmpty() or test.isEmpty():
            return []
        result = TrainingResult.on(train, DAY_AHEAD, settings)
        fold_metadata = [
            lit(fold).alias("fold"),
            origin.alias("origin_ts"),
            lit(result.train_rows).cast("long").alias("train_rows"),
        ]
        return [
            result.model.predict(test).select(
                *fold_metadata, *KEY, POWER, TARGET, PREDICTION
            )
        ]

    prediction_dfs = sum(
        run_concurrently(spark, [partial(run_fold, n) for n in range(1, folds + 1)]), []
    )
    if not prediction_dfs:
        raise NoUsableRowsError("No fold has both rows to train on and rows to test")
    predictions = Lake(spark, output_dir).write(
        BACKTEST_TABLE, reduce(DataFrame.unionByName, prediction_dfs)
    )
    return predictions.groupBy("fold", "origin_ts", "train_rows").agg(
        count("*").alias("test_rows"),
        accuracy.rmse(TARGET, POWER).alias("persistence_rmse_mw"),
        *accuracy.mae_and_rmse(TARGET, PREDICTION),
    )


@scratch_scope()
def model_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[BoostingParams] | None = None,
) -> DataFrame:
    """Tune the day-ahead model's hyperparameters on a validation set, and publish the best model.

    The validation set is split from the training period by time. The holdout is used only to
    evaluate the best candidate after refitting on the whole training period. Default candidates are
    the session's hyperparameters and three variants with a quarter, half and twice as many trees.
    """
    candidates = candidates or _build_hyperparameter_candidates(
        settings_for(spark, DAY_AHEAD)
    )
    dataset = day_ahead_dataset(spark, data_dir)
    train = dataset.where(is_train())
    test = dataset.where(is_test())
    inner_split = split_fleet(train)
    validation = require_rows(
        inner_split.where(is_test()), "No rows are left to validate settings on"
    )
    results = TrainingResult.for_each(
        inner_split.where(is_train()), DAY_AHEAD, candidates
    )

    def evaluate(candidate_number: int, result: TrainingResult) -> dict:
        metrics = (
            result.model.predict(validation).agg(*holdout_error_aggregates()).first()
        )
        return {
            "candidate": candidate_number,
            "settings": json.dumps(asdict(result.settings)),
            "fit_rows": result.train_rows,
            "validation_rows": metrics.test_rows,
            "validation_rmse_mw": metrics.rmse_mw,
            "chosen": False,
        }

    trials = run_concurrently(
        spark, [partial(evaluate, *entry) for entry in enumerate(results, 1)]
    )
    best_trial = min(trials, key=lambda trial: trial["validation_rmse_mw"])
    refit_result = TrainingResult.on(
        train, DAY_AHEAD, candidates[best_trial["candidate"] - 1]
    )
    predictions = publish_day_ahead_model(refit_result, test, Lake(spark, output_dir))
    best_trial.update(
        chosen=True,
        test_rmse_mw=predictions.agg(*holdout_error_aggregates()).first().rmse_mw,
    )
    return spark.createDataFrame(
        trials,
        "candidate int, settings string, fit_rows long, validation_rows long,"
        " validation_rmse_mw double, chosen boolean, test_rmse_mw double",
    )


def _build_hyperparameter_candidates(baseline: BoostingParams) -> list[BoostingParams]:
    trees = baseline.trees
    depth = baseline.depth
    rate = baseline.learning_rate
    return [
        baseline,
        replace(baseline, trees=max(trees // 4, 1), learning_rate=2 * rate),
        replace(baseline, trees=max(trees // 2, 1), depth=depth + 2, min_leaf_rows=50),
        replace(baseline, trees=2 * trees, depth=depth - 2),
    ]
