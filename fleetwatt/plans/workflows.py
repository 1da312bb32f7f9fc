"""Multi-job workflow entry points. Interrupted runs resume from the last completed stage."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import NoUsableRowsError
from fleetwatt.models import specs
from fleetwatt.operators.joins import join_one_to_one
from fleetwatt.plans import (
    asset_training,
    dispatch,
    evaluation,
    ingestion,
    intervals,
    training,
)
from fleetwatt.plans.ingestion import BRONZE, SILVER
from fleetwatt.plans.serving import DEFAULT_LIMIT, served_nowcasts
from fleetwatt.plans.stages import StageFailure, Stage, run_in_order
from fleetwatt.schemas import (
    ASSETS,
    DELIVERIES,
    FORECAST_SPEED,
    KEY,
    OBSERVATIONS,
    WEATHER,
    WIND_TARGET,
)
from fleetwatt.session import run_concurrently, estimate_task_count
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.tables import read_tables

log = logging.getLogger(__name__)

UNFINISHED_JOBS = "reports/unfinished_jobs"
# Each running branch keeps a shuffled copy of silver on disk, and two large ones saturate the cores.
MAX_CONCURRENT_LARGE_BRANCHES = 2

_DELIVERIES = Stage(
    "medallion_load",
    ingestion.publish_medallion,
    [DELIVERIES],
    ingestion.DELIVERED_SILVER,
    [ingestion.DELIVERED_BRONZE, ingestion.GOLD_HOURLY, ingestion.LOAD_QUALITY],
    ingestion.expose_medallion,
)
_BRONZE = Stage(
    "bronze_landing",
    ingestion.publish_bronze,
    [OBSERVATIONS],
    BRONZE,
    [ingestion.REJECTED_BATCHES],
)
_SILVER = Stage("silver_observations", ingestion.publish_silver, [BRONZE], SILVER)
_MART = Stage(
    "asset_hourly_mart",
    ingestion.publish_mart,
    [SILVER],
    ingestion.HOURLY_FACTS,
    expose=ingestion.expose_mart,
)
_NOWCAST = Stage(
    "nowcast_training",
    training.publish_nowcast,
    [SILVER],
    training.NOWCAST_TABLE,
    training.get_model_output_names(specs.NOWCAST),
)
_DAY_AHEAD = Stage(
    "day_ahead_training",
    training.publish_day_ahead,
    [SILVER, WEATHER],
    training.DAY_AHEAD_TABLE,
    [*training.get_model_output_names(specs.DAY_AHEAD), training.DAY_AHEAD_BY_ASSET],
)
_ASSET_MODELS = Stage(
    "asset_day_ahead_training",
    asset_training.publish_asset_models,
    [SILVER, WEATHER],
    asset_training.ASSET_PREDICTIONS,
    [asset_training.UNTRAINED_ASSETS, asset_training.has_registered_models],
)
_EVALUATION = Stage(
    "forecast_evaluation_report",
    evaluation.publish_evaluation,
    [_ASSET_MODELS.output],
    evaluation.FORECAST_ACCURACY,
    [evaluation.FORECAST_EVALUATION, evaluation.EVALUATION_REPORT],
)
_PHYSICS = Stage(
    "wind_physics_training",
    training.publish_wind_physics,
    [SILVER, WEATHER, ASSETS],
    training.WIND_PHYSICS_TABLE,
    training.get_model_output_names(specs.WIND_PHYSICS),
)
_RESIDUAL = Stage(
    "wind_residual_training",
    training.publish_wind_residual,
    [SILVER, WEATHER, ASSETS],
    training.WIND_RESIDUAL_TABLE,
    training.get_model_output_names(specs.WIND_RESIDUAL),
)
_CONFORMAL = Stage(
    "wind_conformal_intervals",
    intervals.publish_conformal_intervals,
    [_RESIDUAL.output, ASSETS],
    intervals.CONFORMAL_TABLE,
    [intervals.CONFORMAL_METADATA],
)
_REGIME = Stage(
    "wind_regime_intervals",
    intervals.publish_regime_intervals,
    [_RESIDUAL.output, ASSETS],
    intervals.REGIME_TABLE,
    [intervals.REGIME_METADATA],
)
_DISPATCH = Stage(
    "wind_risk_dispatch",
    dispatch.publish_dispatch,
    [_REGIME.output, ASSETS],
    dispatch.DISPATCH_TABLE,
    [dispatch.DISPATCH_METADATA, dispatch.RISK_COUNTS, dispatch.WORST_DISPATCHED],
)

DELIVERY_STAGES = [_DELIVERIES, replace(_NOWCAST, inputs=[_DELIVERIES.output])]
WIND_STAGES = [
    replace(_RESIDUAL, inputs=[OBSERVATIONS, WEATHER, ASSETS]),
    _REGIME,
    _DISPATCH,
]

# Platform DAG: bronze and silver run first; the downstream branches are independent of each other.
LAYER_STAGES = [_BRONZE, _SILVER]
BRANCHES = [
    [_MART],
    [_NOWCAST],
    [_DAY_AHEAD],
    [_ASSET_MODELS, _EVALUATION],
    [_PHYSICS],
    [_RESIDUAL, _CONFORMAL, _REGIME, _DISPATCH],
]
PLATFORM_STAGES = {
    stage.job: stage for stages in [LAYER_STAGES, *BRANCHES] for stage in stages
}


def ingest_to_nowcast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Load the CSV deliveries, train the nowcast model on them and return the forecasts to serve."""
    lake = Lake(spark, output_dir)
    for stage in DELIVERY_STAGES:
        stage.run(data_dir, lake)
    return served_nowcasts(spark, lake.root, limit)


def wind_risk_chain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the residual model, regime interval and risk stages; return dispatch recommendations."""
    lake = Lake(spark, output_dir)
    for stage in WIND_STAGES:
        stage.run(data_dir, lake)
    calibration_cols = ["wind_regime", "conformal_radius_mw"]
    quantile_cols = [
        "p10_mw",
        "p50_mw",
        "p90_mw",
        "prob_low_generation",
        "forecast_confidence",
    ]
    dispatch_cols = ["risk_class", "dispatch_recommendation", "interval_covered"]
    calibration_df = lake.read(_REGIME.output).select(*KEY, *calibration_cols)
    joined_df = join_one_to_one(
        lake.read(_DISPATCH.output), calibration_df, KEY, ("dispatch", "interval")
    )
    return joined_df.select(
        *KEY,
        FORECAST_SPEED,
        WIND_TARGET,
        *calibration_cols,
        *quantile_cols,
        *dispatch_cols,
    )


def platform_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    job: str | None = None,
) -> DataFrame:
    """Refresh every layer, model and data product in dependency order, and list the outputs.

    If ``job`` is set, only that job runs, using existing upstream outputs. In a full run, a failed
    job's downstream jobs are skipped, the others still run, and ``reports/unfinished_jobs`` records
    the reasons. A job with no usable rows (e.g. too little history to train on) and its downstream
    jobs are listed with 0 rows and a null location, and their previous outputs are left unchanged.
    Any other failure is raised at the end of the run.
    """
    lake = Lake(spark, output_dir)
    if job is None:
        failures = _run_platform(data_dir, lake)
    elif job in PLATFORM_STAGES:
        PLATFORM_STAGES[job].run(data_dir, lake)
        failures = {}
    else:
        raise ValueError(
            f"Unknown job {job!r}; choose from {', '.join(PLATFORM_STAGES)}"
        )

    def summarize_stage(stage: Stage) -> tuple[str, int, str | None]:
        if stage.output in failures:
            return stage.job, 0, None
        return stage.job, lake.count(stage.output), lake.path(stage.output)

    selected_stages = [
        stage for name, stage in PLATFORM_STAGES.items() if job in (None, name)
    ]
    rows = run_concurrently(
        spark, [partial(summarize_stage, stage) for stage in selected_stages]
    )
    return spark.createDataFrame(rows, "job string, row_count long, location string")


def _plan_parallel_chains(lake: Lake) -> list[list[Stage]]:
    """Return the stage chains to run concurrently: one per branch, or fewer if silver is large."""
    row_count = lake.count(SILVER) if lake.has(SILVER) else 0
    if (
        estimate_task_count(lake.spark, row_count)
        <= lake.spark.sparkContext.defaultParallelism
    ):
        return BRANCHES
    return [
        sum(BRANCHES[n::MAX_CONCURRENT_LARGE_BRANCHES], [])
        for n in range(MAX_CONCURRENT_LARGE_BRANCHES)
    ]


def _run_platform(data_dir: str, lake: Lake) -> dict[str, StageFailure]:
    # Read the inputs up front to validate their columns before anything is written.
    read_tables(lake.spark, data_dir, OBSERVATIONS, WEATHER, ASSETS)
    layer_failures = run_in_order(LAYER_STAGES, data_dir, lake, {})
    actions = [
        partial(run_in_order, chain, data_dir, lake, layer_failures)
        for chain in _plan_parallel_chains(lake)
    ]
    failures = reduce(or_, run_concurrently(lake.spark, actions))

    records = [
        (f.job, "failed" if f.error else "stopped", f.reason) for f in failures.values()
    ]
    for record in records:
        log.warning("%s %s: %s", *record)
    report = lake.spark.createDataFrame(
        records, "job string, status string, reason string"
    )
    lake.write_report(UNFINISHED_JOBS, report.coalesce(1))
    for failure in failures.values():
        if failure.error and not isinstance(failure.error, NoUsableRowsError):
            raise failure.error
    return failures
