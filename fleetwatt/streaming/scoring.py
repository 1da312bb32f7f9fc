"""Streaming features and nowcasts, recomputed when late readings change an asset's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from fleetwatt.functions import accuracy
from fleetwatt.models.boosting import BoostedModel
from fleetwatt.models.specs import NOWCAST, BoostingParams
from fleetwatt.operators import features
from fleetwatt.operators.groups import apply_per_group
from fleetwatt.operators.ranking import deduplicate_keep_last, get_top_n_per_group
from fleetwatt.operators.readings import with_event_date, clean_readings
from fleetwatt.plans import training
from fleetwatt.schemas import KEY, MEASURES, OBSERVATIONS, POWER, PREDICTION
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, materialize_measures
from fleetwatt.sources.shards import SHARDED_KEY
from fleetwatt.sources.versioned import DATE, VersionedTable, get_affected_dates
from fleetwatt.streaming.feeds import run_available_now, for_each_batch, replay

RECENT_READINGS = "silver/live_recent_readings"
LATEST_FEATURES = "gold/live_latest_features"
SCORING_HISTORY = "silver/live_scoring_history"
SCORING_DAYS = "silver/live_scoring_days"
LIVE_NOWCASTS = "gold/live_nowcasts"


def stream_latest_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each asset's latest lag and rolling features for online scoring."""
    lake = Lake(spark, output_dir)
    run_available_now(
        build_latest_features_writer(replay(data_dir, OBSERVATIONS, lake), lake)
    )
    return VersionedTable(lake, LATEST_FEATURES).read()


def stream_nowcast_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Score streaming telemetry with the saved nowcast model, training one if none is saved."""
    lake = Lake(spark, output_dir)
    if not training.is_published(lake, NOWCAST):
        training.nowcast_training(spark, data_dir, lake.root, settings)
    run_available_now(build_nowcasts_writer(replay(data_dir, OBSERVATIONS, lake), lake))
    return VersionedTable(lake, LIVE_NOWCASTS).read().drop(DATE)


def build_latest_features_writer(
    observations: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Build a writer that maintains the latest features for each asset.

    Only the last 25 readings per asset are needed as state.
    """
    state_table = VersionedTable(lake, RECENT_READINGS)
    features_table = VersionedTable(lake, LATEST_FEATURES)
    columns = [
        "asset_id",
        "ts",
        POWER,
        *features.CALENDAR_FEATURES,
        *features.HISTORY_FEATURES,
    ]

    def get_recent_readings(df: DataFrame) -> DataFrame:
        readings = deduplicate_keep_last(df, KEY, "reading_id")
        return get_top_n_per_group(
            readings, ["asset_id"], [desc("ts")], features.HISTORY_ROWS + 1
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = (
            batch_df.unionByName(state_table.read())
            if state_table.exists()
            else batch_df
        )
        state_table.replace(
            apply_per_group(combined_df, "asset_id", get_recent_readings),
            position=batch_id,
        )
        latest_df = deduplicate_keep_last(
            features.with_features(state_table.read()), ["asset_id"], "ts"
        )
        is_ready = features.has_features().alias("ready")
        features_table.replace(latest_df.select(*columns, is_ready), position=batch_id)

    return for_each_batch(
        _select_readings(observations), lake, "latest_features", process_batch
    )


def build_nowcasts_writer(observations: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that scores new readings with the saved model, without retraining it.

    Predictions for the 24 readings after each new one are recomputed or deleted. A small table of
    reading counts per asset and day identifies the date partitions that contain the neighbouring
    readings, so each micro-batch can skip the rest of the history.
    """
    model = BoostedModel.load(lake.spark, training.model_path(lake, NOWCAST))
    history_table = VersionedTable(lake, SCORING_HISTORY)
    daily_counts_table = VersionedTable(lake, SCORING_DAYS)
    nowcasts_table = VersionedTable(lake, LIVE_NOWCASTS)

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return deduplicate_keep_last(df, SHARDED_KEY, "reading_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("batch_no", lit(batch_id).cast("long"))
        affected_dates = history_table.merge(updates_df, get_latest_readings, batch_id)
        daily_aggs = [count("*").alias("readings"), F.max("batch_no").alias("batch_no")]
        daily_counts_table.replace(
            history_table.read(affected_dates)
            .groupBy("asset_id", DATE)
            .agg(*daily_aggs),
            affected_dates,
            batch_id,
        )

        in_current_batch = col("batch_no") == batch_id
        updated_assets = (
            daily_counts_table.read(affected_dates)
            .where(in_current_batch)
            .select("asset_id")
        )
        asset_days = (
            daily_counts_table.read()
            .join(updated_assets, "asset_id", "semi")
            .withColumn("has_new", in_current_batch)
        )
        days_to_reprocess = materialize(features.find_days_to_reprocess(asset_days))
        history_df = history_table.read(get_affected_dates(days_to_reprocess)).join(
            days_to_reprocess, ["asset_id", DATE], "semi"
        )
        features_df = features.recompute_affected_features(
            history_df.withColumn("is_new", in_current_batch)
        )
        scored_df = materialize_measures(_score(model, features_df))
        nowcasts_table.upsert(scored_df, col(PREDICTION).isNull(), batch_id)

    return for_each_batch(
        with_event_date(_select_readings(observations)), lake, "nowcasts", process_batch
    )


def _select_readings(observations: DataFrame) -> DataFrame:
    return clean_readings(observations).select(*KEY, "reading_id", *MEASURES)


def _score(model: BoostedModel, features_df: DataFrame) -> DataFrame:
    scored_df = model.predict(features_df, only_where=features.has_features())
    absolute_error = accuracy.absolute_error(POWER, PREDICTION).alias(
        "absolute_error_mw"
    )
    return scored_df.select(*KEY, "reading_id", POWER, PREDICTION, absolute_error, DATE)
