"""Incremental table refreshes that rewrite only the date partitions affected by new data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    equal_null,
    greatest,
    lit,
    unix_micros,
    when,
)

from fleetwatt.functions import utc
from fleetwatt.operators import features
from fleetwatt.operators.ranking import deduplicate_keep_last
from fleetwatt.operators.readings import (
    with_event_date,
    clean_readings,
    get_latest_readings,
)
from fleetwatt.operators.rollups import aggregate_by_asset_type
from fleetwatt.plans.ingestion import load_valid_records
from fleetwatt.schemas import DELIVERIES, KEY, MEASURES, OBSERVATIONS, POWER
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.shards import SHARDED_KEY
from fleetwatt.sources.tables import read_table, read_tables
from fleetwatt.sources.versioned import DATE, VersionedTable, get_affected_dates

MERGED_SILVER = "silver/merged_observations"
INCREMENTAL_SILVER = "silver/incremental_observations"
INCREMENTAL_GOLD = "gold/incremental_asset_hourly"
INCREMENTAL_FEATURES = "silver/incremental_features"
REPORTED_HOURS = "silver/incremental_reported_hours"


def silver_upsert_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered CSV files into silver, updating corrected readings and inserting new hours.

    If the silver table does not exist, it is initialized from the raw telemetry.
    """
    observations, deliveries = read_tables(spark, data_dir, OBSERVATIONS, DELIVERIES)
    lake = Lake(spark, output_dir)
    silver = VersionedTable(lake, MERGED_SILVER)
    if not silver.exists():
        lineage_columns = {"outcome": lit("kept"), "file_id": lit(None).cast("long")}
        initial_df = (
            get_latest_readings(observations)
            .select(*KEY, *MEASURES)
            .withColumns(lineage_columns)
        )
        silver.replace(with_event_date(initial_df))
    merge_deliveries(deliveries, lake)
    return silver.read().drop(DATE)


def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Refresh the gold rollup incrementally, in ``runs`` batches of equal arrival-time ranges."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    lake = Lake(spark, output_dir)
    first_arrival, last_arrival = _get_arrival_time_range(observations)
    for run in range(1, runs + 1):
        refresh_gold(
            observations,
            lake,
            first_arrival + (last_arrival - first_arrival) * run // runs,
        )
    return VersionedTable(lake, INCREMENTAL_GOLD).read().drop(DATE)


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_hours: int = 168,
) -> DataFrame:
    """Upsert or delete the feature rows affected by recently received data and return the changes.

    If the feature table does not exist, it is first backfilled from the earlier data. If its
    watermark is older than ``recent_hours``, the refresh resumes from that watermark.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    lake = Lake(spark, output_dir)
    feature_table = VersionedTable(lake, INCREMENTAL_FEATURES)
    hours_table = VersionedTable(lake, REPORTED_HOURS)
    tables_exist = feature_table.exists() and hours_table.exists()
    unprocessed = (
        observations.where(_arrived_after(feature_table.position() - 1))
        if tables_exist
        else observations
    )
    high_watermark = max(
        _get_arrival_time_range(unprocessed)[1], feature_table.position() or 0
    )
    since = high_watermark - recent_hours * utc.HOUR_MICROS
    if not tables_exist:
        history = observations.where(~_arrived_after(since))
        hours_table.replace(
            features.compute_reported_hour_masks(history), position=since
        )
        feature_table.replace(
            with_event_date(features.build_complete_features(history)), position=since
        )

    since = min(since, feature_table.position(), hours_table.position())
    new_hours = materialize(
        features.compute_reported_hour_masks(observations.where(_arrived_after(since)))
    )
    hours_table.merge(
        new_hours, features.combine_hours, high_watermark, keys=["asset_id", DATE]
    )
    changes = materialize(
        compute_feature_changes(observations, since, hours_table.read(), new_hours)
    )
    feature_table.upsert(
        changes, delete_where=~features.has_features(), position=high_watermark
    )
    action = when(features.has_features(), "upsert").otherwise("delete")
    return changes.select(
        *KEY, action.alias("action"), POWER, *features.HISTORY_FEATURES
    )


@scratch_scope()
def merge_deliveries(deliveries: DataFrame, lake: Lake) -> None:
    """Upsert the records of valid files into the silver table in a single commit.

    A record never overwrites one from a later file, so files can be merged again and in any order.
    """
    silver = VersionedTable(lake, MERGED_SILVER)
    records = with_event_date(load_valid_records(deliveries, lake))
    dates = get_affected_dates(records)
    updates = deduplicate_keep_last(records, KEY, "file_id", "record_no").alias("new")
    joined = silver.read(dates).alias("old").join(updates, KEY, "full")

    use_new_record = col("new.file_id") >= coalesce("old.file_id", "new.file_id")
    outcome = (
        when(col("old.outcome").isNull(), "inserted")
        .when(use_new_record & ~equal_null("new.file_id", "old.file_id"), "updated")
        .otherwise(col("old.outcome"))
    )
    measures = [
        when(use_new_record, col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for name in MEASURES
    ]
    file_id = greatest("new.file_id", "old.file_id").alias("file_id")
    silver.replace(
        with_event_date(
            joined.select(*KEY, *measures, outcome.alias("outcome"), file_id)
        ),
        dates,
    )


def refresh_gold(observations: DataFrame, lake: Lake, high_watermark: int) -> None:
    """Load the rows received since the last run, through ``high_watermark`` (epoch microseconds).

    The gold commit stores the watermark and happens last, so a run that fails before it can
    safely be retried.
    """
    silver = VersionedTable(lake, INCREMENTAL_SILVER)
    gold = VersionedTable(lake, INCREMENTAL_GOLD)
    batch = observations.where(
        col("received_at") <= utc.timestamp_literal(high_watermark)
    )
    if gold.exists():
        batch = batch.where(col("received_at") > utc.timestamp_literal(gold.position()))
    changes = with_event_date(
        clean_readings(batch).select(*KEY, "reading_id", *MEASURES)
    )
    dates = silver.merge(
        changes,
        lambda df: deduplicate_keep_last(df, SHARDED_KEY, "reading_id"),
        high_watermark,
    )
    gold.replace(
        with_event_date(aggregate_by_asset_type(silver.read(dates))),
        dates,
        high_watermark,
    )


def compute_feature_changes(
    observations: DataFrame, since: int, hours: DataFrame, new_hours: DataFrame
) -> DataFrame:
    """Recompute the feature rows, complete or not, affected by data received after ``since``.

    ``hours`` and ``new_hours`` are the output of ``compute_reported_hour_masks`` for all data and
    for the new data, respectively. They are used to prune the telemetry scan to the relevant dates.
    """
    join_keys = ["asset_id", DATE]
    asset_days = (
        hours.join(new_hours, "asset_id", "semi")
        .join(
            new_hours.select(*join_keys, lit(True).alias("has_new")), join_keys, "left"
        )
        .withColumn("readings", bit_count("hours"))
    )
    days_to_reprocess = materialize(features.find_days_to_reprocess(asset_days))
    candidate_readings = clean_readings(
        observations.where(utc.is_on_dates(get_affected_dates(days_to_reprocess)))
    )
    input_readings = with_event_date(candidate_readings).join(
        days_to_reprocess, join_keys, "semi"
    )
    recomputed = features.recompute_affected_features(
        input_readings.withColumn("is_new", _arrived_after(since))
    )
    return recomputed.select(*features.FEATURE_COLUMNS, DATE)


def _arrived_after(epoch_micros: int) -> Column:
    return col("received_at") > utc.timestamp_literal(epoch_micros)


def _get_arrival_time_range(observations: DataFrame) -> tuple[int, int]:
    """Return the min and max ``received_at`` in epoch microseconds, or (0, 0) for empty input."""
    received_micros = unix_micros("received_at")
    first_arrival, last_arrival = observations.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    return first_arrival or 0, last_arrival or 0
