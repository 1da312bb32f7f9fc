"""Shard rows so that one shuffle serves both a merge by key and a date-partitioned write."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, unix_micros, xxhash64

from fleetwatt.functions.utc import HOUR_MICROS
from fleetwatt.schemas import KEY
from fleetwatt.session import estimate_task_count

DATE = "event_date"
SHARD = "_shard"
# Grouping sharded rows by these columns needs no additional shuffle.
SHARDED_KEY = [*KEY, SHARD]

_MIN_SHARD_ROWS = 10_000


def count_rows_by_date(df: DataFrame) -> dict[date, int]:
    """Return the row count for each event date."""
    return dict(df.groupBy(DATE).count().collect())


def repartition_by_shard(
    df: DataFrame, row_counts: Mapping[date, int], keys: Sequence[str] = KEY
) -> DataFrame:
    """Add a ``SHARD`` column and repartition by it, given approximate row counts per date.

    Dates map to consecutive row ranges, which are split into equal-sized shards, so each task
    writes few files and holds a bounded number of rows. Within a date, rows are assigned by key
    hash. Timestamps are hashed modulo one hour, which colocates an hourly asset's rows for the day
    for better compression and spreads a high-frequency asset across shards.
    """
    if not row_counts:
        return df.withColumn(SHARD, lit(0))
    days = sorted(row_counts)
    *offsets, total_rows = accumulate((row_counts[day] for day in days), initial=0)
    num_shards = min(
        estimate_task_count(df.sparkSession, total_rows),
        math.ceil(total_rows / _MIN_SHARD_ROWS),
    )
    range_entries = [
        f"DATE'{day}', array({offset}L, {row_counts[day]}L)"
        for day, offset in zip(days, offsets)
    ]
    row_range = expr(f"map({', '.join(range_entries)})")[col(DATE)]
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    hash_cols = [
        pmod(unix_micros(key), HOUR_MICROS) if key in timestamp_cols else key
        for key in keys
    ]
    position = row_range[0] + pmod(xxhash64(*hash_cols), row_range[1])
    shard_id = floor(position / math.ceil(total_rows / num_shards)).cast("int")
    return df.withColumn(SHARD, shard_id).repartitionById(num_shards, SHARD)
