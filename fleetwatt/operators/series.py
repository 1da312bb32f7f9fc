"""Skew-aware window operations over each asset's time series.

A skewed asset's series is split into slices. Each slice is padded with copies of the neighbouring
rows its window frames need, and this overlap is dropped afterwards. ``with_series_window_columns``
runs the whole process; its steps are public for operators that run several windows on one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    equal_null,
    explode,
    lag,
    lit,
    unix_micros,
)

from fleetwatt.functions import utc
from fleetwatt.operators.ranking import get_top_n_per_group
from fleetwatt.operators.slicing import SLICE, Slicing, plan_slices

_SLICE_KEY = ["asset_id", SLICE]
_IS_OVERLAP = "_borrowed"


def plan_series_slices(df: DataFrame) -> Slicing | None:
    """Plan time-range slices for skewed assets, if there are any. Keys must be non-null."""
    return plan_slices(df, ["asset_id"], unix_micros("ts"))


def with_series_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    max_offset: int,
    precedence: Column | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add window columns as if each asset's rows were one partition ordered by ``ts``.

    :param df: input that is cheap to scan, with non-null ``asset_id`` and ``ts``.
    :param build_columns: builds the new columns from the series' window spec.
    :param max_offset: maximum number of rows the columns look back (negative) or ahead (positive).
    :param precedence: sort order for deduplicating keys; the first row is kept. Deduplication
        reuses the shuffle and sort that the window already requires.
    :param slicing: a precomputed slicing plan, if available.
    """
    slicing = slicing or plan_series_slices(df)
    window = series_window(slicing)
    df = split_into_slices(df, slicing, max_offset, precedence)
    if precedence is not None:
        is_duplicate = equal_null(
            lag("ts").over(window.orderBy("ts", precedence)), "ts"
        )
        df = (
            df.withColumn("_repeats", is_duplicate)
            .where(~col("_repeats"))
            .drop("_repeats")
        )
    return drop_slice_overlap(df.withColumns(build_columns(window)), slicing)


def series_window(slicing: Slicing | None = None) -> WindowSpec:
    """Return a window ordered by ``ts`` and partitioned by asset, and also by slice if sliced."""
    return Window.partitionBy(*(_SLICE_KEY if slicing else ["asset_id"])).orderBy("ts")


def split_into_slices(
    df: DataFrame,
    slicing: Slicing | None,
    max_offset: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Assign each row to a slice, and add overlap rows for window frames up to ``max_offset``."""
    if slicing is None:
        return df

    def deduplicate(readings: DataFrame) -> DataFrame:
        if precedence is None:
            return readings
        return get_top_n_per_group(readings, [*_SLICE_KEY, "ts"], [precedence], 1)

    sliced = slicing.assign(df).withColumn(_IS_OVERLAP, lit(False))
    if slicing.has_heavy_ties:
        # Duplicates of a reading can't be split across slices, so deduplicate before any shuffle.
        sliced = deduplicate(sliced)
    if not max_offset:
        return sliced
    edges = deduplicate(
        _get_slice_boundary_rows(sliced.where(slicing.is_heavy), max_offset)
    )
    return sliced.unionByName(_replicate_boundary_rows(edges, max_offset))


def drop_slice_overlap(df: DataFrame, slicing: Slicing | None) -> DataFrame:
    """Drop the overlap rows and helper columns added by ``split_into_slices``."""
    return df.where(~col(_IS_OVERLAP)).drop(SLICE, _IS_OVERLAP) if slicing else df


def with_run_id(
    spans: DataFrame, start: Column, end: Column, max_step: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``run`` ID shared by an asset's consecutive spans at most ``max_step`` apart.

    Spans must not overlap, and runs are numbered separately for each ``by`` group.
    The window covers a whole asset, so aggregate to one row per clock hour first. Partition
    size is then bounded by the time range, regardless of reporting frequency.
    """
    window = Window.partitionBy("asset_id", *by).orderBy(start)
    is_run_start = start - lag(end).over(window) > max_step
    flagged = spans.withColumn("_begins_run", is_run_start)
    return flagged.withColumn("run", count_if("_begins_run").over(window)).drop(
        "_begins_run"
    )


def hour_span_aggregates(hour_col: str) -> list[Column]:
    """Return ``first_hour``, ``last_hour`` and ``hour_count`` aggregates over epoch hours."""
    return [
        utc.epoch_hour_to_timestamp(F.min(hour_col)).alias("first_hour"),
        utc.epoch_hour_to_timestamp(F.max(hour_col)).alias("last_hour"),
        count("*").alias("hour_count"),
    ]


def _get_slice_boundary_rows(sliced: DataFrame, max_offset: int) -> DataFrame:
    """Return each slice's rows at timestamps that other slices' window frames can include."""
    window = Window.partitionBy(*_SLICE_KEY).orderBy(
        desc("ts") if max_offset < 0 else asc("ts")
    )
    ranked = sliced.withColumn("_depth", dense_rank().over(window))
    return ranked.where(col("_depth") <= abs(max_offset)).drop("_depth")


def _replicate_boundary_rows(edges: DataFrame, max_offset: int) -> DataFrame:
    """Copy each boundary row to every other slice that needs it (several if slices are short)."""
    window = (
        Window.partitionBy("asset_id")
        .orderBy("ts")
        .rowsBetween(*sorted((0, -max_offset)))
    )
    with_targets = edges.withColumn("_readers", collect_set(SLICE).over(window))
    copies = with_targets.withColumn(
        SLICE, explode(array_remove("_readers", col(SLICE)))
    )
    return copies.withColumn(_IS_OVERLAP, lit(True)).drop("_readers")
