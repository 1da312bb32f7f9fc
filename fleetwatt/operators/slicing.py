"""Range partitioning of skewed groups into slices, so that no task has to sort a whole group.

Lags, ranks and running totals need a group's rows in order, and a window partitioned by the group
sends them all to one task. One farm may hold a third of a table, so ordered operators first plan a
``Slicing``: they detect the few skewed (heavy) groups and split them by sort key into ranges of
similar size. Windows then run per slice, and each operator handles slice boundaries itself. The
split points only affect how work is distributed; they never change a result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from fleetwatt.functions import ColumnOrName, as_column
from fleetwatt.session import get_shuffle_parallelism

SLICE = "_slice"
SMALL_GROUP_SETTING = "spark.fleetwatt.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 100_000

# The skew threshold is a quarter of the average rows per task, and slices are a quarter of that.
_GROUPS_PER_TASK = 4
_PIECES_PER_GROUP = 4
_MAX_PIECES = 20_000
_SAMPLES_PER_PIECE = 200


@dataclass(frozen=True)
class Slicing:
    """A predicate for skewed groups, and their split points on the sort key ``position``."""

    position: Column
    is_heavy: Column
    cuts: tuple[float, ...]

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows tied on one sort key value, which can't be split, would fill a slice."""
        return len(set(self.cuts)) < len(self.cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, which is non-decreasing in a group's order and 0 for non-skewed groups."""
        splits = [-math.inf, *sorted(set(self.cuts or [0.0])), math.inf]
        position = when(self.is_heavy, self.position.cast("double")).otherwise(
            -math.inf
        )
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed = bucketizer.transform(df.withColumn("_position", position))
        return bucketed.select(*df.columns, col("_bucket").cast("int").alias(SLICE))


@dataclass(frozen=True)
class Skew:
    """A predicate for skewed groups, their total row count, and the number of tasks they need."""

    is_heavy: Column
    heavy_rows: int
    pieces: int

    def cut(self, df: DataFrame, position: ColumnOrName) -> Slicing:
        """Compute split points for the skewed groups on a finite, non-null numeric sort key.

        As in range partitioning, split points come from a sample whose size is independent of
        the input size. Sampling only sets the boundaries; every row is still processed.
        """
        position = as_column(position)
        fraction = min(1.0, _SAMPLES_PER_PIECE * self.pieces / self.heavy_rows)
        positions = df.where(self.is_heavy).select(
            position.cast("double").alias("position")
        )
        levels = [i / self.pieces for i in range(1, self.pieces)]
        splits = positions.sample(fraction, seed=0).approxQuantile(
            "position", levels, 0.1 / self.pieces
        )
        return Slicing(position, self.is_heavy, tuple(splits))


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split across tasks."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def detect_skew(df: DataFrame, keys: Sequence[str]) -> Skew | None:
    """Detect groups that are too large for one task, or return ``None`` if there are none."""
    return profile_group_sizes(df, keys)[1]


def profile_group_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, Skew | None]:
    """Return the row count of non-skewed groups, and a ``Skew`` for the skewed ones, if any.

    This makes one pass over the key columns, so the input should be cheap to scan. The result
    collected to the driver is bounded by the shuffle partition count, regardless of input size:
    fewer than ``max_groups`` groups can each hold more than ``1 / max_groups`` of the rows.
    """
    # Leave a single key unhashed so that Parquet predicate pushdown can skip other groups' rows.
    group_key = col(keys[0]) if len(keys) == 1 else xxhash64(lit(0), *keys)
    max_groups = _GROUPS_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    min_threshold = small_group_rows(df.sparkSession)

    aggregates = [count("*").alias("size"), grouping("group").alias("is_total")]
    group_sizes = df.select(group_key.alias("group")).rollup("group").agg(*aggregates)
    candidates = group_sizes.where(
        (col("size") > min_threshold) | (col("is_total") == 1)
    )
    largest_groups = candidates.orderBy(desc("size"), "group").take(max_groups + 1)
    total_rows = sum(row.size for row in largest_groups if row.is_total)
    threshold = max(min_threshold, total_rows / max_groups)
    heavy_sizes = {
        row.group: row.size
        for row in largest_groups
        if row.size > threshold and not row.is_total
    }
    if not heavy_sizes:
        return total_rows, None
    heavy_rows = sum(heavy_sizes.values())
    num_slices = min(math.ceil(_PIECES_PER_GROUP * heavy_rows / threshold), _MAX_PIECES)
    is_heavy = group_key.isNotNull() & group_key.isin(
        [key for key in heavy_sizes if key is not None]
    )
    skew = Skew(
        is_heavy | group_key.isNull() if None in heavy_sizes else is_heavy,
        heavy_rows,
        num_slices,
    )
    return total_rows - heavy_rows, skew


def plan_slices(
    df: DataFrame, keys: Sequence[str], position: ColumnOrName
) -> Slicing | None:
    """Plan slices for skewed groups, if there are any, on a finite, non-null numeric sort key."""
    skew = detect_skew(df, keys)
    return skew.cut(df, position) if skew else None


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    totals: Mapping[str, str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add running totals per group; ``totals`` maps output columns to their source columns.

    Each slice is summed independently, then offset by the total of the preceding slices.
    """
    slicing = plan_slices(df, keys, position)
    sliced = slicing.assign(df) if slicing else df.withColumn(SLICE, lit(0))
    slice_keys = [*keys, SLICE]
    window = Window.partitionBy(*slice_keys).orderBy(position, *tiebreakers)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = sliced.withColumns(
        {name: F.sum(source).over(window) for name, source in totals.items()}
    )
    if slicing is None:
        return summed.drop(SLICE)

    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.where(slicing.is_heavy)
        .groupBy(*slice_keys)
        .agg(*[F.sum(source).alias(name) for name, source in totals.items()])
        .select(
            *slice_keys,
            *[F.sum(name).over(preceding).alias(f"_start_{name}") for name in totals],
        )
    )
    return summed.join(offsets, slice_keys, "left").select(
        *df.columns,
        *[(col(name) + zeroifnull(f"_start_{name}")).alias(name) for name in totals],
    )
