"""Skew-aware exact order statistics, medians and aggregates per group.

Most groups are light and fit in one task. They are shuffled once, and each statistic is a window
function that reuses that partitioning. The few heavy (skewed) groups are never shuffled into a
single partition: they are aggregated in parallel, and the small results are joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    col,
    lit,
    row_number,
    when,
)

from fleetwatt.functions import ColumnOrName, as_column
from fleetwatt.functions.numeric import all_present, ceil_fraction, floor_fraction
from fleetwatt.operators.reporting import ALL, with_pooled_group
from fleetwatt.operators.slicing import SLICE, Skew, profile_group_sizes
from fleetwatt.session import estimate_task_count
from fleetwatt.sources.scratch import materialize

# Maps the number of values in a group to the 1-based rank to select.
Rank = Callable[[Column], Column]
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewAwareGroups:
    """A DataFrame split into ``light`` groups, partitioned by key, and any skewed ``heavy`` groups.

    The ``with_*`` methods add group statistics to each row and rescan ``heavy`` on every call.
    Their ``by`` argument adds grouping columns, such as wind regime or date. Rows with a null in
    any of those columns get null statistics.
    """

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    skew: Skew | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> SkewAwareGroups:
        """Split ``df`` into light and heavy groups. It must be cheap to scan, with non-null keys.

        The partition count scales with the light row count to keep per-task memory bounded.
        If the data fits in one wave of tasks, Spark chooses the partition count.
        """
        spark = df.sparkSession
        light_row_count, skew = profile_group_sizes(df, keys)
        num_tasks = estimate_task_count(spark, light_row_count)
        repartition_args = (
            (num_tasks, *keys)
            if num_tasks > spark.sparkContext.defaultParallelism
            else keys
        )
        if skew is None:
            return cls(keys, df.repartition(*repartition_args))
        light = df.where(~skew.is_heavy).repartition(*repartition_args)
        return cls(keys, light, df.where(skew.is_heavy), skew)

    def rows(self) -> DataFrame:
        """Union the light and heavy parts into one DataFrame."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def transform(self, func: Step, for_heavy: Step | None = None) -> SkewAwareGroups:
        """Apply ``func`` to both parts, or the equivalent ``for_heavy`` to heavy rows if given."""
        heavy = None if self.heavy is None else (for_heavy or func)(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy)

    def store_heavy(self) -> SkewAwareGroups:
        """Materialize the heavy part so that later scans don't recompute its lineage."""
        return self.transform(lambda df: df, for_heavy=materialize)

    def where(self, condition: Column) -> SkewAwareGroups:
        """Keep the rows that meet the condition."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, columns: dict[str, Column]) -> SkewAwareGroups:
        """Add columns whose expressions depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def with_totals(
        self, aggregates: Mapping[str, Column], by: Sequence[str] = ()
    ) -> SkewAwareGroups:
        """Add a column for each aggregate function."""
        keys = [*self.keys, *by]

        def add_via_window(df: DataFrame) -> DataFrame:
            return _with_window_aggregates(df, keys, aggregates)

        def add_via_join(df: DataFrame) -> DataFrame:
            totals = (
                df.groupBy(*keys).agg(*aggregates.values()).toDF(*keys, *aggregates)
            )
            return df.join(materialize(totals), keys, "left")

        return self.transform(add_via_window, for_heavy=add_via_join)

    def with_ranked(
        self, value: ColumnOrName, ranks: Mapping[str, Rank], by: Sequence[str] = ()
    ) -> SkewAwareGroups:
        """Add a column with the group's value at each rank, as defined by ``order_statistics``."""
        keys = [*self.keys, *by]

        def add_via_window(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(asc_nulls_last("_value"))
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            ranked = df.withColumn("_value", as_column(value)).withColumns(
                {
                    "_rank": row_number().over(window),
                    "_count": F.count("_value").over(full_window),
                }
            )
            aggregates = {
                name: F.max(when(col("_rank") == rank(col("_count")), col("_value")))
                for name, rank in ranks.items()
            }
            return _with_window_aggregates(ranked, keys, aggregates).drop(
                "_value", "_rank", "_count"
            )

        def add_via_join(df: DataFrame) -> DataFrame:
            stats = _select_skewed_values_at_ranks(
                _select_non_null_values(df, keys, value), keys, ranks, self.skew
            )
            return df.join(materialize(stats.drop("value_count")), keys, "left")

        return self.transform(add_via_window, for_heavy=add_via_join)

    def with_ranked_within_and_across(
        self,
        value: ColumnOrName,
        rank: Rank,
        by: str,
        subgroup_col: str,
        overall_col: str,
    ) -> SkewAwareGroups:
        """Add the value at ``rank`` for the row's subgroup and full group, in one counting pass."""
        light = replace(self, heavy=None).with_ranked(value, {overall_col: rank})
        light = light.with_ranked(value, {subgroup_col: rank}, [by])
        if self.heavy is None:
            return light
        keys = [*self.keys, by]
        values = _select_non_null_values(with_pooled_group(self.heavy, by), keys, value)
        stats = materialize(
            _select_skewed_values_at_ranks(
                values, keys, {subgroup_col: rank}, self.skew
            )
        )
        overall_stats = stats.where(col(by) == ALL).select(
            *self.keys, col(subgroup_col).alias(overall_col)
        )
        heavy = self.heavy.join(overall_stats, list(self.keys), "left")
        return replace(light, heavy=heavy.join(stats.drop("value_count"), keys, "left"))

    def with_median(
        self, value: ColumnOrName, name: str, by: Sequence[str] = ()
    ) -> SkewAwareGroups:
        """Add the exact median, which is the mean of the middle two values for an even count."""
        median_ranks = {
            "_low": lambda n: ceil_fraction(n, 0.5),
            "_high": lambda n: floor_fraction(n, 0.5) + 1,
        }
        median = (col("_low") + col("_high")) / 2
        ranked = self.with_ranked(value, median_ranks, by)
        return ranked.transform(
            lambda df: df.withColumn(name, median).drop(*median_ranks)
        )

    def summarize(self, *aggregates: Column, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per group with its keys and aggregates."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *by).agg(*aggregates)
        ).rows()

    def order_statistics(
        self, value: ColumnOrName, ranks: Mapping[str, Rank], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per group with ``value_count`` and the k-th smallest value for each rank.

        Duplicates count separately and nulls are ignored. Groups with no non-null values are
        omitted, and an out-of-range rank yields null.
        """
        keys = [*self.keys, *by]
        stats = self.transform(
            lambda df: _select_non_null_values(df, keys, value)
        ).transform(
            lambda values: _select_values_at_ranks(
                values.withColumn("_weight", lit(1)), keys, ranks
            ),
            for_heavy=lambda values: _select_skewed_values_at_ranks(
                values, keys, ranks, self.skew
            ),
        )
        return stats.rows()


def apply_per_group(df: DataFrame, key: str, func: Step) -> DataFrame:
    """Apply a transformation that processes each key independently, minimizing shuffles.

    Grouping by asset and timestamp and then by asset would shuffle all rows twice, since the first
    shuffle spreads each asset across partitions. Repartitioning by asset first satisfies both
    groupings. Heavy groups skip this and rely on the transformation's shuffles to distribute them.
    """
    return SkewAwareGroups.of(df, key).transform(func).rows()


def _with_window_aggregates(
    df: DataFrame, keys: list[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    has_keys = all_present(keys)
    return df.withColumns(
        {
            name: when(has_keys, aggregate.over(window))
            for name, aggregate in aggregates.items()
        }
    )


def _select_non_null_values(
    df: DataFrame, keys: list[str], value: ColumnOrName
) -> DataFrame:
    values = df.select(*keys, as_column(value).alias("_value"))
    return values.where(all_present(values.columns))


def _select_values_at_ranks(
    weighted_values: DataFrame, keys: list[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Select each group's value at each requested rank, using cumulative weights as rank ranges."""
    window = Window.partitionBy(*keys).orderBy("_value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = weighted_values.withColumns(
        {
            "value_count": F.sum("_weight").over(full_window),
            "_last": F.sum("_weight").over(cumulative_window),
        }
    )
    count = col("value_count")
    value = col("_value")
    last_rank = col("_last")
    first_rank = last_rank - col("_weight") + 1
    aggregates = [
        F.max(when(rank(count).between(first_rank, last_rank), value))
        for rank in ranks.values()
    ]
    return (
        ranked.groupBy(*keys, count).agg(*aggregates).toDF(*keys, "value_count", *ranks)
    )


def _select_skewed_values_at_ranks(
    values: DataFrame, keys: list[str], ranks: Mapping[str, Rank], skew: Skew
) -> DataFrame:
    """Apply ``_select_values_at_ranks`` to groups too large to sort, using aggregated counts.

    Values are bucketed into range slices, and the slice counts locate the slice holding each rank.
    Only those slices are counted per distinct value; every other slice becomes one weighted row.
    """
    sliced = skew.cut(values, "_value").assign(values)
    weight = F.count("*").alias("_weight")
    slice_counts = sliced.groupBy(*keys, col(SLICE).alias("_value")).agg(weight)
    target_slices = _select_values_at_ranks(slice_counts, keys, ranks).select(
        *keys, array(*ranks).alias("_wanted")
    )

    candidate_value = when(array_contains("_wanted", col(SLICE)), col("_value"))
    weighted_values = (
        sliced.join(materialize(target_slices), keys)
        .groupBy(*keys, SLICE, candidate_value)
        .agg(F.min("_value").alias("_value"), weight)
    )
    return _select_values_at_ranks(weighted_values, keys, ranks)
