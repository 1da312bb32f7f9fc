"""Top-k reports and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
)

from fleetwatt.functions import ColumnOrName, as_column


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per group. ``rank`` optionally names a 1-based rank column.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("_rank", row_number).where(col("_rank") <= n)
    return top_df.withColumnRenamed("_rank", rank) if rank else top_df.drop("_rank")


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    """Keep the earliest row per key, ordered by ``arrival``. Null keys are treated as equal."""
    return get_top_n_per_group(df, keys, [asc(arrival)], 1)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], *arrival: str
) -> DataFrame:
    """Keep the latest row per key, ordered by ``arrival``. Null keys are treated as equal."""
    return get_top_n_per_group(df, keys, [desc(name) for name in arrival], 1)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number in ascending order. Use only on small, fixed-size results."""
    sort_key = struct(
        *[as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    )
    entries = collect_list(struct(sort_key, struct(*df.columns).alias("row")))
    indexed_df = df.agg(sort_array(entries).alias("entries")).select(
        posexplode("entries")
    )
    return indexed_df.select((col("pos") + 1).alias(output_col), "col.row.*")
