"""Shared helpers for building reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    stack,
    struct,
)

from fleetwatt.errors import NoUsableRowsError

ALL = "ALL"


def with_overall_scope(
    df: DataFrame, key: str = "asset_id", scope: str = "asset"
) -> DataFrame:
    """Emit each row twice: with its own key, and in scope ``overall`` with the key ``ALL``.

    Grouping by ``scope`` and the key then computes overall and per-key metrics in a single pass,
    and avoids a collision with an asset that happens to be named ALL.
    """
    scopes = stack(lit(2), lit(scope), col(key), lit("overall"), lit(ALL))
    return df.select(
        scopes.alias("scope", key), *[name for name in df.columns if name != key]
    )


def with_pooled_group(df: DataFrame, key: str) -> DataFrame:
    """Emit each row with the key ``ALL``, and also with its own key if that is not null."""
    exploded_key = explode(array(col(key), lit(ALL)))
    return df.withColumn(key, exploded_key).where(col(key).isNotNull())


def round_doubles(df: DataFrame, **decimals: int) -> DataFrame:
    """Round every double column to 3 decimal places, unless overridden by name in ``decimals``."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.round(name, decimals.get(name, 3)) for name in double_columns}
    )


def nest_records(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Collect each group's rows into an array of structs, sorted by the first non-key column.

    Use only for fixed-size groups, such as a top ten or the hours of the day.
    """
    record = struct(*[column for column in df.columns if column not in keys])
    return df.groupBy(*keys).agg(sort_array(collect_list(record)).alias(output_col))


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``NoUsableRowsError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise NoUsableRowsError(message)
    return df
