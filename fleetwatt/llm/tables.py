"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import MissingInputError
from fleetwatt.schemas import require_columns
from fleetwatt.sources import files

# Required columns for each table, with the id column first.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}

_BYTES_PER_TASK = 2 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, raising if it or a required column is missing.

    A single file small enough to be one row group is repartitioned to avoid running as one task.
    """
    path = files.join(data_dir, f"{table}.parquet")
    if not files.exists(spark, path):
        raise MissingInputError(f"Input table {table} is missing: there is no {path}")
    df = spark.read.parquet(path)
    require_columns(df, REQUIRED_COLUMNS[table], table)
    size_bytes = (
        files.get_size_bytes(spark, path) if files.count_input_files(df) == 1 else 0
    )
    if _BYTES_PER_TASK < size_bytes <= _ROW_GROUP_BYTES:
        num_partitions = min(
            size_bytes // _BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions, REQUIRED_COLUMNS[table][0])
    return df
