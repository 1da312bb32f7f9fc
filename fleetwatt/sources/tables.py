"""Locate and read the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import MissingInputError
from fleetwatt.schemas import DELIVERIES, Table, require_columns
from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources import files
from fleetwatt.sources.csv_files import read_csv, read_delivery_folder


def locate_table(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return a table's path: ``<name>.parquet``, falling back to ``<name>.csv``.

    Deliveries fall back instead to a ``<name>`` folder of raw delivery files.
    """
    candidates = [
        f"{table.name}.parquet",
        table.name if table is DELIVERIES else f"{table.name}.csv",
    ]
    for name in candidates:
        if files.exists(spark, files.join(data_dir, name)):
            return files.join(data_dir, name)
    raise MissingInputError(
        f"Input table {table.name} is missing: {data_dir} holds neither {' nor '.join(candidates)}"
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. Raise if the table or a column is missing."""
    enable_skew_join_optimization(spark)
    path = locate_table(spark, data_dir, table)
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
        require_columns(df, table.columns, table.name)
        return df.to(table.schema)
    if table is DELIVERIES:
        return read_delivery_folder(spark, path)
    return read_csv(spark, path, table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]
