"""Read CSV files into declared schemas by header name, and write them losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
    substring_index,
    timestamp_millis,
    unix_micros,
    xxhash64,
)

from fleetwatt.functions.parsing import parse_as
from fleetwatt.operators.slicing import with_running_totals
from fleetwatt.schemas import Table, require_columns
from fleetwatt.sources import files
from fleetwatt.sources.scratch import materialize

TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def header_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return "timestamp" if column == "ts" else column


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header, that round-trip via ``read_csv``."""
    renamed_df = df.toDF(*map(header_name, df.columns))
    renamed_df.write.mode("overwrite").options(**_DIALECT, **TIMESTAMP_OPTIONS).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file, or a directory of files with the same layout, into a table's declared schema.

    Columns are matched by name and extra columns are ignored. Missing ingestion metadata columns
    are derived from file metadata: arrival order follows modification time, file path and line,
    and each file is one batch with its modification time as ``received_at``.
    """
    raw_df = spark.read.options(
        **_DIALECT,
        enforceSchema=False,
        # Any non-default null marker distinguishes a quoted empty string from a null.
        nullValue="\0",
        # Multiline parsing makes a file unsplittable, which is harmless if Spark wrote it.
        multiLine=files.is_complete(spark, path),
    ).csv(path)
    metadata_cols = {
        table.arrival: "_row_no",
        "batch_id": "_batch",
        "received_at": "_modified",
    }
    required_cols = [
        header_name(name) for name in table.columns if name not in metadata_cols
    ]
    require_columns(raw_df, required_cols, path)

    present_cols = [
        name for name in table.columns if header_name(name) in raw_df.columns
    ]
    typed_cols = [
        parse_as(header_name(name), table.columns[name]).alias(name)
        for name in present_cols
    ]
    if len(present_cols) == len(table.columns):
        return raw_df.select(*typed_cols)
    with_metadata_df = raw_df.select(
        *typed_cols,
        col("_metadata.file_modification_time").alias("_modified"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias("_scan_id"),
    )
    numbered_df = _number_in_file_order(materialize(with_metadata_df)).withColumn(
        "_batch", xxhash64("_path")
    )
    derived_cols = {
        name: col(metadata_cols[name])
        for name in table.columns
        if name not in present_cols
    }
    return numbered_df.withColumns(derived_cols).select(*table.columns)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.csv`` files recursively, one row per file, numbered by modification time and path."""
    reader = spark.read.format("binaryFile")
    files_df = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(
        folder
    )
    deliveries = files_df.select(
        col("path").alias("_path"),
        col("modificationTime").alias("_modified"),
        col("content").cast("string").alias("csv_text"),
    )
    if files.count_input_files(files_df) > files_df.count():
        deliveries = deliveries.unionByName(_find_empty_files(files_df))
    sizes = deliveries.select("_modified", "_path", lit(1).alias("_size"))
    file_ids = _with_cumulative_size(sizes, "_path").select(
        "_path", col("_through").alias("file_id")
    )
    return deliveries.join(file_ids, "_path").select(
        "file_id",
        substring_index("_path", "/", -1).alias("file_name"),
        col("_modified").alias("received_at"),
        "csv_text",
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but produces no rows for."""
    spark = files_df.sparkSession
    input_uris = spark.createDataFrame(files_df.inputFiles(), "string")
    skipped_uris = input_uris.subtract(files_df.select(input_file_name())).collect()
    statuses = [files.get_file_status(spark, uri) for (uri,) in skipped_uris]
    return spark.createDataFrame(statuses, "_path string, millis long").select(
        "_path",
        timestamp_millis("millis").alias("_modified"),
        lit("").alias("csv_text"),
    )


def _number_in_file_order(df: DataFrame) -> DataFrame:
    """Add ``_row_no`` in file order. Scan IDs are consecutive within a split, but splits are unordered."""
    splits = df.groupBy("_modified", "_path", "_offset").agg(
        count("*").alias("_size"), F.max("_scan_id").alias("_last_id")
    )
    id_offsets = _with_cumulative_size(materialize(splits), "_path", "_offset").select(
        "_path", "_offset", (col("_through") - col("_last_id")).alias("_shift")
    )
    joined_df = df.join(materialize(id_offsets), ["_path", "_offset"])
    return joined_df.withColumn("_row_no", col("_scan_id") + col("_shift"))


def _with_cumulative_size(df: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Add ``_through``, the running total of ``_size`` ordered by modification time."""
    return with_running_totals(
        df, [], unix_micros("_modified"), {"_through": "_size"}, tiebreak_cols
    )
