"""Read input tables as streams and run streaming queries over them."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetwatt.errors import FleetwattError
from fleetwatt.schemas import Table
from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources import files
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import scratch_scope
from fleetwatt.sources.tables import locate_table, read_table

REPLAY_INCREMENTS = 3

# By default Spark skips files over a week older than the newest, such as a restored backfill.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder or its partitions, regardless of file age."""
    enable_skew_join_optimization(spark)
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*table.columns)


def replay(
    data_dir: str, table: Table, lake: Lake, num_batches: int = REPLAY_INCREMENTS
) -> DataFrame:
    """Replay a stored table's rows, unchanged, as a stream of micro-batches.

    A folder of Parquet files is streamed in place, so later runs pick up newly added files. A
    single file or a CSV table is first split into landing files in the lake. That happens only
    once, so if the source changes, later runs fail instead of silently ignoring the change.
    """
    spark = lake.spark
    landing_name = f"landing/{table.name}"
    df = read_table(spark, data_dir, table)
    path = locate_table(spark, data_dir, table)
    if not (path.endswith(".parquet") and files.is_folder(spark, path)):
        path = _write_landing_files(df, path, lake, landing_name, num_batches)
        df = spark.read.schema(table.schema).parquet(path)
    return read_feed(
        spark, path, table, math.ceil(files.count_input_files(df) / num_batches)
    )


def create_checkpointed_writer(
    stream: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints to the lake, since the output depends on its checkpoint."""
    return stream.writeStream.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a checkpointed writer that calls ``process_batch`` on each micro-batch."""
    return create_checkpointed_writer(stream, lake, name).foreachBatch(
        scratch_scope()(process_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_landing_files(
    df: DataFrame, source_path: str, lake: Lake, name: str, num_batches: int
) -> str:
    """Write the rows in source order, split into about one file per core per micro-batch."""
    spark, folder = lake.spark, lake.path(name)
    if not lake.has(name):
        rows_per_file = (
            df.count() // (num_batches * spark.sparkContext.defaultParallelism) + 1
        )
        writer = df.write.options(
            **files.SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=rows_per_file
        )
        writer.parquet(folder, "overwrite")

    fingerprint_path = files.join(folder, "_origin")
    fingerprint = files.fingerprint(spark, [source_path])
    if not files.exists(spark, fingerprint_path):
        files.create_atomically(spark, fingerprint_path, fingerprint)
    elif files.read_text(spark, fingerprint_path) != fingerprint:
        raise FleetwattError(
            f"{source_path} changed after its replay began; use a new output folder"
        )

    part_files = sorted(files.list_names(spark, folder, prefix="part-"))
    files.touch_in_order(spark, [files.join(folder, part) for part in part_files])
    return folder
