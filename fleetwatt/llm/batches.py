"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetwatt
from fleetwatt.session import enable_skew_join_optimization
from fleetwatt.sources import files
from fleetwatt.sources.scratch import create_scratch_folder

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitized_text_col(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def map_batches(
    df: DataFrame,
    schema: str | StructType,
    func: Callable[[Batches], Iterator[Sequence]],
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in schema order."""
    prepare_executors(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()
        release_memory()

    return df.mapInArrow(process_partition, output_schema)


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    schema: str,
    func: Callable[[pa.StringArray], Sequence],
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns ``func`` computes from ``text_col``.

    Requires no shuffle. A computed column replaces a passthrough column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        quoted_col(name) for name in keep if name.lower() not in computed_schema.names
    ]
    input_df = docs.select(*passthrough_cols, sanitized_text_col(text_col))
    n_passthrough = len(passthrough_cols)

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield [*batch.columns[:n_passthrough], *func(batch.column(n_passthrough))]

    output_schema = StructType(
        [*input_df.schema.fields[:n_passthrough], *computed_schema.fields]
    )
    return map_batches(
        input_df.toDF(*(f"column_{i}" for i in range(n_passthrough + 1))),
        output_schema,
        process_partition,
    )


def release_memory() -> None:
    """Release unused Arrow memory so reused workers don't retain earlier jobs' peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a value built once per Python worker and evicted by unrelated tasks."""
    broadcast = spark.sparkContext.broadcast(_LazyValue(factory))
    return lambda: broadcast.value.built


def prepare_executors(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already configured.

    A task's working memory is tens of times the batch size. Texts over the cap are not split.
    """
    enable_skew_join_optimization(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
    _distribute_library(spark)


@dataclass
class _LazyValue:
    build: Callable[[], object]

    @cached_property
    def built(self) -> object:
        return self.build()


@lru_cache(maxsize=1)
def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(fleetwatt.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive passed to spark-submit, which executors already have.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_folder(spark)
    file_system, path = files.resolve_hadoop_path(
        spark, files.join(scratch_dir, f"{Path(scratch_dir).name}.zip")
    )
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
