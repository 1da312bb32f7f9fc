"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read several times is written as Parquet rather than cached. It then survives
executor loss, later scans benefit from column pruning, and Spark has accurate size statistics when
it chooses between a broadcast join and a shuffle join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.errors import FleetwattError
from fleetwatt.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise FleetwattError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
        # Long-running tree model training also checkpoints here to truncate its lineage.
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="fleetwatt-")
        )
    return configured_dir or context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted when the Spark application exits."""
    folder = files.join(get_checkpoint_root(spark), f"fleetwatt-{uuid.uuid4().hex}")
    file_system, path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute the rows once, write them to a new scratch folder and read them back."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    scope = _scope.get()
    if scope is not None:
        file_system, path = files.resolve_hadoop_path(spark, folder)
        scope.callback(file_system.cancelDeleteOnExit, path)
        scope.callback(file_system.delete, path, True)
    rows.write.mode("overwrite").options(**options).parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measures(rows: DataFrame) -> DataFrame:
    """Materialize rows with Parquet dictionary encoding disabled for double columns.

    Intended for measurements, such as model features, whose cardinality is too high to benefit.
    """
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return materialize(
        rows, **{f"parquet.enable.dictionary#{name}": "false" for name in double_cols}
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block or decorated function when it exits.

    Use this for work whose results are persisted elsewhere, so that streams and long workflows
    don't accumulate intermediate tables.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
