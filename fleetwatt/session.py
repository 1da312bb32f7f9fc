"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.fleetwatt.taskRows"
DEFAULT_TASK_ROWS = 400_000

_SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MAX_CONCURRENT_ACTIONS = 8


def build_session(app_name: str = "fleetwatt", web_ui: bool = False) -> SparkSession:
    """Build the Spark session for the CLI. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .config("spark.sql.session.timeZone", "UTC")
        # Capturing the call site of every column expression dominates plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even if an aggregation by asset follows.

    Per-asset tables grow with the fleet, so the library never forces them to be broadcast. Spark
    broadcasts them while they are small and otherwise falls back to a shuffle join, where this
    setting mitigates skew. A user-configured value is not overridden.
    """
    if spark.conf.get(_SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(_SPLIT_SKEWED_JOINS, "true")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to fit ``row_count`` rows in memory, as a multiple of the core count.

    Spark sizes tasks by compressed bytes, a poor proxy for the memory their hash tables and sorts use.
    """
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return cores * max(math.ceil(row_count / (cores * rows_per_task)), 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    Tree model training and report writes are chains of short jobs that leave executors idle when
    run sequentially. All actions finish before the first failure, if any, is raised.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(a)) for a in actions
        ]
    return [future.result() for future in futures]
