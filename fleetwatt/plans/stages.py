"""Resumable workflow stages that exchange data through persisted tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetwatt.models.boosting import THOROUGH_CONF_KEY
from fleetwatt.schemas import Table
from fleetwatt.sources import files
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.tables import locate_table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job with its inputs (source tables or lake table names) and its primary output.

    ``publish`` is called with one DataFrame per input, followed by the lake. ``also_writes`` lists
    additional outputs, as names or as existence checks on the lake. ``expose`` registers the job's
    tables in the catalog, which a new session may need even if the job itself is up to date.
    """

    job: str
    publish: Callable[..., DataFrame]
    inputs: Sequence[Table | str]
    output: str
    also_writes: Sequence[str | Callable[[Lake], bool]] = ()
    expose: Callable[[Lake], None] | None = None

    def run(self, data_dir: str, lake: Lake) -> None:
        """Run the job, unless it has already completed on the same files.

        The success marker is written last and fingerprints both the input and output files. A
        stage is therefore rerun if it was interrupted, an input was rewritten, or an output is
        missing.
        """
        spark = lake.spark
        marker_path = lake.path(f"_finished/{self.job}")
        input_paths = [_locate(source, data_dir, lake) for source in self.inputs]
        input_fingerprint = f"{files.fingerprint(spark, input_paths)} {spark.conf.get(THOROUGH_CONF_KEY, 'false')}"

        def compute_stage_fingerprint() -> str:
            return f"{input_fingerprint} {files.fingerprint(spark, [lake.path(self.output)])}"

        outputs = [self.output, *self.also_writes]
        has_run = files.exists(spark, marker_path) and all(
            _output_exists(output, lake) for output in outputs
        )
        if (
            has_run
            and files.read_text(spark, marker_path) == compute_stage_fingerprint()
        ):
            log.info("%s is up to date", self.job)
        else:
            log.info("Running %s", self.job)
            self.publish(
                *[_read(source, data_dir, lake) for source in self.inputs], lake
            )
            files.write_text(spark, marker_path, compute_stage_fingerprint())
            # Spark only cleans up a finished job's shuffle files on JVM garbage collection.
            spark.sparkContext._jvm.System.gc()
        if self.expose:
            self.expose(lake)


class StageFailure(NamedTuple):
    """A failed or skipped job. ``error`` is None if it was skipped due to an upstream failure."""

    job: str
    reason: str
    error: Exception | None = None


def run_in_order(
    stages: Sequence[Stage],
    data_dir: str,
    lake: Lake,
    earlier: Mapping[str, StageFailure],
) -> dict[str, StageFailure]:
    """Run each stage that has no upstream failure, and return all failures keyed by output."""
    failures = dict(earlier)
    for stage in stages:
        if failed_upstream_jobs := [
            failure.job
            for output, failure in failures.items()
            if output in stage.inputs
        ]:
            failures[stage.output] = StageFailure(
                stage.job, f"It depends on {' and '.join(failed_upstream_jobs)}"
            )
            continue
        try:
            stage.run(data_dir, lake)
        except Exception as error:
            failures[stage.output] = StageFailure(stage.job, str(error), error)
    return failures


def _output_exists(output: str | Callable[[Lake], bool], lake: Lake) -> bool:
    return lake.has(output) if isinstance(output, str) else output(lake)


def _locate(source: Table | str, data_dir: str, lake: Lake) -> str:
    if isinstance(source, Table):
        return locate_table(lake.spark, data_dir, source)
    return lake.locate(source)


def _read(source: Table | str, data_dir: str, lake: Lake) -> DataFrame:
    if isinstance(source, Table):
        return read_table(lake.spark, data_dir, source)
    return lake.read(source)
