"""Tests that large platform runs limit concurrency to bound silver shuffle data on disk."""

import threading
import time

from fleetwatt.plans import workflows
from fleetwatt.plans.ingestion import SILVER
from fleetwatt.plans.stages import Stage
from fleetwatt.session import TASK_ROWS_SETTING
from tests.support import settings


def test_large_fleet_runs_all_jobs_with_max_concurrency_of_two(
    spark, small_data, lake, monkeypatch
):
    running = set()
    concurrency_levels = []
    finished = []
    lock = threading.Lock()

    def fake_run(stage, *_):
        with lock:
            assert all(
                name in finished for name in stage.inputs if isinstance(name, str)
            )
            running.add(stage.job)
            concurrency_levels.append(len(running))
        time.sleep(0.2)
        with lock:
            running.remove(stage.job)
            finished.append(stage.output)

    monkeypatch.setattr(Stage, "run", fake_run)
    lake.write(SILVER, spark.range(spark.sparkContext.defaultParallelism + 1))
    with settings(spark, {TASK_ROWS_SETTING: 1}):
        assert workflows._run_platform(small_data, lake) == {}
    assert sorted(finished) == sorted(
        s.output for s in workflows.PLATFORM_STAGES.values()
    )
    assert max(concurrency_levels) == 2
