"""Task count scales with input size so that rows per task stay bounded."""

import re

import pytest

from fleetwatt import cli
from fleetwatt.session import TASK_ROWS_SETTING
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    run_reference_sql,
)


@pytest.mark.parametrize(
    "job",
    [
        "sensor_fault_episodes",
        "telemetry_gap_report",
        "late_correction_audit",
        "hourly_gap_filling",
        "weather_first_issue",
    ],
)
def test_partition_count_scales_with_row_count(spark, small_data, job):
    num_cores = spark.sparkContext.defaultParallelism
    with settings(spark, {TASK_ROWS_SETTING: 2000 // num_cores}):
        result = cli.discover_jobs()[job](spark, small_data)
    (num_partitions,) = re.findall(
        r"\(asset_id#\d+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(result)
    )
    assert int(num_partitions) > num_cores
    assert_same_rows(result, run_reference_sql(small_data, job))
