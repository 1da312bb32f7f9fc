"""Test that workflows pass data through persisted tables, stop on failure and resume on restart."""

from pathlib import Path

import pytest
from fleetwatt.errors import MissingInputError
from fleetwatt.plans import ingestion, training, workflows
from fleetwatt.schemas import ASSETS, WEATHER
from fleetwatt.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    to_pandas_utc,
    make_reading,
    run_reference_sql,
    stop_at,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_trees")


def write_input_tables(data_dir, **tables):
    """Write the given DataFrames as input tables and return the data directory."""
    rows_by_table = {name: df.toArrow().to_pylist() for name, df in tables.items()}
    return write_tables(data_dir, **rows_by_table)


def get_unfinished_report(lake):
    report_df = lake.spark.read.json(
        lake.path(workflows.UNFINISHED_JOBS), "job string, status string"
    )
    return dict(report_df.collect())


def test_ingest_to_nowcast_resumes_after_interruption(spark, small_data, lake):
    with stop_at("models/nowcast/_SUCCESS"):
        workflows.ingest_to_nowcast_run(spark, small_data, lake.root)
    silver_files = lake.read(ingestion.DELIVERED_SILVER).inputFiles()
    spark.sql("DROP TABLE silver_energy")
    served_pdf = to_pandas_utc(
        workflows.ingest_to_nowcast_run(spark, small_data, lake.root)
    )
    assert spark.catalog.tableExists("silver_energy")
    assert lake.read(ingestion.DELIVERED_SILVER).inputFiles() == silver_files

    tail_pdf = (
        to_pandas_utc(lake.read(training.NOWCAST_TABLE))
        .sort_values(["asset_id", "ts"])
        .tail(25)
    )
    assert_same_rows(served_pdf, tail_pdf.assign(row_no=range(1, 26)))
    delivered_pdf = to_pandas_utc(run_reference_sql(small_data, "delivered_readings"))
    assert len(served_pdf.merge(delivered_pdf, on=["ts", "asset_id", "power_mw"])) == 25


def test_named_job_requires_input_and_reruns_when_input_changes(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "in", energy_observations=[make_reading(1, 0)])
    with pytest.raises(MissingInputError, match=ingestion.BRONZE):
        workflows.platform_full_run(spark, data_dir, lake.root, "silver_observations")
    assert (
        workflows.platform_full_run(
            spark, data_dir, lake.root, "bronze_landing"
        ).first()[1]
        == 1
    )
    write_tables(
        tmp_path / "in", energy_observations=[make_reading(1, 0), make_reading(2, 1)]
    )
    assert (
        workflows.platform_full_run(
            spark, data_dir, lake.root, "bronze_landing"
        ).first()[1]
        == 2
    )
    with pytest.raises(ValueError, match="Unknown job"):
        workflows.platform_full_run(spark, data_dir, lake.root, "gold_plating")


def test_insufficient_training_data_builds_layers_without_placeholder_outputs(
    spark, lake, tmp_path
):
    data_dir = write_tables(tmp_path / "in", energy_observations=[make_reading(1, 0)])
    job_results = workflows.platform_full_run(spark, data_dir, lake.root).collect()
    completed_jobs = {"bronze_landing", "silver_observations", "asset_hourly_mart"}
    assert len(job_results) == 12
    assert {row.job for row in job_results if row[1:] != (0, None)} == completed_jobs
    assert [path.name for path in Path(lake.path("gold")).iterdir()] == [
        "fct_asset_hourly"
    ]
    assert not Path(lake.path("models")).exists()
    assert get_unfinished_report(lake) == {
        job: "failed" if job.endswith("_training") else "stopped"
        for job in workflows.PLATFORM_STAGES.keys() - completed_jobs
    }


def test_fully_rejected_input_preserves_published_tables(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "in", energy_observations=[make_reading(1, 0)])
    for stage in workflows.LAYER_STAGES:
        stage.run(data_dir, lake)
    write_tables(
        tmp_path / "in", energy_observations=[make_reading(2, 1, cloud_cover=7.0)]
    )
    job_results = workflows.platform_full_run(spark, data_dir, lake.root).collect()
    assert {row[1:] for row in job_results} == {(0, None)}
    assert [
        job for job, status in get_unfinished_report(lake).items() if status == "failed"
    ] == ["bronze_landing"]
    assert lake.count(ingestion.BRONZE) == lake.count(ingestion.SILVER) == 1


def test_full_run_checks_all_inputs_before_writing(spark, lake, tmp_path):
    data_dir = write_tables(tmp_path / "in", energy_observations=[make_reading(1, 0)])
    Path(data_dir, "weather_forecast.parquet").unlink()
    with pytest.raises(MissingInputError, match="weather_forecast"):
        workflows.platform_full_run(spark, data_dir, lake.root)
    assert not Path(lake.root).exists()
