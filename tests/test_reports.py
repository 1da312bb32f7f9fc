"""Tests for the tables and JSON reports written by the evaluation, interval and registry jobs."""

import pytest

from fleetwatt.errors import MissingColumnsError, MissingInputError, NoUsableRowsError
from fleetwatt.plans import intervals, registry
from fleetwatt.schemas import ASSETS, WIND_LOG
from tests.awkward_fleet import SKEWED_FARM
from tests.support import column, make_df, run_reference_sql, write_tables

SKEWED_FARM_QUERY = f"FROM {{}} WHERE asset_id = '{SKEWED_FARM}'"


def get_skewed_farm_record(lake, report):
    (record,) = lake.read_report(report).where(f"asset_id = '{SKEWED_FARM}'").collect()
    return record


def test_conformal_metadata(spark, awkward_data, lake):
    result = intervals.wind_conformal_intervals(spark, awkward_data, lake.root)
    assert lake.count(intervals.CONFORMAL_TABLE) == result.count()
    record = get_skewed_farm_record(lake, intervals.CONFORMAL_METADATA)
    expected = (
        run_reference_sql(awkward_data, "conformal_interval_report", SKEWED_FARM_QUERY)
        .iloc[0]
        .to_dict()
    )
    assert {name: record[name] for name in expected} == pytest.approx(
        expected, abs=6e-4
    )
    assert len(record.worst_forecasts) == 10
    skipped_farms = column(lake.read_report(intervals.UNCALIBRATED_FARMS), "asset_id")
    assert {"WIND_ONCE", "WIND_UNMEASURED"} <= set(skipped_farms)


def test_current_models_report_has_model_and_overall_records(spark, awkward_data, lake):
    registry.registry_weighted_metrics(spark, awkward_data, lake.root)
    report_df = lake.read_report(registry.CURRENT_MODELS)
    assert report_df.where("scope = 'model'").count() == 5
    assert column(report_df.where("scope = 'overall'"), "weighted_mae_mw") == [22.35]


@pytest.mark.parametrize(
    "job",
    [
        intervals.wind_conformal_intervals,
        registry.current_model_info,
    ],
)
def test_jobs_raise_on_missing_or_empty_input(spark, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(spark, str(tmp_path))
    with pytest.raises(NoUsableRowsError):
        job(spark, write_tables(tmp_path))


@pytest.mark.parametrize(
    "publish",
    [
        intervals.publish_conformal_intervals,
        intervals.publish_regime_intervals,
    ],
)
def test_wind_stages_report_missing_input_columns(spark, lake, publish):
    with pytest.raises(MissingColumnsError, match="target_power_mw"):
        publish(
            make_df(spark, WIND_LOG, []).drop("target_power_mw"),
            make_df(spark, ASSETS, []),
            lake,
        )
