"""Approximate aggregates match the exact results within their stated error bounds."""

import pytest

from fleetwatt.plans.audits import approx_daily_quality
from fleetwatt.plans.datasets import approx_time_cutoff
from tests.support import to_pandas_utc, run_reference_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, slack=0.005):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + slack) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - slack) * len(values) - 1


def test_approx_daily_distinct_counts_are_within_tolerance(spark, data_dir):
    readings = run_reference_sql(data_dir, "clean_observations").dropna(
        subset=["ts", "asset_id"]
    )
    dates = readings.received_at.dt.date
    daily_stats = approx_daily_quality(spark, data_dir).collect()
    assert {row.received_date for row in daily_stats} == set(dates)
    for row in daily_stats:
        daily_df, cumulative_df = (
            readings[dates == row.received_date],
            readings[dates <= row.received_date],
        )
        assert (row.row_count, row.rows_to_date) == (len(daily_df), len(cumulative_df))
        key_counts = [
            len(df.drop_duplicates(["ts", "asset_id"]))
            for df in (daily_df, cumulative_df)
        ]
        estimates = [row.approx_assets, row.approx_keys, row.approx_keys_to_date]
        assert estimates == pytest.approx(
            [daily_df.asset_id.nunique(), *key_counts], rel=0.02, abs=1
        )


def test_approx_time_cutoffs_are_within_tolerance(spark, data_dir):
    timestamps_by_type = (
        run_reference_sql(data_dir, "kept_readings").groupby("asset_type").ts
    )
    result = to_pandas_utc(approx_time_cutoff(spark, data_dir))
    assert len(result) == timestamps_by_type.ngroups
    for row in result.itertuples():
        timestamps = timestamps_by_type.get_group(row.asset_type)
        assert (timestamps == row.cutoff_ts).any()
        assert_near_quantile(row.cutoff_ts, timestamps, 0.8, slack=0.001)
        train_count = (timestamps <= row.cutoff_ts).sum()
        assert (row.train_rows, row.test_rows) == (
            train_count,
            len(timestamps) - train_count,
        )
