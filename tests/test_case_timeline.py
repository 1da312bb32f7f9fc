"""Tests that point-in-time samples are built from one ordered timeline per asset."""

import pytest

from fleetwatt.operators.point_in_time import build_point_in_time_samples
from fleetwatt.operators.slicing import SMALL_GROUP_SETTING
from fleetwatt.schemas import OBSERVATIONS, WEATHER, WEATHER_ISSUES
from tests.support import (
    at,
    make_df,
    collect_tuples,
    get_physical_plan,
    make_reading,
    settings,
    make_weather_forecast,
)


@pytest.mark.parametrize("is_busy", [False, True])
def test_pairs_latest_versions_per_hour_without_left_join(spark, is_busy):
    versions = [(0, 1.0), (30, 2.0), (30, 3.0), (31, 4.0), (31, None), (33, 5.0)]
    readings = [
        make_reading(n, hour, power_mw=power)
        for n, (hour, power) in enumerate(versions)
    ]
    forecasts = [
        make_weather_forecast(n, hour) for n, hour in enumerate([30, 30, 30, 32])
    ]
    issue_times = [
        {"weather_id": n, "issued_at": at(hour)} for n, hour in enumerate([0, 6, 7, 0])
    ]
    sources = zip(
        (OBSERVATIONS, WEATHER, WEATHER_ISSUES), (readings, forecasts, issue_times)
    )
    with settings(spark, {SMALL_GROUP_SETTING: 1 if is_busy else 100}):
        samples_df = build_point_in_time_samples(
            *(make_df(spark, *source) for source in sources)
        )

    plan = get_physical_plan(samples_df)
    assert "LeftOuter" not in plan and ("WindowGroupLimit" in plan) == is_busy
    assert collect_tuples(
        samples_df, "ts", "target_power_mw", "weather_id", "known_power_mw"
    ) == [
        (at(0), 1.0, None, None),
        (at(30), 3.0, 1, 1.0),
        (at(33), 5.0, None, 1.0),
    ]
