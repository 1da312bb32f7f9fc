"""Test reports against hand-calculated results on small inputs that include boundary values."""

import json
import math

import pytest

from fleetwatt.operators import verification
from fleetwatt.plans import audits, datasets, intervals, performance, registry
from tests.support import (
    at,
    collect_tuples,
    make_reading,
    make_weather_forecast,
    make_wind_forecast,
    write_tables,
)

SMALL_FARM = [{"asset_id": "WIND_A", "capacity_mw": 100.0}]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given input tables and runs a job on them."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_conformal_radius_widens_on_undercoverage_and_narrows_on_overcoverage(run):
    errors = {0: [1, 2, 3, 4], 1: [2, 9, 9, 9], 5: [7.5, 0], 6: [0], 7: [0], 8: [0]}
    forecasts = [
        make_wind_forecast(24 * d + h, e, 0.0)
        for d in errors
        for h, e in enumerate(errors[d])
    ]
    daily_df = run(
        intervals.adaptive_conformal_radius,
        wind_forecast_log=forecasts,
        assets=SMALL_FARM,
    )
    steps = collect_tuples(
        daily_df, "event_date", "radius_mw", "coverage", "next_radius_mw"
    )
    expected = [
        (4, 1, 2),
        (2, 0.25, 7.5),
        (7.5, 1, 5.5),
        (5.5, 1, 3.5),
        (3.5, 1, 1.5),
        (1.5, 1, 0),
    ]
    assert [step[1:] for step in steps] == [pytest.approx(step) for step in expected]


def test_feature_drift_reports_ks_distance_between_train_and_test(run):
    powers = [1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 4.0, 3.0, 9.0]
    readings = [make_reading(h, h, power_mw=power) for h, power in enumerate(powers)]
    drift_df = run(audits.feature_drift, energy_observations=readings)
    metric_cols = [
        "train_count",
        "test_count",
        "train_mean",
        "test_mean",
        "ks_distance",
    ]
    by_measure = {
        row[0]: row[1:] for row in collect_tuples(drift_df, "measure", *metric_cols)
    }
    assert by_measure["power_mw"] == (8, 2, 2.5, 6, 0.5)
    assert (
        by_measure["wind_speed_ms"] == (8, 2, 7, 7, 0)
        and "state_of_charge" not in by_measure
    )


def test_underperformance_episode_requires_three_hours_below_half_expected_power(run):
    powers = [49.0, 0.0, 10.0, 50.0, 0.0, 0.0, None, 0.0, 0.0]
    readings = [
        make_reading(h, h, wind_speed_ms=12.0, power_mw=power)
        for h, power in enumerate(powers)
    ]
    readings += [
        make_reading(h, h, wind_speed_ms=8.6, power_mw=0.0) for h in range(9, 13)
    ]
    episodes_df = run(
        performance.underperformance_episodes,
        energy_observations=readings,
        assets=SMALL_FARM,
    )
    assert collect_tuples(episodes_df, "first_hour", "last_hour", "lost_mwh") == [
        (at(0), at(2), 241)
    ]


def test_duplicate_run_metadata_does_not_hide_regression(run):
    history = [
        ("A", 10),
        ("A", 50),
        ("A", 50),
        ("B", 10),
        ("B", 11),
        ("C", 5),
        ("C", 5),
    ]
    metadata_docs = [
        json.dumps({"asset_id": asset_id, "mae_mw": mae}) for asset_id, mae in history
    ]
    runs = [{"run_id": n, "metadata_json": doc} for n, doc in enumerate(metadata_docs)]
    report_df = run(registry.model_regression_report, model_runs=runs)
    changes = collect_tuples(
        report_df, "asset_id", "previous_mae_mw", "mae_mw", "regressed"
    )
    assert changes == [("A", 10, 50, True), ("B", 10, 11, False)]


def test_asset_register_is_reconciled_with_telemetry(run):
    readings = [
        make_reading(1, 0),
        make_reading(2, 1.5, power_mw=-101.0, wind_speed_ms=-1.0),
    ]
    readings += [make_reading(3, 0, "WIND_B"), make_reading(4, 0, "WIND_C")]
    assets = [
        *SMALL_FARM,
        {"asset_id": "WIND_B", "capacity_mw": 0.0},
        {"asset_id": "WIND_D"},
    ]
    audit_df = run(
        audits.asset_register_audit, energy_observations=readings, assets=assets
    )
    count_cols = ["readings", "over_capacity", "negative_speeds", "off_the_hour"]
    assert collect_tuples(audit_df, "asset_id", "status", *count_cols) == [
        ("WIND_A", "OK", 2, 1, 1, 1),
        ("WIND_B", "NO_CAPACITY", 1, 0, 0, 0),
        ("WIND_C", "UNLISTED", 1, 0, 0, 0),
        ("WIND_D", "SILENT", 0, 0, 0, 0),
    ]


def test_only_changed_forecasts_count_as_revised(run):
    forecasts = [
        (0, 10.0),
        (0, 99.0),
        (0, 8.0),
        (1, 6.0),
        (1, 9.0),
        (2, 5.0),
        (2, 5.0),
        (3, 1.0),
    ]
    weather = [
        make_weather_forecast(n, hours, speed)
        for n, (hours, speed) in enumerate(forecasts)
    ]
    readings = [make_reading(h, h) for h in range(4)]
    report_df = run(
        audits.weather_revision_report,
        energy_observations=readings,
        weather_forecast=weather,
    )
    assert report_df.collect() == [("wind_speed_ms", 2, 1, 2.0, 1.5)]


def test_missing_hour_extends_target_horizons_that_span_it(run):
    readings = [make_reading(h, h) for h in range(53) if h != 50]
    weather = [make_weather_forecast(h, h) for h in range(80)]
    audit_df = run(
        datasets.target_horizon_audit,
        energy_observations=readings,
        weather_forecast=weather,
    )
    assert audit_df.collect() == [("WIND_A", 4, 2, 24, 24.5, 25)]


@pytest.fixture
def advice(spark):
    outcomes = [
        (5, "HIGH", 0.75),
        (25, "HIGH", 0.5),
        (50, "NORMAL", 0.25),
        (100, "NORMAL", 0.0),
    ]
    df = spark.createDataFrame(
        outcomes, ["target_power_mw", "risk_class", "prob_low_generation"]
    )
    return df.selectExpr(
        "*",
        "'WIND_A' AS asset_id",
        "100d AS capacity_mw",
        *["10d AS p10_mw", "50d AS p50_mw", "90d AS p90_mw"],
        f"30d AS {verification.SIGMA}",
        f"abs(target_power_mw - 50) AS {verification.SCORE_COL}",
    )


def test_pinball_loss_weights_errors_by_quantile_level(advice):
    scores = (
        verification.compute_quantile_scores(advice).where("scope = 'overall'").first()
    )
    assert scores[2:] == pytest.approx((4, 19 / 4, 0.25, 60 / 4, 0.5, 28 / 4, 0.75))


def test_low_generation_threshold_includes_quarter_capacity(advice):
    assert sorted(verification.compute_risk_class_reliability(advice).collect()) == [
        ("HIGH", 2, 0.625, 1, (1 / 16 + 1 / 4) / 2),
        ("NORMAL", 2, 0.125, 0, 1 / 32),
    ]


def test_interpolates_gaps_up_to_six_hours_per_measure(run):
    powers = {
        0: 5.0,
        0.5: 15.0,
        3: 40.0,
        4: None,
        10: 110.0,
        17: math.nan,
        18: 0.0,
        26: 1.0,
    }
    readings = [
        make_reading(n, hours, power_mw=power)
        for n, (hours, power) in enumerate(powers.items())
    ]
    hourly_df = run(datasets.hourly_gap_filling, energy_observations=readings)
    timestamps, counts, filled, power = zip(
        *collect_tuples(hourly_df, "ts", "reading_count", "filled_measures", "power_mw")
    )
    assert timestamps == tuple(map(at, [*range(19), 26]))
    assert power == pytest.approx((*range(10, 120, 10), *[None] * 7, 0, 1))
    assert counts[:5] == (2, 0, 0, 1, 1)
    assert (filled[3], filled[4], len(filled[5]), len(filled[11])) == (
        [],
        ["power_mw"],
        6,
        5,
    )
