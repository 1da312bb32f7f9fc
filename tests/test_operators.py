"""Tests for DataFrame operators on small inputs with hand-computed expected results."""

import math

import pytest
from pyspark.errors import PySparkException
from fleetwatt.operators import (
    conformal,
    datasets,
    performance,
    plausibility,
    splits,
    verification,
)
from fleetwatt.operators.features import (
    find_days_to_reprocess,
    build_complete_features,
    with_features,
)
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import join_one_to_one
from fleetwatt.operators.ranking import deduplicate_keep_first
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.operators.rollups import aggregate_by_asset_type
from fleetwatt.plans.ingestion import create_temp_mart_views
from fleetwatt.schemas import (
    ASSETS,
    KEY,
    OBSERVATIONS,
    WEATHER,
    WEATHER_VALUES,
    WIND_LOG,
)
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    get_physical_plan,
    make_reading,
    make_weather_forecast,
    make_wind_forecast,
)


def make_observations_df(spark, *rows):
    return make_df(spark, OBSERVATIONS, rows)


def make_forecasts_df(spark, rows):
    return conformal.prepare_wind_forecasts(make_df(spark, WIND_LOG, rows))


def get_split_sizes(split_df):
    sizes = dict(split_df.groupBy("split").count().collect())
    return sizes["train"], sizes["test"]


def test_correction_replaces_entire_reading(spark):
    versions = [
        make_reading(2, 0, power_mw=2.0),
        make_reading(3, 0, power_mw=None),
        make_reading(1, 0),
    ]
    observations_df = make_observations_df(spark, *versions)
    silver_df = get_latest_readings(observations_df)
    assert column(silver_df, "power_mw") == [None]
    assert column(
        deduplicate_keep_first(observations_df, KEY, "reading_id"), "power_mw"
    ) == [100.0]
    assert_same_rows(get_latest_readings(silver_df), silver_df)


def test_null_power_is_zero_in_gold_and_null_in_mart(spark):
    silver_df = get_latest_readings(
        make_observations_df(spark, make_reading(1, 0, power_mw=None))
    )
    assert column(aggregate_by_asset_type(silver_df), "total_power_mw") == [0.0]
    assert column(create_temp_mart_views(silver_df), "total_power_mw") == [None]


def test_complete_features_drop_first_24_lookback_rows_per_asset(spark):
    ramp = [
        make_reading(i, i, power_mw=100.0 + i, market_price_eur_mwh=80.0 + i)
        for i in range(30)
    ]
    other_asset = [make_reading(100 + i, i, "WIND_B") for i in range(24)]
    features_df = build_complete_features(
        make_observations_df(spark, *ramp, *other_asset)
    ).orderBy("ts")
    assert [tuple(row)[-7:] for row in features_df.collect()] == [
        (i - 24, 4, 99 + i, 76 + i, 79 + i, 96.5 + i, 76.5 + i) for i in range(24, 30)
    ]
    assert (
        get_physical_plan(
            build_complete_features(make_observations_df(spark, *ramp))
        ).count("Exchange")
        == 1
    )


def test_rolling_mean_requires_six_non_null_values(spark):
    powers = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, None, 9.0, 10.0]
    readings = [
        make_reading(hour, hour, power_mw=power) for hour, power in enumerate(powers)
    ]
    features_df = with_features(make_observations_df(spark, *readings))
    assert column(features_df, "power_roll_6", "ts") == [None] * 6 + [
        3.5,
        4.5,
        None,
        None,
    ]


def test_split_sizes_for_ninety_complete_days(spark):
    keys = [
        (asset, h) for asset in ("SOLAR_A", "WIND_A", "BATTERY_A") for h in range(2160)
    ]
    rows = [
        make_reading(n, h, asset, state_of_charge=50.0)
        for n, (asset, h) in enumerate(keys)
    ]
    forecasts = [
        row | dict.fromkeys(WEATHER_VALUES, 0.5) | {"weather_id": 1} for row in rows
    ]
    observations_df = make_observations_df(spark, *rows)
    weather_df = make_df(spark, WEATHER, forecasts)
    assets_df = make_df(spark, ASSETS, [])

    assert get_split_sizes(
        splits.split_fleet(build_complete_features(observations_df))
    ) == (5127, 1281)
    day_ahead_df = datasets.day_ahead_rows(
        datasets.labelled_rows(observations_df, weather_df).rows()
    )
    assert get_split_sizes(splits.split_fleet(day_ahead_df)) == (5013, 1251)
    physics_df = datasets.wind_physics_rows(observations_df, weather_df, assets_df)
    assert get_split_sizes(splits.split_fleet(physics_df)) == (1670, 418)
    residual_df = datasets.wind_residual_rows(observations_df, weather_df, assets_df)
    assert get_split_sizes(splits.split_fleet(residual_df)) == (1689, 423)


def test_latest_reading_is_joined_to_first_forecast_including_nulls(spark):
    observations_df = make_observations_df(
        spark,
        make_reading(5, 0),
        make_reading(9, 0),
        make_reading(6, 1),
        make_reading(7, 3),
    )
    forecasts = [
        make_weather_forecast(4, 24, speed=8.0),
        make_weather_forecast(3, 24, speed=None),
        make_weather_forecast(1, 25, speed=9.0, asset_id="WIND_B"),
        make_weather_forecast(2, 26, speed=10.0),
        make_weather_forecast(5, 27, speed=11.0),
    ]
    joined_df = datasets.features_with_weather(
        observations_df, make_df(spark, WEATHER, forecasts)
    ).rows()
    actual_df = joined_df.orderBy("ts").select(
        "reading_id", "weather_id", "wind_speed_forecast_ms"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (9, 3, None),
        (6, None, None),
        (7, 5, 11.0),
    ]


@pytest.mark.parametrize("repeating", ["telemetry", "weather"])
def test_weather_join_fails_on_duplicate_key_without_tiebreaker(spark, repeating):
    readings = [make_reading(1, 0)] * (2 if repeating == "telemetry" else 1)
    forecasts = [make_weather_forecast(1, 99)] * (2 if repeating == "weather" else 1)
    observations_df = make_observations_df(spark, *readings).drop("reading_id")
    with pytest.raises(PySparkException, match=f"the {repeating} side repeats the key"):
        datasets.labelled_rows(
            observations_df, make_df(spark, WEATHER, forecasts)
        ).rows().count()


def test_quantile_and_positional_splits_differ(spark):
    asset_groups = SkewAwareGroups.of(
        make_observations_df(spark, *[make_reading(h, h) for h in range(6)]), "asset_id"
    )
    assert get_split_sizes(
        splits.split_each_asset(asset_groups, splits.quantile_rank()).rows()
    ) == (5, 1)
    assert get_split_sizes(
        splits.split_each_asset(asset_groups, splits.positional_rank()).rows()
    ) == (4, 2)


@pytest.mark.parametrize("repeating", ["telemetry", "weather"])
def test_one_to_one_join_reports_side_with_duplicate_key(spark, repeating):
    def make_join_input(name):
        keys = [1, 2, None, None] + [9, 9] * (name == repeating)
        return spark.createDataFrame(
            [(key, name) for key in keys], f"key int, {name} string"
        )

    with pytest.raises(PySparkException, match=f"the {repeating} side repeats the key"):
        names = ("telemetry", "weather")
        join_one_to_one(*map(make_join_input, names), ["key"], names).count()
    assert (
        join_one_to_one(make_join_input("a"), make_join_input("b"), ["key"]).count()
        == 2
    )


@pytest.mark.parametrize("count, radius", [(10, 9), (3, 3), (338, 272)])
def test_conformal_radius_is_exact_order_statistic(spark, count, radius):
    forecasts_df = make_forecasts_df(
        spark, [make_wind_forecast(k, float(k), 0.0) for k in range(1, count + 1)]
    )
    assert column(
        conformal.compute_radii(SkewAwareGroups.of(forecasts_df, "asset_id")),
        "radius_mw",
    ) == [radius]


def test_regime_specific_radius_requires_ten_calibration_rows(spark):
    speeds_and_errors = [(5.0, 1.0)] * 10 + [(8.0, 50.0)] * 9 + [(5.0, 0.0)] * 5
    rows = [
        make_wind_forecast(h, error, 0.0, v)
        for h, (v, error) in enumerate(speeds_and_errors)
    ]
    intervals_df = conformal.regime_intervals(
        make_forecasts_df(spark, rows), make_df(spark, ASSETS, [])
    )
    radii = dict(
        conformal.regime_coverage(intervals_df)
        .select("wind_regime", "radius_mw")
        .collect()
    )
    assert radii == {"LOW": 1, "MEDIUM": 50, "HIGH": 50, "EXTREME": 50}


@pytest.mark.parametrize("step, cut_in, rated", [(0.5, 4.0, 13.5), (0.25, 2.25, 10.75)])
def test_fit_recovers_known_power_curve(spark, step, cut_in, rated):
    def power(v):
        return (
            700 * min(1, (v - cut_in) / (rated - cut_in)) ** 3
            if cut_in <= v <= 25
            else 0.0
        )

    speeds = {n: n / 10 for n in range(-9, 300)}
    rows = [
        make_reading(n, n, wind_speed_ms=v, power_mw=float(power(v)))
        for n, v in speeds.items()
    ]
    samples_df = performance.get_wind_samples(
        make_observations_df(spark, *rows), make_df(spark, ASSETS, [])
    )
    fit = performance.fit_power_curves(samples_df, step).first()
    assert (fit.cut_in_ms, fit.rated_speed_ms) == (cut_in, rated)
    assert (fit.rated_power_mw, fit.fitted_rmse_mw) == pytest.approx((700, 0), abs=1e-4)


def test_sensor_fault_ends_on_value_change_or_missing_hour(spark):
    speeds = {h: 4.0 for h in range(7)} | {h: 5.0 for h in range(7, 15) if h != 11}
    rows = [
        make_reading(
            h, h, wind_speed_ms=speed, temperature_c=None if 3 <= h <= 8 else float(h)
        )
        for h, speed in speeds.items()
    ]
    faults_df = plausibility.detect_sensor_faults(make_observations_df(spark, *rows))
    assert set(
        faults_df.select("measure", "fault", "value", "hour_count").collect()
    ) == {
        ("wind_speed_ms", "STUCK", 4.0, 7),
        ("temperature_c", "DEAD", None, 6),
    }


def test_ramp_hit_requires_matching_hour_and_direction(spark):
    hourly_values = [
        (0, 0.0, 0.0),
        (1, 500.0, 400.0),
        (2, 0.0, 900.0),
        (3, 0.0, 0.0),
        (5, 900.0, 900.0),
    ]
    forecasts_df = make_forecasts_df(
        spark, [make_wind_forecast(*values) for values in hourly_values]
    )
    skill = verification.compute_ramp_skill(
        forecasts_df, make_df(spark, ASSETS, [])
    ).first()
    assert (skill.actual_ramps, skill.forecast_ramps, skill.caught_ramps) == (2, 3, 1)


def test_only_days_within_24_readings_of_a_change_are_reprocessed(spark):
    readings_per_day = {0: 24, 1: 24, 2: 10, 3: 13, 9: 24, 30: 23, 31: 1, 32: 24}
    daily_counts_df = spark.createDataFrame(
        [
            ("WIND_A", at(24 * day).date(), n, day == 9)
            for day, n in readings_per_day.items()
        ],
        "asset_id string, event_date date, readings int, has_new boolean",
    )
    dates_to_reprocess = column(
        find_days_to_reprocess(daily_counts_df), "event_date", "event_date"
    )
    assert dates_to_reprocess == [at(24 * day).date() for day in (1, 2, 3, 9, 30, 31)]
