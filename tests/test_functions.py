"""Boundary value tests for column functions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, unix_micros, unix_seconds

from fleetwatt.functions import accuracy, parsing, physics, utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import clip, finite, normal_cdf
from tests.support import at, column


def apply(spark, column_fn, values, data_type="double"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
    return column(df.withColumn("y", column_fn(col("x"))), "y", "n")


def test_non_finite_numbers_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, finite, values) == [1.5, None, None, None, None]


def test_clip_preserves_nulls(spark):
    assert apply(spark, lambda x: clip(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0,
        0.5,
        1,
        None,
    ]


def test_normal_cdf_matches_the_error_function(spark):
    points = [step / 8 for step in range(-80, 81)] + [-1e300, 1e300]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert apply(spark, normal_cdf, points) == pytest.approx(expected, rel=0, abs=1e-14)
    assert apply(spark, normal_cdf, [0.0, None]) == [0.5, None]


def test_asset_type_is_id_prefix_before_first_underscore(spark):
    ids = ["WIND_SE_01", "wind_a", " WIND_A", "WIND-A", "_A", "", None]
    expected = ["WIND", "wind", " WIND", "WIND-A", "", "", None]
    assert apply(spark, asset_type, ids, "string") == expected


def test_power_curve(spark):
    speeds = [-1.0, 2.9, 3.0, 7.5, 12.0, 25.0, 25.1, None]
    assert apply(spark, physics.power_curve, speeds) == [0, 0, 0, 0.125, 1, 1, 0, 0]


def test_wind_regime_upper_bounds_are_inclusive(spark):
    regimes = apply(spark, physics.wind_regime, [6.0, 6.01, 10.0, 14.0, 14.01, None])
    assert regimes == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "EXTREME", None]


def test_daylight_is_exactly_zero_at_dawn_and_dusk(spark):
    assert apply(spark, physics.daylight, [0, 6, 12, 18], "int") == [0, 0, 1, 0]


def test_wind_power_applies_bounded_temperature_correction(spark):
    def power_at_speed(speed):
        return lambda celsius: physics.wind_power(lit(speed), celsius, lit(800.0))

    temperatures = [15.0, 5.0, 25.0, -60.0, 90.0, None]
    assert apply(spark, power_at_speed(7.5), temperatures) == pytest.approx(
        [100, 103, 97, 110, 90, None]
    )
    assert apply(spark, power_at_speed(25.0), [5.0, 25.0]) == pytest.approx([800, 776])


def test_solar_power_depends_on_hour_season_cloud_cover_and_temperature(spark):
    def power_at(hours, cloud_cover):
        ts = lit(at(hours))
        return lambda celsius: physics.solar_power(
            ts, lit(cloud_cover), celsius, lit(1000.0)
        )

    # The seasonal factor is 0.85 on day 80 of the year, and the daylight factor is 0.5 at 08:00.
    noon = 79 * 24 + 12
    temperatures = [25.0, 50.0, 99.0, -40.0, None]
    assert apply(spark, power_at(noon, 0.0), temperatures) == pytest.approx(
        [850, 765, 722.5, 935, None]
    )
    assert apply(spark, power_at(noon - 4, 1.0), [25.0]) == pytest.approx([63.75])
    assert apply(spark, power_at(noon, -1.0), [25.0]) == [1000]
    assert apply(spark, power_at(noon + 6, 0.0), [25.0, None]) == [0, None]


def test_battery_power_responds_to_price_and_imbalance_within_capacity(spark):
    def power_at_price(price):
        return physics.battery_power(price, lit(0.2), lit(50.0))

    prices = [72.0, 92.0, 52.0, 500.0, -500.0, None]
    assert apply(spark, power_at_price, prices) == pytest.approx(
        [-5, -16, 6, -50, 50, None]
    )


def test_health_grade_uses_rounded_error(spark):
    grades = apply(spark, accuracy.health, [29.999, 29.9996, 30.0, 60.0, 100.0, None])
    assert grades == ["EXCELLENT", "GOOD", "GOOD", "WARNING", "POOR", None]


def test_error_metrics(spark):
    df = spark.createDataFrame(
        [(100, 110), (0, 2), (-10, -14), (50, 50)], "y long, p long"
    )
    metrics = (accuracy.mae, accuracy.rmse, accuracy.bias, accuracy.mape)
    result = df.agg(*[metric("y", "p") for metric in metrics]).first()
    assert list(result) == pytest.approx([4, math.sqrt(30), 2, 62.5])


def test_calendar_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [at(0), at(-0.001), at(4 * 24 + 0.5), at(-500_000.25)]
    assert apply(spark, utc.hour_of_day, timestamps, "timestamp") == [
        t.hour for t in timestamps
    ]
    assert apply(spark, utc.day_of_week, timestamps, "timestamp")[:3] == [3, 2, 0]
    assert apply(spark, utc.date_of, timestamps, "timestamp") == [
        t.date() for t in timestamps
    ]


def test_add_hours_is_unaffected_by_dst_transition(spark):
    before_dst = at(24 * (date(2026, 3, 7) - date(2026, 1, 1)).days + 12)

    def elapsed_seconds(ts):
        return unix_seconds(utc.add_hours(ts, 24)) - unix_seconds(ts)

    assert apply(spark, elapsed_seconds, [before_dst], "timestamp") == [86_400]


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    texts = [
        "1.5",
        " -2e1 ",
        ".5",
        "7",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "n/a",
        "",
    ]
    assert (
        apply(spark, parsing.parse_number, texts, "string")
        == [1.5, -20, 0.5, 7] + [None] * 7
    )


def test_parse_timestamp_preserves_fractional_seconds_and_defaults_to_utc(spark):
    cases = {
        "2026-01-01 00:00:00": 0,
        "2026-01-01T00:00:00.25Z": 250_000,
        "2026-01-01 02:00:00.000001+02:00": 1,
        "2025-12-31T20:30:00-0330": 0,
        "2026-01-01T00:00Z": 0,
        "2026-01-01 02:01+02:00": 60_000_000,
        "2026-01-01 00:00": 0,
        "2026-02-30 00:00:00": None,
        "2026": None,
        "now": None,
    }

    def micros_since_start(text):
        return unix_micros(parsing.parse_timestamp(text)) - unix_micros(lit(at(0)))

    assert apply(spark, micros_since_start, cases, "string") == list(cases.values())


def test_csv_fields_of_any_length_are_unquoted(spark):
    long_field = 'said "hi", ' * 50_000
    cases = {
        ",a,,": ["", "a", "", ""],
        ',"a,b","""",""': ["", "a,b", '"', ""],
        '5" pipe,"cut, off': ['5" pipe', '"cut', " off"],
        '"' + long_field.replace('"', '""') + '",1': [long_field, "1"],
    }
    assert apply(spark, parsing.csv_fields, cases, "string") == list(cases.values())
