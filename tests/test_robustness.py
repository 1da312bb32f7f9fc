"""Tests for forecasts under sensor outages, point-in-time correctness and model selection."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest

from fleetwatt.errors import MissingInputError
from fleetwatt.models.specs import POINT_IN_TIME
from fleetwatt.operators.features import build_complete_features
from fleetwatt.operators.point_in_time import build_point_in_time_samples
from fleetwatt.operators.selection import compare_candidates
from fleetwatt.operators.slicing import SMALL_GROUP_SETTING
from fleetwatt.operators.splits import compute_fleet_quantile
from fleetwatt.plans import champions
from fleetwatt.schemas import KEY, OBSERVATIONS, TARGET, WEATHER, WEATHER_ISSUES
from fleetwatt.sources import files
from fleetwatt.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    to_pandas_utc,
    make_reading,
    rmse,
    settings,
    run_reference_sql,
)
from tests.test_training import FAST_BOOSTING, assert_same_on_shared_columns


def test_samples_use_latest_reading_and_forecast_as_of_cutoff(spark, awkward_data):
    feeds = read_tables(spark, awkward_data, OBSERVATIONS, WEATHER, WEATHER_ISSUES)
    samples = to_pandas_utc(build_point_in_time_samples(*feeds))
    assert_same_on_shared_columns(
        samples, run_reference_sql(awkward_data, "point_in_time_cases")
    )
    assert samples.known_ts.isna().any() and samples.weather_id.isna().any()


def test_features_ignore_data_arriving_after_cutoff(spark, awkward_data):
    observations, weather, issues = read_tables(
        spark, awkward_data, OBSERVATIONS, WEATHER, WEATHER_ISSUES
    )
    is_after_cutoff = greatest("ts", "received_at") > at(120)
    perturbed_df = observations.withColumn(
        "power_mw", col("power_mw") + 5000 * is_after_cutoff.cast("int")
    )

    def build_features(*feeds):
        samples = build_point_in_time_samples(*feeds).where(col("cutoff") <= at(120))
        return samples.select(*KEY, *POINT_IN_TIME.features)

    known_issues = issues.where(col("issued_at") <= at(120))
    assert_same_rows(
        build_features(perturbed_df, weather, known_issues),
        build_features(observations, weather, issues),
    )


@pytest.mark.parametrize(
    "hours, quantile",
    [([0, 10], 8), ([0, 0, 0, 5, 5], 5), ([0, 1, 2, 3, 4, 99], 4), ([7], 7)],
)
def test_fleet_quantile_interpolates_between_timestamps(spark, hours, quantile):
    df = make_df(spark, OBSERVATIONS, [make_reading(0, hour) for hour in hours])
    assert compute_fleet_quantile(df) == at(quantile).timestamp() * 1e6


@pytest.mark.parametrize("small_group_rows", [1, 1000])
def test_champion_is_selected_on_first_half_of_shared_hours(spark, small_group_rows):
    errors = {
        ("A", "fleet"): {0: 99, 1: 2, 2: 2, 3: 0, 4: 9, 5: 9, 6: 9},
        ("A", "own"): {1: 1, 2: 5, 3: 0, 4: 0, 5: 0, 6: 3},
        ("tied", "own"): {0: 1, 1: 0},
        ("tied", "fleet"): {0: -1, 1: 7},
        ("alone", "own"): {0: 4, 1: 6},
        ("apart", "own"): {0: 1, 1: 1},
        ("apart", "fleet"): {1: 1, 2: 1},
    }
    # The two jobs have different target values for hour 3.
    rows = [
        (
            at(hour),
            asset_id,
            job,
            target := 10.0 + (hour == 3) * len(job),
            target + error,
        )
        for (asset_id, job), errors_by_hour in errors.items()
        for hour, error in errors_by_hour.items()
    ]
    predictions = spark.createDataFrame(
        rows, [*KEY, "job", TARGET, "prediction_mw"]
    ).coalesce(2)
    with settings(spark, {SMALL_GROUP_SETTING: small_group_rows}):
        assert sorted(compare_candidates(predictions, ["fleet", "own"]).collect()) == [
            ("A", "fleet", 2, 3, 10, 2, 9, True),
            ("A", "own", 2, 3, 10, 3, 1, False),
            ("alone", "own", 1, 1, 10, 4, 6, True),
            ("tied", "fleet", 1, 1, 10, 1, 7, True),
            ("tied", "own", 1, 1, 10, 1, 0, False),
        ]


def test_champions_are_registered_and_reselected_without_retraining(
    spark, small_data, lake
):
    with pytest.raises(MissingInputError):
        champions.select_champions(spark, lake.root)
    comparison = to_pandas_utc(
        champions.champion_model_selection(spark, small_data, lake.root, FAST_BOOSTING)
    )
    models_fingerprint = files.fingerprint(spark, [lake.path("models")])
    assert_same_rows(champions.select_champions(spark, lake.root), comparison)
    assert files.fingerprint(spark, [lake.path("models")]) == models_fingerprint
    assert comparison.groupby("asset_id").size().max() == 4

    registry = to_pandas_utc(lake.read_report(champions.CHAMPION_REGISTRY))
    expected_champions = comparison.loc[
        comparison.groupby("asset_id").selection_mae_mw.idxmin()
    ]
    assert_same_on_shared_columns(registry, expected_champions)
    assert all(
        files.is_complete(spark, path) for path in pd.unique(registry.model_path)
    )
