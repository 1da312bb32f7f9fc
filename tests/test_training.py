"""Tests for the pooled models' train/test splits, predictions and holdout accuracy."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from fleetwatt.errors import MissingColumnsError, NoUsableRowsError
from fleetwatt.models import boosting, specs
from fleetwatt.models.boosting import BoostedModel
from fleetwatt.models.specs import BoostingParams
from fleetwatt.operators.features import build_complete_features
from fleetwatt.plans import experiments, training
from fleetwatt.schemas import KEY, OBSERVATIONS, TARGET, WEATHER
from fleetwatt.sources.csv_files import write_csv
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    column,
    make_df,
    to_pandas_utc,
    make_reading,
    rmse,
    settings,
    run_reference_sql,
    write_tables,
)

FAST_BOOSTING = BoostingParams(trees=2, depth=3)
TEST_SPLIT_QUERY = "FROM {} WHERE split = 'test'"
TIME_HOLDOUT_QUERY = "FROM {} QUALIFY ts > quantile_cont(ts, 0.8) OVER ()"


def assert_same_on_shared_columns(result, expected):
    shared_columns = [name for name in result.columns if name in expected.columns]
    assert_same_rows(result[shared_columns], expected[shared_columns])


@pytest.fixture(scope="module")
def nowcast_lake(spark, small_data, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("nowcast")))
    training.nowcast_training(spark, small_data, lake.root)
    return lake


@pytest.fixture(scope="module")
def nowcast(spark, nowcast_lake):
    return BoostedModel.load(spark, training.model_path(nowcast_lake, specs.NOWCAST))


def test_reloaded_model_reproduces_stored_predictions(
    spark, small_data, nowcast_lake, nowcast
):
    stored_df = nowcast_lake.read(training.NOWCAST_TABLE).select(*KEY, "prediction_mw")
    features = build_complete_features(
        read_table(spark, small_data, OBSERVATIONS)
    ).join(stored_df, KEY, "semi")
    assert_same_rows(
        nowcast.predict(features).select(stored_df.columns), stored_df, atol=0
    )
    with pytest.raises(MissingColumnsError, match="power_roll_6"):
        nowcast.predict(features.drop("power_roll_6"))


def test_fit_depends_only_on_training_rows_and_seed(spark, awkward_data):
    features = build_complete_features(read_table(spark, awkward_data, OBSERVATIONS))
    features = features.withColumn("temperature_c", lit(None).cast("double"))
    is_after_cutoff = col("ts") > at(240)
    perturbed_df = features.withColumn(
        "power_mw", when(is_after_cutoff, -1e6).otherwise(col("power_mw"))
    )

    def train_and_predict(df):
        training_result, test_df = training.train_with_time_split(
            df, specs.NOWCAST, FAST_BOOSTING
        )
        return training_result.model.predict(test_df).select(
            *KEY, "temperature_c", "prediction_mw"
        )

    baseline = to_pandas_utc(train_and_predict(features))
    assert baseline.prediction_mw.notna().all() and baseline.temperature_c.isna().all()
    assert_same_rows(train_and_predict(perturbed_df.repartition(3)), baseline, atol=0)


def test_model_distinguishes_missing_from_average_wind_speed(spark):
    speeds = enumerate([4.0, 7.0, 10.0, None] * 60)
    readings = [
        make_reading(h, h, wind_speed_ms=v, power_mw=500.0 * (v is None))
        for h, v in speeds
    ]
    readings = make_df(spark, OBSERVATIONS, readings)
    feature_cols = ("wind_speed_ms",)
    spec = specs.ModelSpec(
        "gauge", feature_cols, FAST_BOOSTING, "power_mw", may_be_missing=feature_cols
    )
    model = training.TrainingResult.on(readings, spec, FAST_BOOSTING).model
    predictions_by_speed = dict(
        model.predict(readings).select(*feature_cols, "prediction_mw").collect()
    )
    assert predictions_by_speed == {4: 0, 7: 0, 10: 0, None: 500}
    assert model.importances() == [("wind_speed_ms", 1.0)]


def test_session_config_enables_thorough_boosting_params(spark):
    assert (
        boosting.settings_for(spark, specs.WIND_RESIDUAL) == specs.WIND_RESIDUAL.default
    )
    with settings(spark, {boosting.THOROUGH_CONF_KEY: True}):
        assert boosting.settings_for(spark, specs.WIND_RESIDUAL).trees == 700


def test_training_raises_without_usable_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, energy_observations=[make_reading(1, 0)])
    with pytest.raises(NoUsableRowsError, match="nowcast"):
        training.nowcast_training(spark, data_dir)


def test_day_ahead_model_beats_persistence_with_csv_weather(spark, small_data, lake):
    write_csv(read_table(spark, small_data, WEATHER), lake.path("weather.csv"))
    result = training.day_ahead_training(
        spark, small_data, lake.root, lake.path("weather.csv")
    )
    result = to_pandas_utc(result)
    assert_same_on_shared_columns(
        result, run_reference_sql(small_data, "day_ahead_dataset", TEST_SPLIT_QUERY)
    )
    assert rmse(result[TARGET], result.prediction_mw) < rmse(
        result[TARGET], result.power_mw
    )
    mae_by_asset = (
        lake.read_report(training.DAY_AHEAD_BY_ASSET)
        .select("asset_id", "mae_mw")
        .collect()
    )
    expected = result.groupby("asset_id").absolute_error_mw.mean()
    assert dict(mae_by_asset) == pytest.approx(dict(expected), abs=6e-4)


def test_each_asset_type_has_its_own_model_and_cutoff(spark, small_data, lake):
    result = to_pandas_utc(
        training.type_day_ahead_training(spark, small_data, lake.root)
    )
    outer_query = """FROM {} WHERE complete_for_type
                QUALIFY ts > quantile_cont(ts, 0.8) OVER (PARTITION BY asset_type)"""
    assert_same_on_shared_columns(
        result, run_reference_sql(small_data, "labelled_rows", outer_query)
    )
    assert rmse(result[TARGET], result.prediction_mw) < 0.9 * rmse(
        result[TARGET], result.power_mw
    )
    records = (
        lake.read_report(training.TYPE_REGISTRY).where("scope = 'model'").collect()
    )
    assert {r.asset_type: r.test_rows for r in records} == dict(
        result.asset_type.value_counts()
    )
    assert all(
        BoostedModel.load(spark, r.model_path).features == r.features for r in records
    )


def test_corrections_and_corrected_forecasts_stay_within_capacity(spark):
    class StubModel:
        def predict(self, df, output):
            return df.withColumn(output, col("raw"))

    forecasts = spark.createDataFrame(
        [(1000.0, 1500.0, 1100.0), (100.0, -300.0, 1100.0)],
        "physics_forecast_mw double, raw double, capacity_mw double",
    )
    corrected_df = boosting.apply_residual_correction(StubModel(), forecasts)
    assert column(corrected_df, "predicted_correction_mw", "raw") == [-300, 1100]
    assert column(corrected_df, "final_prediction_mw", "raw") == [0, 1100]


def test_feature_importances_are_normalized_and_ranked(spark, small_data):
    ranking = experiments.day_ahead_feature_importance(spark, small_data)
    ranking = to_pandas_utc(ranking).set_index("feature")
    assert set(ranking.index) == set(specs.DAY_AHEAD.features)
    assert ranking.importance.sum() == pytest.approx(1, abs=1e-4)
    assert ranking.sort_values("feature_rank").importance.is_monotonic_decreasing
    assert (
        ranking.feature_rank["wind_speed_forecast_ms"]
        < ranking.feature_rank["dayofweek"]
    )


def test_backtest_folds_train_only_on_labels_known_at_origin(spark, small_data, lake):
    folds = to_pandas_utc(
        experiments.rolling_origin_backtest(spark, small_data, lake.root)
    )
    dataset = run_reference_sql(small_data, "day_ahead_dataset")
    predictions = to_pandas_utc(lake.read(experiments.BACKTEST_TABLE))
    assert sorted(folds.fold) == [1, 2, 3]
    for fold in folds.itertuples():
        assert fold.origin_ts == dataset.ts.max() - pd.Timedelta(
            hours=72 * (4 - fold.fold)
        )
        assert fold.train_rows == (dataset.target_ts <= fold.origin_ts).sum()
        test_end = fold.origin_ts + pd.Timedelta(hours=72)
        test_df = predictions[predictions.fold == fold.fold]
        assert_same_on_shared_columns(
            test_df, dataset[dataset.ts.between(fold.origin_ts, test_end, "right")]
        )
        assert fold.rmse_mw == pytest.approx(
            rmse(test_df[TARGET], test_df.prediction_mw)
        )
        assert fold.rmse_mw < fold.persistence_rmse_mw
