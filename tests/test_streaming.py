"""Streaming results match batch results regardless of micro-batching, arrival order or restarts."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql.functions import assert_true, col, to_date

from fleetwatt.errors import FleetwattError
from fleetwatt.models.boosting import BoostedModel
from fleetwatt.models.specs import NOWCAST, BoostingParams
from fleetwatt.operators.features import build_complete_features
from fleetwatt.plans import training
from fleetwatt.schemas import DAY_AHEAD_LOG, KEY, OBSERVATIONS, WEATHER, WIND_LOG
from fleetwatt.sources import files
from fleetwatt.sources.tables import read_table
from fleetwatt.sources.versioned import VersionedTable
from fleetwatt.streaming import dispatch, ingestion, monitoring, scoring
from fleetwatt.streaming.feeds import run_available_now, read_feed, replay
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    collect_tuples,
    to_pandas_utc,
    make_reading,
    rmse,
    run_reference_sql,
    stop_at,
    make_weather_forecast,
    write_tables,
)
from tests.test_training import TIME_HOLDOUT_QUERY

FAST_BOOSTING = BoostingParams(trees=2, depth=4)


def land_in_random_order(spark, data_dir, lake, *tables):
    """Pre-populate the landing zone so each table replays as three random micro-batches."""
    for table in tables:
        lake.write(
            f"landing/{table.name}", read_table(spark, data_dir, table).repartition(3)
        )


def test_out_of_order_alert_stream_resumes_after_mid_batch_failure(
    spark, awkward_data, lake, monkeypatch
):
    land_in_random_order(spark, awkward_data, lake, WIND_LOG)
    in_second_batch = col("_metadata.file_name").startswith("part-00001")
    failing_filter = assert_true(~in_second_batch, "stopped by the test").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            monitoring, "replay", lambda *args: replay(*args).where(failing_filter)
        )
        monitoring.stream_reserve_alerts(spark, awkward_data, lake.root)
    count_before_restart = monitoring.read_alerts(lake).count()

    episodes = monitoring.stream_reserve_alerts(spark, awkward_data, lake.root)
    assert_same_rows(episodes, run_reference_sql(awkward_data, "stream_reserve_alerts"))
    assert 0 < count_before_restart < monitoring.read_alerts(lake).count()


@pytest.mark.parametrize("partitions", [[], ["day", "asset_id"]])
def test_source_directory_is_streamed_in_place_from_first_file(
    spark, lake, tmp_path, partitions
):
    source_dir = tmp_path / "energy_observations.parquet"

    def append_and_ingest(*rows, days_old=0):
        existing_files = set(source_dir.rglob("*.parquet"))
        for row in rows:
            row_df = make_df(spark, OBSERVATIONS, [row]).withColumn(
                "day", to_date("ts")
            )
            row_df.coalesce(1).write.parquet(str(source_dir), "append", partitions)
        for file in set(source_dir.rglob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - days_old * 86_400,) * 2)
        silver_df = ingestion.stream_silver_upsert(spark, str(tmp_path), lake.root)
        return dict(silver_df.select("reading_id", "version_count").collect())

    assert append_and_ingest(make_reading(5, 0)) == {5: 1}
    assert append_and_ingest(make_reading(1, 0), make_reading(2, 30)) == {5: 2, 2: 1}
    assert append_and_ingest(make_reading(7, 30), days_old=30) == {5: 2, 7: 2}
    assert VersionedTable(lake, ingestion.LIVE_SILVER).position() == 3
    assert not files.exists(spark, lake.path("landing"))


def test_replay_raises_when_single_source_file_changes(lake, tmp_path):
    replay(
        write_tables(tmp_path / "in", energy_observations=[make_reading(1, 0)]),
        OBSERVATIONS,
        lake,
    )
    updated_dir = write_tables(
        tmp_path / "in", energy_observations=[make_reading(1, 0), make_reading(2, 1)]
    )
    with pytest.raises(FleetwattError, match="changed after its replay began"):
        replay(updated_dir, OBSERVATIONS, lake)


def test_feed_counts_in_state_store_survive_restart(spark, awkward_data, lake):
    land_in_random_order(spark, awkward_data, lake, OBSERVATIONS)
    with stop_at(f"{monitoring.FEED_QUALITY}/_commits/0000000002.json"):
        monitoring.stream_feed_quality(spark, awkward_data, lake.root)
    counts = monitoring.stream_feed_quality(spark, awkward_data, lake.root)
    assert_same_rows(counts, run_reference_sql(awkward_data, "stream_feed_quality"))


def test_streaming_nowcasts_match_batch_predictions(
    spark, awkward_data, lake, eager_slicing
):
    land_in_random_order(spark, awkward_data, lake, OBSERVATIONS)
    with stop_at(f"{scoring.LIVE_NOWCASTS}/_commits/0000000002.json"):
        scoring.stream_nowcast_scoring(spark, awkward_data, lake.root, FAST_BOOSTING)
    model_path = training.model_path(lake, NOWCAST)
    model_fingerprint = files.fingerprint(spark, [model_path])
    result = scoring.stream_nowcast_scoring(spark, awkward_data, lake.root)
    assert files.fingerprint(spark, [model_path]) == model_fingerprint

    features = build_complete_features(read_table(spark, awkward_data, OBSERVATIONS))
    columns = [*KEY, "power_mw", "prediction_mw"]
    batch_predictions = BoostedModel.load(spark, model_path).predict(features)
    assert_same_rows(result.select(columns), batch_predictions.select(columns), atol=0)


def test_late_correction_retracts_dependent_predictions(spark, small_data, lake):
    training.nowcast_training(spark, small_data, lake.root, FAST_BOOSTING)

    def append_and_score(rows):
        make_df(spark, OBSERVATIONS, rows).write.mode("append").parquet(
            lake.path("feed")
        )
        run_available_now(
            scoring.build_nowcasts_writer(
                read_feed(spark, lake.path("feed"), OBSERVATIONS), lake
            )
        )
        return set(
            column(VersionedTable(lake, scoring.LIVE_NOWCASTS).read(), "reading_id")
        )

    assert append_and_score([make_reading(h, h) for h in range(120)]) == set(
        range(24, 120)
    )
    retracted_ids = {*range(45, 52), 45 + 24}
    assert (
        append_and_score([make_reading(999, 45, power_mw=None)])
        == set(range(24, 120)) - retracted_ids
    )


def test_live_dispatch_is_calibrated_on_previously_observed_actuals(
    spark, awkward_data, lake
):
    land_in_random_order(spark, awkward_data, lake, OBSERVATIONS, WEATHER)
    with stop_at(f"{dispatch.LIVE_DISPATCH}/_commits/0000000002.json"):
        dispatch.stream_live_dispatch(spark, awkward_data, lake.root, FAST_BOOSTING)
    dispatch_df = to_pandas_utc(
        dispatch.stream_live_dispatch(spark, awkward_data, lake.root)
    )

    outer_query = (
        "FROM {} WHERE asset_id ^@ 'WIND_' AND wind_speed_forecast_ms IS NOT NULL"
    )
    expected = to_pandas_utc(
        run_reference_sql(awkward_data, "stream_weather_join", outer_query)
    )
    outer_query = (
        "SELECT asset_id, ts AS forecast_for_ts, power_mw AS target_power_mw FROM {}"
    )
    expected = expected.merge(
        to_pandas_utc(run_reference_sql(awkward_data, "kept_readings", outer_query)),
        how="left",
    )
    warm_up_end = expected.dropna(subset="target_power_mw").ts.quantile(0.2, "lower")
    columns = [*KEY, "wind_speed_forecast_ms", "target_power_mw"]
    assert_same_rows(dispatch_df[columns], expected[columns])
    is_model_forecast = dispatch_df.forecast_source == "model"
    assert is_model_forecast.equals(
        dispatch_df.ts >= warm_up_end + pd.Timedelta(days=1)
    )

    dates = dispatch_df.ts.dt.floor("D")
    for row in dispatch_df.itertuples():
        age_days = (row.ts.floor("D") - dates).dt.days
        calibration_df = dispatch_df[
            (dispatch_df.asset_id == row.asset_id) & age_days.between(2, 8)
        ]
        calibration_df = calibration_df.dropna(subset="absolute_error_mw")
        same_regime_df = calibration_df[calibration_df.wind_regime == row.wind_regime]
        errors = sorted(
            (
                same_regime_df if len(same_regime_df) >= 10 else calibration_df
            ).absolute_error_mw
        )
        if len(errors) < 10:
            assert pd.isna(row.conformal_radius_mw) and row.risk_class is None
        else:
            radius = errors[min(len(errors), -(-4 * (len(errors) + 1) // 5)) - 1]
            assert row.conformal_radius_mw == pytest.approx(radius)
            assert row.p10_mw == pytest.approx(max(row.p50_mw - radius, 0), abs=1e-6)


def test_live_forecasts_do_not_leak_future_actuals(spark, tmp_path):
    def run_dispatch(change_hour):
        def get_power(hour):
            return 900.0 * (hour >= change_hour) + 10 * (hour % 7)

        data_dir = write_tables(
            tmp_path / str(change_hour),
            energy_observations=[
                make_reading(h, h, power_mw=get_power(h)) for h in range(150)
            ],
            weather_forecast=[
                make_weather_forecast(h, h, speed=7.5) for h in range(174)
            ],
        )
        df = dispatch.stream_live_dispatch(
            spark, data_dir, settings=FAST_BOOSTING, training_share=0.4
        )
        return collect_tuples(
            df, "ts", "forecast_source", "p50_mw", "conformal_radius_mw"
        )

    # The model trains on hours 0 to 50; the last training label is observed at hour 74.
    baseline = run_dispatch(999)
    perturbed = run_dispatch(70)
    assert {row[1:3] for row in baseline[:74]} == {("physics", 1100 / 8)}
    assert (
        baseline[:74] == perturbed[:74]
        and baseline[74] != perturbed[74]
        and len(baseline) == 150
    )


def test_streaming_nowcasts_beat_persistence_on_holdout(spark, small_data):
    holdout_df = to_pandas_utc(
        run_reference_sql(small_data, "feature_table", TIME_HOLDOUT_QUERY)
    )
    scored_df = holdout_df.merge(
        to_pandas_utc(scoring.stream_nowcast_scoring(spark, small_data))
    )
    assert len(scored_df) == len(holdout_df)
    persistence_rmse = rmse(holdout_df.power_mw, holdout_df.power_mw_lag_1)
    assert rmse(scored_df.power_mw, scored_df.prediction_mw) < persistence_rmse


def test_live_prediction_intervals_have_about_80_percent_coverage(spark, small_data):
    dispatch_df = to_pandas_utc(dispatch.stream_live_dispatch(spark, small_data))
    evaluated_df = dispatch_df.dropna(subset=["target_power_mw", "conformal_radius_mw"])
    assert len(evaluated_df) > 500
    assert evaluated_df.interval_covered.mean() == pytest.approx(0.8, abs=0.07)
