"""Tests that histogram training on large tables matches MLlib without its per-row objects."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from fleetwatt import cli
from fleetwatt.models import boosting, histogram_trees
from fleetwatt.models.boosting import BoostedModel
from fleetwatt.models.specs import BoostingParams, ModelSpec
from tests.support import assert_same_rows, to_pandas_utc, settings

FAST_BOOSTING = BoostingParams(trees=3, depth=3)
SPEC = ModelSpec(
    "plant", ("a", "b", "c", "flat"), FAST_BOOSTING, "y", may_be_missing=("c",)
)
LARGE_DATA_CONF = {boosting.SMALL_FIT_CONF_KEY: 0}


@pytest.fixture
def rows(spark):
    features_df = spark.range(4000, numPartitions=2).selectExpr(
        "timestamp_seconds(id) AS ts",
        "'WIND_A' AS asset_id",
        "pmod(hash(id, 1), 50) / 7 AS a",
        "pmod(hash(id, 2), 24) AS b",
        "nullif(pmod(hash(id, 3), 6), 0) / 3 AS c",
        "1D AS flat",
    )
    return features_df.withColumn(
        "y", expr("a * b + coalesce(9 * c, 70) + pmod(hash(ts), 100) / 9")
    )


def test_histogram_fit_matches_mllib_without_subsampling(
    spark, rows, lake, monkeypatch
):
    monkeypatch.setattr(histogram_trees, "_TREES_PER_LINEAGE", 2)
    no_subsampling = replace(FAST_BOOSTING, trees=4, row_share=1.0, feature_share=1.0)
    (mllib_model,), _ = boosting.fit(rows, SPEC, no_subsampling)
    with settings(spark, LARGE_DATA_CONF):
        (histogram_model,), row_count = boosting.fit(rows, SPEC, no_subsampling)
    histogram_model.save(spark, lake.path("model"))
    loaded = BoostedModel.load(spark, lake.path("model"))
    assert row_count == 4000
    assert_same_rows(loaded.predict(rows), mllib_model.predict(rows), atol=1e-4)
    assert dict(loaded.importances()) == pytest.approx(
        dict(mllib_model.importances()), abs=2e-5
    )


def test_histogram_fit_is_independent_of_partitioning(spark, rows):
    with settings(spark, LARGE_DATA_CONF):
        (baseline, reseeded), _ = boosting.fit(
            rows, SPEC, FAST_BOOSTING, replace(FAST_BOOSTING, seed=1)
        )
        (repartitioned,), _ = boosting.fit(rows.repartition(5), SPEC, FAST_BOOSTING)
    assert_same_rows(repartitioned.predict(rows), baseline.predict(rows), atol=0)
    assert reseeded.importances() != baseline.importances()


@pytest.mark.parametrize(
    "job, figure",
    [
        ("champion_model_selection", "check_mae_mw"),
        ("nowcast_sensor_outages", "prediction_mw"),
        ("rolling_origin_backtest", "rmse_mw"),
        ("stream_nowcast_scoring", "prediction_mw"),
        ("model_settings_search", "validation_rmse_mw"),
        ("day_ahead_feature_importance", "importance"),
        ("point_in_time_backtest", "prediction_mw"),
        ("nowcast_training", "prediction_mw"),
        ("day_ahead_training", "prediction_mw"),
        ("type_day_ahead_training", "prediction_mw"),
    ],
)
def test_job_bypasses_mllib_training_for_large_tables(
    spark, small_data, monkeypatch, job, figure
):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib got the rows")
    )
    params = replace(FAST_BOOSTING, trees=2)
    options = {"settings": params}
    if job == "model_settings_search":
        options = {"candidates": [params, replace(params, depth=2, bins=16)]}
    with settings(spark, LARGE_DATA_CONF):
        result = to_pandas_utc(cli.discover_jobs()[job](spark, small_data, **options))
    assert result[figure].nunique() > 1
