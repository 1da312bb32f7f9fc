"""Forecast robustness to the missing and late-arriving input data seen in production."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from fleetwatt.functions import accuracy, utc
from fleetwatt.models.specs import OUTAGE_NOWCAST, POINT_IN_TIME, BoostingParams
from fleetwatt.operators.features import build_complete_features
from fleetwatt.operators.point_in_time import build_point_in_time_samples
from fleetwatt.operators.reporting import nest_records, round_doubles
from fleetwatt.operators.splits import (
    compute_fleet_quantile,
    is_test,
    is_train,
    split_fleet,
)
from fleetwatt.plans.training import TrainingResult, holdout_error_aggregates
from fleetwatt.schemas import (
    FORECAST_COLUMN_BY_MEASURE,
    KEY,
    OBSERVATIONS,
    POWER,
    PREDICTION,
    WEATHER,
    WEATHER_ISSUES,
)
from fleetwatt.sources.lake import Lake
from fleetwatt.sources.scratch import materialize, scratch_scope
from fleetwatt.sources.tables import read_table, read_tables

OUTAGE_TABLE = "gold/outage_nowcast_predictions"
POINT_IN_TIME_CASES = "silver/point_in_time_cases"
POINT_IN_TIME_TABLE = "gold/point_in_time_predictions"

NO_OUTAGE, ALL_SENSORS = "none", "all"
OUTAGES = (*FORECAST_COLUMN_BY_MEASURE, ALL_SENSORS)


@scratch_scope()
def nowcast_sensor_outages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Train a nowcast model robust to weather sensor outages, and report its error per outage.

    Real outages are too rare to learn from, so each training row is augmented with a copy that has
    one simulated outage, chosen by a hash of its key. Test rows are scored under every outage.
    """
    lake = Lake(spark, output_dir)
    features = build_complete_features(read_table(spark, data_dir, OBSERVATIONS))
    split = split_fleet(
        materialize(features.select(*KEY, POWER, *OUTAGE_NOWCAST.features))
    )
    sampled_outage = lit(list(OUTAGES))[pmod(xxhash64(*KEY), len(OUTAGES))]
    augmented_train_df = _simulate_outages(
        split.where(is_train()), array(lit(NO_OUTAGE), sampled_outage)
    )
    training_result = TrainingResult.on(augmented_train_df, OUTAGE_NOWCAST, settings)

    test_df = _simulate_outages(split.where(is_test()), lit([NO_OUTAGE, *OUTAGES]))
    persistence = col("power_mw_lag_1").alias("persistence_mw")
    scored = training_result.model.predict(test_df).select(
        *KEY, "outage", POWER, persistence, PREDICTION
    )
    predictions = lake.write(OUTAGE_TABLE, scored)

    errors = nest_records(
        round_doubles(
            predictions.groupBy("outage").agg(*holdout_error_aggregates(POWER))
        ),
        [],
        "outages",
    )
    metrics = errors.withColumn("test_rows", zeroifnull(array_max("outages.test_rows")))
    replace(training_result, train_rows=training_result.train_rows // 2).publish(
        lake, metrics
    )
    return predictions


@scratch_scope()
def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingParams | None = None,
) -> DataFrame:
    """Backtest day-ahead forecasts using only data available 24 hours before each delivery hour.

    The training cutoff is the 0.8 quantile of the delivery hours. The model is trained on the
    labels known by then and evaluated on the hours with a later forecast cutoff.
    """
    lake = Lake(spark, output_dir)
    target = POINT_IN_TIME.label
    inputs = read_tables(spark, data_dir, OBSERVATIONS, WEATHER, WEATHER_ISSUES)
    samples = lake.refuse_to_empty(
        POINT_IN_TIME_CASES, build_point_in_time_samples(*inputs)
    )
    samples = lake.write(POINT_IN_TIME_CASES, samples)
    training_cutoff = utc.timestamp_literal(compute_fleet_quantile(samples))
    train_df = samples.where(col("target_known_at") <= training_cutoff)
    training_result = TrainingResult.on(train_df, POINT_IN_TIME, settings)

    scored = training_result.model.predict(
        samples.where(col("cutoff") > training_cutoff)
    )
    columns = [*KEY, target, "weather_id", "known_ts", "known_power_mw", PREDICTION]
    predictions = lake.write(POINT_IN_TIME_TABLE, scored.select(*columns))
    persistence_rmse = accuracy.rmse(target, "known_power_mw").alias(
        "persistence_rmse_mw"
    )
    training_result.publish(
        lake, predictions.agg(*holdout_error_aggregates(target), persistence_rmse)
    )
    return predictions


def _simulate_outages(df: DataFrame, outages: Column) -> DataFrame:
    """Explode each row into one copy per ``outage``, setting the failed sensors to null."""
    masked_columns = {
        sensor: when(~col("outage").isin(sensor, ALL_SENSORS), col(sensor))
        for sensor in FORECAST_COLUMN_BY_MEASURE
    }
    return df.withColumn("outage", explode(outages)).withColumns(masked_columns)
