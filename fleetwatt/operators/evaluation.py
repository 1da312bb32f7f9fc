"""Accuracy metrics for day-ahead forecasts with known actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from fleetwatt.functions import accuracy, utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.functions.numeric import finite, finite_columns
from fleetwatt.operators.ranking import (
    deduplicate_keep_last,
    with_row_number,
    get_top_n_per_group,
)
from fleetwatt.operators.reporting import with_overall_scope
from fleetwatt.schemas import HORIZON_HOURS, KEY, POWER, PREDICTION, PRICE, TARGET

WORST_PER_ASSET = 10
WORST_OVERALL = 20
HEALTH_WINDOW_DAYS = 7

# Tolerance in MW, so that rounding errors don't flag a model as worse than persistence.
_DEGRADATION_TOLERANCE_MW = 1e-6


def is_scored() -> Column:
    """Return whether the actual and predicted values are both finite."""
    return finite(TARGET).isNotNull() & finite(PREDICTION).isNotNull()


def filter_scored_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with finite actual and predicted values."""
    return forecasts.where(is_scored())


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Add the signed, absolute and percentage error. Non-finite inputs become null."""
    numeric_cols = [
        name for name in (POWER, TARGET, PREDICTION) if name in forecasts.columns
    ]
    return forecasts.withColumns(finite_columns(numeric_cols)).withColumns(
        {
            "error_mw": accuracy.error(TARGET, PREDICTION),
            "absolute_error_mw": accuracy.absolute_error(TARGET, PREDICTION),
            "error_pct": accuracy.percentage_error(TARGET, PREDICTION),
        }
    )


def compute_accuracy_by_asset(scored: DataFrame) -> DataFrame:
    """Compute health and error metrics per asset and overall."""
    return (
        with_overall_scope(scored)
        .groupBy("scope", "asset_id")
        .agg(
            accuracy.health(accuracy.mae(TARGET, PREDICTION)).alias("health"),
            F.count("*").alias("row_count"),
            *accuracy.mae_and_rmse(TARGET, PREDICTION),
            accuracy.bias(TARGET, PREDICTION).alias("bias_mw"),
            accuracy.mape(TARGET, PREDICTION).alias("mape_pct"),
            avg(TARGET).alias("mean_actual_mw"),
            avg(PREDICTION).alias("mean_prediction_mw"),
        )
    )


def compute_accuracy_by_hour(scored: DataFrame) -> DataFrame:
    """Compute MAE and RMSE by UTC hour of day, per asset and overall."""
    return (
        with_overall_scope(scored.withColumn("hour", utc.hour_of_day()))
        .groupBy("scope", "asset_id", "hour")
        .agg(
            F.count("*").alias("row_count"), *accuracy.mae_and_rmse(TARGET, PREDICTION)
        )
    )


def format_error_records(scored: DataFrame) -> DataFrame:
    """Select the key, actual, prediction and absolute error for reports and responses."""
    error = accuracy.absolute_error(TARGET, PREDICTION).alias("absolute_error_mw")
    return scored.select(*KEY, col(TARGET).alias("actual_mw"), PREDICTION, error)


def get_top_errors_per_asset(df: DataFrame, count: int = WORST_PER_ASSET) -> DataFrame:
    """Return each asset's top rows by ``absolute_error_mw``, breaking ties by earliest time."""
    non_null_errors = df.dropna(subset="absolute_error_mw")
    order_by = [desc("absolute_error_mw"), "ts"]
    top_errors = get_top_n_per_group(
        non_null_errors, ["asset_id"], order_by, count, rank="error_rank"
    )
    return top_errors.select("asset_id", "error_rank", *df.drop("asset_id").columns)


def get_top_errors_overall(df: DataFrame, count: int = WORST_OVERALL) -> DataFrame:
    """Return the fleet's top rows by ``absolute_error_mw``, breaking ties by time and asset."""
    order_by = [-col("absolute_error_mw"), *KEY]
    top_errors = df.dropna(subset="absolute_error_mw").orderBy(*order_by).limit(count)
    return with_row_number(top_errors, order_by, "error_rank")


def get_last_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the last ``limit`` rows by asset and timestamp, numbered in that order."""
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}")
    tail = df.orderBy(desc("asset_id"), desc("ts")).limit(limit)
    return with_row_number(tail, ["asset_id", "ts"], "row_no")


def compute_skill_vs_physics(
    df: DataFrame, actual_col: str, physics_col: str, prediction_col: str, *by: str
) -> DataFrame:
    """Compare model and physics baseline errors per group, with improvement in MW and percent."""
    errors = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *accuracy.mae_and_rmse(actual_col, physics_col, "physics_"),
        *accuracy.mae_and_rmse(actual_col, prediction_col, "model_"),
    )
    metric_cols = {
        name: (f"physics_{name}_mw", f"model_{name}_mw") for name in ("mae", "rmse")
    }
    return errors.withColumns(
        {
            f"{name}_improvement_mw": col(baseline) - col(model)
            for name, (baseline, model) in metric_cols.items()
        }
        | {
            f"{name}_improvement_pct": accuracy.improvement_pct(*cols)
            for name, cols in metric_cols.items()
        }
    )


def compute_skill_vs_persistence(scored: DataFrame) -> DataFrame:
    """Compare model MAE with the persistence baseline (current power) per asset type and date."""
    daily_errors = (
        scored.where(finite(POWER).isNotNull())
        .groupBy("asset_id", utc.date_of().alias("event_date"))
        .agg(
            F.count("*").alias("rows"),
            accuracy.mae(TARGET, PREDICTION).alias("model"),
            accuracy.mae(TARGET, POWER).alias("persistence"),
        )
    )
    model_mae = accuracy.weighted_mean("model", "rows")
    persistence_mae = accuracy.weighted_mean("persistence", "rows")
    return daily_errors.groupBy(asset_type().alias("asset_type"), "event_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("asset_count"),
        model_mae.alias("model_mae_mw"),
        persistence_mae.alias("persistence_mae_mw"),
        accuracy.improvement_pct(persistence_mae, model_mae).alias("improvement_pct"),
        count_if(col("model") - col("persistence") > _DEGRADATION_TOLERANCE_MW).alias(
            "worse_assets"
        ),
    )


def get_latest_per_delivery_hour(forecasts: DataFrame) -> DataFrame:
    """Keep the latest forecast per asset and ``delivery_hour`` to avoid double counting."""
    delivery_hour = utc.truncate_to_hour(utc.add_hours("ts", HORIZON_HOURS))
    hourly = forecasts.withColumn("delivery_hour", delivery_hour)
    return deduplicate_keep_last(hourly, ["delivery_hour", "asset_id"], "ts")


def compute_portfolio_errors(scored: DataFrame) -> DataFrame:
    """Compute hourly totals per asset type, with net (signed) and gross (absolute) errors."""
    return (
        get_latest_per_delivery_hour(scored)
        .groupBy("delivery_hour", asset_type().alias("asset_type"))
        .agg(
            F.count("*").alias("asset_count"),
            F.sum(TARGET).alias("actual_mw"),
            F.sum(PREDICTION).alias("prediction_mw"),
            F.sum(accuracy.error(TARGET, PREDICTION)).alias("net_error_mw"),
            F.sum(accuracy.absolute_error(TARGET, PREDICTION)).alias("gross_error_mw"),
        )
    )


def compute_imbalance_costs(scored: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute imbalance energy and its market value per asset and delivery date.

    Each hour counts once, at its latest published price. If that is missing, the hour is unpriced.
    """
    join_keys = ["delivery_hour", "asset_id"]
    error = accuracy.error(TARGET, PREDICTION)
    imbalances = get_latest_per_delivery_hour(scored).select(
        *join_keys, error.alias("missing_mwh")
    )
    latest_prices = deduplicate_keep_last(
        prices.withColumnRenamed("ts", "delivery_hour"), join_keys, "price_id"
    )
    price = finite(PRICE)
    energy = when(price.isNotNull(), col("missing_mwh"))
    zero = lit(0.0)
    metrics = {
        "shortfall_mwh": greatest(energy, zero),
        "surplus_mwh": greatest(-energy, zero),
        "net_cost_eur": energy * price,
        "gross_cost_eur": F.abs(energy * price),
    }
    return (
        imbalances.join(latest_prices, join_keys, "left")
        .groupBy("asset_id", utc.date_of("delivery_hour").alias("delivery_date"))
        .agg(
            F.count("*").alias("hour_count"),
            count_if(price.isNull()).alias("unpriced_hours"),
            *[zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()],
        )
    )


def compute_rolling_health(scored: DataFrame) -> DataFrame:
    """Compute each asset's health over a rolling seven calendar days and flag degradations."""
    daily_errors = scored.groupBy("asset_id", utc.date_of().alias("event_date")).agg(
        F.count("*").alias("rows"),
        F.sum(accuracy.absolute_error(TARGET, PREDICTION)).alias("error"),
    )
    asset_window = Window.partitionBy("asset_id").orderBy("day")
    rolling_window = asset_window.rangeBetween(1 - HEALTH_WINDOW_DAYS, 0)
    rolling_metrics = (
        daily_errors.withColumn("day", unix_date("event_date"))
        .withColumn("week_rows", F.sum("rows").over(rolling_window))
        .withColumn(
            "week_mae_mw", F.sum("error").over(rolling_window) / col("week_rows")
        )
        .withColumn("level", accuracy.health_level("week_mae_mw"))
    )
    worsened = col("level") > lag("level").over(asset_window)
    return rolling_metrics.select(
        "asset_id",
        "event_date",
        (col("error") / col("rows")).alias("day_mae_mw"),
        "week_rows",
        "week_mae_mw",
        accuracy.health("week_mae_mw").alias("health"),
        coalesce(worsened, lit(False)).alias("worsened"),
    )
