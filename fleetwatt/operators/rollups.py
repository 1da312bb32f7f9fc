"""Gold-layer aggregates of readings that are deduplicated by asset and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from fleetwatt.functions import utc
from fleetwatt.functions.assets import asset_type
from fleetwatt.operators.joins import with_capacity
from fleetwatt.schemas import POWER, PRICE

# Maps each average column of the gold rollup to its source measure.
GOLD_MEANS = {
    "avg_market_price": PRICE,
    "avg_temperature_c": "temperature_c",
    "avg_wind_speed_ms": "wind_speed_ms",
    "avg_cloud_cover": "cloud_cover",
    "avg_grid_imbalance": "grid_imbalance",
}


def fleet_total_aggregates() -> list[Column]:
    """Return aggregates for asset count and total power, which is 0 if all values are null."""
    return [
        count("*").alias("asset_count"),
        zeroifnull(F.sum(POWER)).alias("total_power_mw"),
    ]


def aggregate_by_asset_type(silver: DataFrame) -> DataFrame:
    """Sum power and average price, weather and grid imbalance per timestamp and asset type."""
    mean_aggs = [avg(measure).alias(name) for name, measure in GOLD_MEANS.items()]
    return silver.groupBy("ts", asset_type().alias("asset_type")).agg(
        *fleet_total_aggregates(), *mean_aggs
    )


def compute_daily_energy(silver: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute daily energy, revenue and capacity factor per asset.

    Hourly energy in MWh is the hour's mean power, so more frequent readings carry no extra weight.
    """
    hourly_df = (
        silver.dropna(subset=[POWER, PRICE])
        .groupBy("asset_id", utc.truncate_to_hour().alias("ts"))
        .agg(avg(POWER).alias("energy"), avg(PRICE).alias("price"))
    )
    daily_df = hourly_df.groupBy("asset_id", utc.date_of().alias("event_date")).agg(
        count("*").alias("hour_count"),
        F.sum("energy").alias("energy_mwh"),
        F.sum(col("energy") * col("price")).alias("revenue_eur"),
    )
    capacity_factor = col("energy_mwh") / (col("capacity_mw") * col("hour_count"))
    return with_capacity(daily_df, assets).select(
        *daily_df.columns, capacity_factor.alias("capacity_factor")
    )
