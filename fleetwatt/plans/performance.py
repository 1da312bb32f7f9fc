"""Plant performance: actual versus expected power, power curves, energy and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.functions import physics
from fleetwatt.functions.assets import BATTERY, SOLAR, WIND
from fleetwatt.operators import performance
from fleetwatt.operators.groups import apply_per_group
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.operators.rollups import compute_daily_energy
from fleetwatt.schemas import ASSETS, OBSERVATIONS, PRICE
from fleetwatt.sources.tables import read_tables


def solar_expected_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each solar park's expected power from time of day, season, cloud and temperature."""
    plant_readings = performance.get_plant_readings(
        *_read_observations_and_assets(spark, data_dir), SOLAR
    )
    expected_power = physics.solar_power(
        "ts", "cloud_cover", "temperature_c", "capacity_mw"
    )
    return performance.compute_power_deviations(plant_readings.rows(), expected_power)


def wind_expected_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wind farm's expected power from observed wind speed and air density."""
    plant_readings = performance.get_plant_readings(
        *_read_observations_and_assets(spark, data_dir), WIND
    )
    expected_power = physics.wind_power("wind_speed_ms", "temperature_c", "capacity_mw")
    curve_factor = physics.power_curve("wind_speed_ms").alias("wind_power_curve_factor")
    return performance.compute_power_deviations(
        plant_readings.rows(), expected_power, curve_factor
    )


def battery_dispatch_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each battery's rule-based dispatch from price and grid imbalance."""
    plant_readings = performance.get_plant_readings(
        *_read_observations_and_assets(spark, data_dir), BATTERY
    )
    expected_power = physics.battery_power(PRICE, "grid_imbalance", "capacity_mw")
    return performance.compute_power_deviations(plant_readings.rows(), expected_power)


def empirical_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wind farm's empirical power curve and compare it with the standard curve."""
    samples = performance.get_wind_samples(
        *_read_observations_and_assets(spark, data_dir)
    )
    return performance.compute_empirical_power_curve(samples)


def power_curve_fit(
    spark: SparkSession, data_dir: str, step_ms: float = performance.SPEED_BIN_MS
) -> DataFrame:
    """Fit the cut-in speed, rated speed and rated power of each wind farm."""
    samples = performance.get_wind_samples(
        *_read_observations_and_assets(spark, data_dir)
    )
    return performance.fit_power_curves(samples, step_ms)


def underperformance_episodes(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """Find periods in which a wind farm's output was far below its expected power."""
    samples = performance.get_wind_samples(
        *_read_observations_and_assets(spark, data_dir)
    )
    return performance.find_underperformance_episodes(samples, min_hours)


def daily_energy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate telemetry into daily energy, market value and capacity factor per asset."""
    observations, assets = _read_observations_and_assets(spark, data_dir)
    return apply_per_group(
        observations,
        "asset_id",
        lambda df: compute_daily_energy(get_latest_readings(df), assets),
    )


def _read_observations_and_assets(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, OBSERVATIONS, ASSETS)
