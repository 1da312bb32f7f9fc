"""Plant performance relative to physical and market expectations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from fleetwatt.functions import physics, utc
from fleetwatt.functions.assets import WIND, is_type
from fleetwatt.functions.numeric import all_present
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.ranking import get_top_n_per_group
from fleetwatt.operators.readings import get_latest_readings
from fleetwatt.operators.series import hour_span_aggregates, with_run_id
from fleetwatt.schemas import KEY, POWER

SPEED = "wind_speed_ms"
SPEED_BIN_MS = 0.5

# An hour underperforms if expected / capacity >= the first ratio and actual / expected < the second.
UNDERPERFORMANCE_MIN_EXPECTED_RATIO = 0.25
UNDERPERFORMANCE_MAX_OUTPUT_RATIO = 0.5

# Search ranges, in m/s, for the cut-in and rated speeds of a fitted power curve.
CUT_IN_RANGE_MS = (2.0, 5.0)
RATED_RANGE_MS = (10.0, 15.0)


def get_plant_readings(
    observations: DataFrame, assets: DataFrame, asset_type: str
) -> SkewAwareGroups:
    """Return the latest readings for one asset type, with capacity added and grouped by plant."""
    plants = SkewAwareGroups.of(observations.where(is_type(asset_type)), "asset_id")
    return plants.transform(
        lambda df: with_capacity(get_latest_readings(df), assets, asset_type)
    )


def compute_power_deviations(
    readings: DataFrame, expected_power: Column, *extra_columns: Column
) -> DataFrame:
    """Return reported power, expected power and their difference for each reading."""
    return readings.select(
        *KEY,
        "capacity_mw",
        *extra_columns,
        POWER,
        expected_power.alias("expected_power_mw"),
    ).withColumn("deviation_mw", col(POWER) - col("expected_power_mw"))


def get_wind_samples(observations: DataFrame, assets: DataFrame) -> SkewAwareGroups:
    """Group readings that have speed and power by farm, adding the standard curve's ``physics_mw``."""
    farms = get_plant_readings(observations, assets, WIND).where(
        all_present([SPEED, POWER])
    )
    standard_power = (col("capacity_mw") * physics.power_curve(SPEED)).alias(
        "physics_mw"
    )
    return farms.transform(
        lambda df: df.select(*KEY, SPEED, POWER, "capacity_mw", standard_power)
    )


def compute_empirical_power_curve(samples: SkewAwareGroups) -> DataFrame:
    """Compute mean, exact median and mean standard-curve power per farm and wind speed bin."""
    binned = samples.where(col(SPEED) >= 0).with_columns(
        {"speed_bin": _speed_bin(SPEED_BIN_MS)}
    )
    bins = binned.store_heavy().with_median(POWER, "median_power_mw", by=["speed_bin"])
    return bins.summarize(
        count("*").alias("row_count"),
        avg(SPEED).alias("mean_speed_ms"),
        avg(POWER).alias("mean_power_mw"),
        any_value("median_power_mw").alias("median_power_mw"),
        avg("physics_mw").alias("mean_physics_mw"),
        by=["speed_bin"],
    )


def find_underperformance_episodes(
    samples: SkewAwareGroups, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive underperforming hours and the energy lost in each."""
    hourly_df = samples.with_columns({"hour": utc.epoch_hour()}).summarize(
        avg(POWER).alias("actual"),
        avg("physics_mw").alias("expected"),
        by=["capacity_mw", "hour"],
    )
    underperforming_df = hourly_df.where(
        (col("expected") >= UNDERPERFORMANCE_MIN_EXPECTED_RATIO * col("capacity_mw"))
        & (col("actual") < UNDERPERFORMANCE_MAX_OUTPUT_RATIO * col("expected"))
    )
    runs = with_run_id(underperforming_df, col("hour"), col("hour"), max_step=1)
    lost_energy = F.sum(col("expected") - col("actual")).alias("lost_mwh")
    episodes = runs.groupBy("asset_id", "run").agg(
        *hour_span_aggregates("hour"), lost_energy
    )
    return episodes.where(col("hour_count") >= min_hours).drop("run")


def fit_power_curves(
    samples: SkewAwareGroups, step_ms: float = SPEED_BIN_MS, min_rows: int = 100
) -> DataFrame:
    """Fit a least-squares power curve per farm by grid search over cut-in and rated speeds.

    For a curve shape f, the optimal rated power is sum(fy) / sum(ff). Speed bin edges align with
    the grid, so f is a single polynomial within a bin and both sums follow exactly from the bin's
    moments. Readings are therefore aggregated once, and the search runs on a few rows per farm.
    """
    bin_moments = _compute_bin_moments(samples, step_ms)
    grid = [
        sequence(lit(math.ceil(low / step_ms)), lit(math.floor(high / step_ms)))
        for low, high in (CUT_IN_RANGE_MS, RATED_RANGE_MS)
    ]
    candidates = bin_moments.withColumn("start", explode(grid[0])).withColumn(
        "top", explode(grid[1])
    )

    def sum_curve_terms(moments_col: str, degree: int) -> Column:
        """Sum f (degree 3) or ff (degree 6) with the moments' weights, by binomial expansion."""
        cut_in_offset = (col("bin") - col("start")) * step_ms
        ramp_width = (col("top") - col("start")) * step_ms
        ramp_sum = sum(
            math.comb(degree, k)
            * F.pow(cut_in_offset, degree - k)
            * col(moments_col)[k]
            for k in range(degree + 1)
        )
        plateau_case = when(col("bin") >= col("top"), col(moments_col)[0])
        return F.sum(
            plateau_case.when(
                cut_in_offset >= 0, ramp_sum / F.pow(ramp_width, degree)
            ).otherwise(0.0)
        )

    sums = candidates.groupBy("asset_id", "start", "top").agg(
        *[F.sum(name).alias(name) for name in ("row_count", "yy", "standard_error")],
        sum_curve_terms("power_moments", 3).alias("fy"),
        sum_curve_terms("speed_moments", 6).alias("ff"),
    )
    fits = (
        sums.where(col("row_count") >= min_rows)
        .withColumn("rated_power_mw", greatest(try_divide("fy", "ff"), lit(0.0)))
        .withColumn("error", F.abs(col("yy") - col("rated_power_mw") * col("fy")))
    )
    return get_top_n_per_group(fits, ["asset_id"], ["error", "start", "top"], 1).select(
        "asset_id",
        "row_count",
        sqrt(col("standard_error") / col("row_count")).alias("standard_rmse_mw"),
        (col("start") * step_ms).alias("cut_in_ms"),
        (col("top") * step_ms).alias("rated_speed_ms"),
        "rated_power_mw",
        sqrt(col("error") / col("row_count")).alias("fitted_rmse_mw"),
    )


def _speed_bin(width_ms: float) -> Column:
    return floor(col(SPEED) / width_ms)


def _compute_bin_moments(samples: SkewAwareGroups, step_ms: float) -> DataFrame:
    """Sum u^k and power * u^k per farm and speed bin, where u is the speed offset within the bin.

    Speeds at which every candidate curve is zero go into bin 0, and those at which every candidate
    is at rated power go into the last bin.
    """
    speed, power = col(SPEED), col(POWER)
    in_operating_range = speed.between(CUT_IN_RANGE_MS[0], physics.CUT_OUT_MS)
    last_bin = lit(math.floor(RATED_RANGE_MS[1] / step_ms))
    bin_index = when(
        in_operating_range, least(_speed_bin(step_ms), last_bin)
    ).otherwise(0)
    binned = samples.with_columns({"bin": bin_index, "u": speed - bin_index * step_ms})
    monomials = [math.prod([col("u")] * k, start=lit(1.0)) for k in range(7)]
    return binned.summarize(
        count("*").alias("row_count"),
        F.sum(power * power).alias("yy"),
        F.sum(F.pow(power - col("physics_mw"), 2)).alias("standard_error"),
        array(*[F.sum(term) for term in monomials]).alias("speed_moments"),
        array(*[F.sum(power * term) for term in monomials[:4]]).alias("power_moments"),
        by=["bin"],
    )
