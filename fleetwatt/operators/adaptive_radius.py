"""Adaptive conformal inference (based on Gibbs and Candès, 2021), with one update per day.

Each day's coverage depends on the radius produced by all earlier days, so days can't be processed
independently. Each farm's days are folded in one expression over error bins, each holding a
minimum, a maximum and a count. Regular farms use one bin per error.

For skewed farms, errors are aggregated into a few hundred bins per day, which narrow geometrically
towards an estimate of that day's radius. If no computed radius falls inside a bin, the result is
exact. Otherwise the computed radii become the next estimates. Each iteration resolves at least one
more day and greatly refines the rest, so it converges in a few iterations for any number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)

from fleetwatt.functions.assets import WIND
from fleetwatt.functions.numeric import clip
from fleetwatt.operators.conformal import (
    SCORE_COL,
    TARGET_COVERAGE,
    conformal_rank,
    compute_radii,
)
from fleetwatt.operators.groups import SkewAwareGroups
from fleetwatt.operators.joins import with_capacity
from fleetwatt.operators.readings import with_event_date
from fleetwatt.operators.slicing import small_group_rows
from fleetwatt.sources.scratch import materialize

STEP_CAPACITY_FRACTION = 0.1

_ASSET_DAY_KEY = ["asset_id", "event_date"]
_BINS_PER_DOUBLING = 8
# An error this close to the radius counts as covered, so rounding can't flip a tie.
_TOLERANCE_MW = 1e-7
_HISTORY_TYPE = (
    "array<struct<event_date:date, row_count:bigint, radius_mw:double, coverage:double,"
    " next_radius_mw:double, is_exact:boolean>>"
)


def compute_adaptive_radii(forecasts: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the radius, its coverage and the next day's radius per farm and ``event_date``."""
    errors = (
        with_event_date(forecasts)
        .dropna(subset=SCORE_COL)
        .select(*_ASSET_DAY_KEY, SCORE_COL)
    )
    row_counts = errors.groupBy("asset_id").count()
    skewed_farms = materialize(
        row_counts.where(col("count") > small_group_rows(forecasts.sparkSession))
    )
    history = _adapt_regular_farms(
        errors.join(skewed_farms, "asset_id", "anti"), assets
    )
    if not skewed_farms.isEmpty():
        history = history.unionByName(
            _adapt_skewed_farms(errors.join(skewed_farms, "asset_id", "semi"), assets)
        )
    return history.drop("is_exact")


def _adapt_regular_farms(errors: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the radius history for farms known to have few enough errors to fit in one row."""
    error = col(SCORE_COL)
    farms = _collect_daily_bins(
        errors.withColumns({"lowest": error, "highest": error, "size": lit(1)})
    )
    first_day_errors = col("days")[0].cells.lowest
    initial_radius = element_at(
        first_day_errors, conformal_rank()(F.size(first_day_errors)).cast("int")
    )
    return _compute_radius_history(
        with_capacity(farms, assets, WIND).withColumn("radius_mw", initial_radius)
    )


def _adapt_skewed_farms(errors: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the radius history for skewed farms by iterative, distributed binning of errors."""
    errors = materialize(errors)
    days = materialize(errors.select(*_ASSET_DAY_KEY).distinct())
    first_days = days.groupBy("asset_id").agg(F.min("event_date").alias("event_date"))
    initial_radii = compute_radii(
        SkewAwareGroups.of(errors.join(first_days, _ASSET_DAY_KEY, "semi"), "asset_id")
    )
    initial_state = materialize(with_capacity(initial_radii, assets, WIND))

    excess = col(SCORE_COL) - _max_covered_error(col("radius_mw"))
    bin_key = [excess > 0, floor(_BINS_PER_DOUBLING * log2(F.abs(excess)))]
    bin_bounds = [F.min(SCORE_COL).alias("lowest"), F.max(SCORE_COL).alias("highest")]
    history = days.join(initial_state, "asset_id")
    while True:
        errors_with_radius = errors.join(
            history.select(*_ASSET_DAY_KEY, "radius_mw"), _ASSET_DAY_KEY
        )
        bins = errors_with_radius.groupBy(*_ASSET_DAY_KEY, *bin_key).agg(
            *bin_bounds, count("*").alias("size")
        )
        history = materialize(
            _compute_radius_history(
                _collect_daily_bins(bins).join(initial_state, "asset_id")
            )
        )
        if history.where(~col("is_exact")).isEmpty():
            return history


def _collect_daily_bins(bins: DataFrame) -> DataFrame:
    """Return one row per farm, with its days and their bins sorted in ascending order."""
    sorted_bins = sort_array(collect_list(struct("lowest", "highest", "size")))
    day = struct("event_date", "row_count", "cells")
    return (
        bins.repartition("asset_id")
        .groupBy(*_ASSET_DAY_KEY)
        .agg(F.sum("size").alias("row_count"), sorted_bins.alias("cells"))
        .groupBy("asset_id")
        .agg(sort_array(collect_list(day)).alias("days"))
    )


def _compute_radius_history(farms: DataFrame) -> DataFrame:
    def append_day(history: Column, day: Column) -> Column:
        radius = coalesce(try_element_at(history, lit(-1)).next_radius_mw, "radius_mw")
        covered_bins = F.filter(
            day.cells, lambda error_bin: error_bin.lowest <= _max_covered_error(radius)
        )

        def estimate_coverage(bins: Column) -> Column:
            last_bin = try_element_at(bins, lit(-1))
            excess = greatest(last_bin.highest - _max_covered_error(radius), lit(0.0))
            estimated_misses = zeroifnull(
                try_divide(last_bin.size * excess, last_bin.highest - last_bin.lowest)
            )
            max_hits = aggregate(
                bins.size, lit(0).cast("long"), lambda total, size: total + size
            )
            return struct(
                ((max_hits - estimated_misses) / day.row_count).alias("share"),
                excess.alias("gap"),
            )

        def build_entry(coverage: Column) -> Column:
            metrics = [
                radius,
                coverage.share,
                _next_radius(radius, coverage.share),
                coverage.gap == 0,
            ]
            return struct(day.event_date, day.row_count, *metrics)

        # Transform a single-element array so that the element is evaluated only once.
        day_entry = transform(
            transform(array(covered_bins), estimate_coverage), build_entry
        )
        return concat(history, day_entry.cast(_HISTORY_TYPE))

    history = aggregate("days", array().cast(_HISTORY_TYPE), append_day)
    return farms.select("asset_id", inline(history))


def _max_covered_error(radius: Column) -> Column:
    """Return the largest error that a radius covers, including the rounding tolerance."""
    return radius + _TOLERANCE_MW


def _next_radius(radius: Column, coverage: Column) -> Column:
    capacity = col("capacity_mw")
    step = STEP_CAPACITY_FRACTION * capacity * (TARGET_COVERAGE - coverage)
    return clip(radius + step, 0.0, capacity)
