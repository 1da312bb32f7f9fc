"""Chronological train/test splits.

The linearly interpolated quantile of n timestamps lies at or after the timestamp of rank
``floor(fraction * (n - 1)) + 1`` and before any later one. Using that timestamp as the cutoff
therefore gives exactly the same split as the quantile, without floating-point arithmetic.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, timestamp_micros, unix_micros, when

from fleetwatt.functions.numeric import floor_fraction
from fleetwatt.functions.utc import HOUR_MICROS, timestamp_literal
from fleetwatt.operators.groups import SkewAwareGroups, Rank

TRAIN_SHARE = 0.8

# Histogram bucket widths: an hour, a second, a millisecond and a microsecond.
_ZOOM_WIDTHS_MICROS = (HOUR_MICROS, 1_000_000, 1_000, 1)


def is_train() -> Column:
    """Return a predicate for rows in the training (earlier) split."""
    return col("split") == "train"


def is_test() -> Column:
    """Return a predicate for rows in the test (later) split."""
    return col("split") == "test"


def quantile_rank(fraction: float = TRAIN_SHARE) -> Rank:
    """Return a function giving the last rank at or before the interpolated quantile."""
    return lambda count: floor_fraction(count - 1, fraction) + 1


def positional_rank(fraction: float = TRAIN_SHARE) -> Rank:
    """Return a function giving the last rank in the first ``fraction`` of rows; 0 if under one row."""
    return lambda count: floor_fraction(count, fraction)


def compute_fleet_cutoff(df: DataFrame, fraction: float = TRAIN_SHARE) -> int | None:
    """Return the latest ``ts`` at or before the exact quantile of all ``ts``, in epoch microseconds.

    To avoid sorting the data, rows are counted per clock hour, then per second within the hour
    containing the quantile, and so on until one timestamp remains. Hourly data takes a single pass.
    """
    micros = unix_micros("ts")
    rank = None
    for width in _ZOOM_WIDTHS_MICROS:
        histogram = df.groupBy((micros - pmod(micros, width)).alias("start")).agg(
            F.count("*").alias("size"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        buckets = sorted(histogram.collect())
        if not buckets:
            return None
        if rank is None:
            rank = (
                math.floor(Fraction(str(fraction)) * (sum(b.size for b in buckets) - 1))
                + 1
            )
        for bucket in buckets:
            if rank <= bucket.size:
                break
            rank -= bucket.size
        if bucket.first == bucket.last:
            break
        df = df.where(
            col("ts").between(
                timestamp_literal(bucket.first), timestamp_literal(bucket.last)
            )
        )
    return bucket.first


def compute_fleet_quantile(df: DataFrame, fraction: float = TRAIN_SHARE) -> int | None:
    """Return the interpolated quantile of all ``ts``, rounded down to epoch microseconds.

    Unlike ``compute_fleet_cutoff``, it can also split timestamps between those in the input.
    """
    lower = compute_fleet_cutoff(df, fraction)
    if lower is None:
        return None
    later_micros = when(unix_micros("ts") > lower, unix_micros("ts"))
    count, later_count, upper = df.agg(
        F.count("*"), F.count(later_micros), F.min(later_micros)
    ).first()
    weight = Fraction(str(fraction)) * (count - 1) - (count - later_count - 1)
    return lower + math.floor(weight * (upper - lower)) if weight > 0 else lower


def split_fleet(df: DataFrame, fraction: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split`` using one global time cutoff. Scans the input, so materialize it first."""
    return df.withColumn(
        "split", _split_label(timestamp_literal(compute_fleet_cutoff(df, fraction)))
    )


def split_each_asset(assets: SkewAwareGroups, last_train_rank: Rank) -> SkewAwareGroups:
    """Add ``split`` using a per-asset cutoff: the asset's timestamp at ``last_train_rank``."""
    label = _split_label(timestamp_micros("_cutoff"))
    ranked = assets.with_ranked(unix_micros("ts"), {"_cutoff": last_train_rank})
    return ranked.transform(lambda df: df.withColumn("split", label).drop("_cutoff"))


def _split_label(cutoff: Column) -> Column:
    return when(col("ts") <= cutoff, "train").otherwise("test")
