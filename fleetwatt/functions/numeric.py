"""Null-preserving numeric column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cos,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from fleetwatt.functions import ColumnOrName, as_column

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_CUTOFF = 40.0
_UNIFORM_BITS = 52


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies ``finite`` to each named column."""
    return {name: finite(name) for name in names}


def all_present(names: Iterable[str]) -> Column:
    """Check whether all of the named columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def clip(
    value: ColumnOrName,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clamp to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = clipped = as_column(value)
    if low is not None:
        clipped = greatest(clipped, lit(low))
    if high is not None:
        clipped = least(clipped, lit(high))
    return when(value.isNotNull(), clipped)


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` in integers, treating ``fraction`` as an exact decimal."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    return call_function("div", count * numerator, lit(denominator))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``ceil(count * fraction)`` in integers; doubles would round 100 * 0.55 up to 56."""
    return count - floor_fraction(count, 1 - fraction)


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF, within 1e-14 absolute error and exactly 0.5 at zero."""
    z = as_column(z)
    abs_z = clip(F.abs(z), high=_TAIL_CUTOFF)
    ratio = _evaluate_polynomial(abs_z, _TAIL_NUMERATOR) / _evaluate_polynomial(
        abs_z, _TAIL_DENOMINATOR
    )
    tail = exp(-0.5 * abs_z * abs_z) * ratio
    return when(z > 0, 1.0 - tail).otherwise(tail)


def deterministic_randn(seed: int, *key_cols: Column) -> Column:
    """Return a standard normal sample that depends only on the seed and the key columns.

    ``randn`` depends on partitioning and row order, so its values can change on a task retry or on
    another cluster. This applies the Box-Muller transform to two hashes instead.
    """

    def hash_to_uniform(stream_id: int) -> Column:
        hashed = xxhash64(lit(seed), lit(stream_id), *key_cols)
        return (
            shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    return sqrt(-2.0 * log(hash_to_uniform(0))) * cos(math.tau * hash_to_uniform(1))


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(lambda acc, c: acc * x + c, coefficients[1:], lit(coefficients[0]))
