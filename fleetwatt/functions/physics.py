"""Physical models of expected wind, solar and battery power output."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofyear, least, lit, sin, when

from fleetwatt.functions import ColumnOrName, as_column, utc
from fleetwatt.functions.numeric import clip

# Cut-in, rated and cut-out wind speeds (m/s) of the standard turbine.
CUT_IN_MS = 3.0
RATED_MS = 12.0
CUT_OUT_MS = 25.0

# Inclusive upper bound on forecast wind speed (m/s) for each wind regime.
REGIME_LIMITS_MS = {"LOW": 6.0, "MEDIUM": 10.0, "HIGH": 14.0, "EXTREME": math.inf}


def power_curve(
    speed: ColumnOrName,
    cut_in: float = CUT_IN_MS,
    rated: float = RATED_MS,
    cut_out: float = CUT_OUT_MS,
) -> Column:
    """Return turbine output as a fraction of capacity: cubic up to the rated speed, then flat.

    Returns 0 below cut-in, above cut-out and for a null speed.
    """
    speed = as_column(speed)
    ramp = F.pow((speed - cut_in) / (rated - cut_in), 3)
    return when(speed.between(cut_in, cut_out), least(ramp, lit(1.0))).otherwise(0.0)


def wind_regime(speed: ColumnOrName) -> Column:
    """Bucket a wind speed into its regime; null if the speed is null."""
    speed = as_column(speed)
    return coalesce(
        *[when(speed <= limit, name) for name, limit in REGIME_LIMITS_MS.items()]
    )


def wind_power(
    speed: ColumnOrName, temperature: ColumnOrName, capacity: ColumnOrName
) -> Column:
    """Return expected wind power in MW, with a temperature-based air density correction."""
    capacity = as_column(capacity)
    density_factor = clip(1 - 0.003 * (as_column(temperature) - 15), 0.90, 1.10)
    return clip(capacity * power_curve(speed) * density_factor, 0.0, capacity)


def daylight(hour: ColumnOrName) -> Column:
    """Return solar elevation as a fraction of its noon peak, exactly 0 from 18:00 through 06:00."""
    hour = as_column(hour)
    return when((hour <= 6) | (hour >= 18), 0.0).otherwise(
        sin(math.pi * (hour - 6) / 12)
    )


def solar_power(
    ts: ColumnOrName,
    cloud_cover: ColumnOrName,
    temperature: ColumnOrName,
    capacity: ColumnOrName,
) -> Column:
    """Return expected solar power in MW from hour, season, cloud cover and panel temperature."""
    capacity = as_column(capacity)
    seasonal_factor = 0.85 + 0.15 * sin(
        math.tau * (dayofyear(utc.date_of(ts)) - 80) / 365
    )
    clear_sky_mw = capacity * daylight(utc.hour_of_day(ts)) * seasonal_factor
    efficiency = clip(1 - 0.004 * (as_column(temperature) - 25), 0.85, 1.10)
    return clip(
        clear_sky_mw * (1 - 0.85 * as_column(cloud_cover)) * efficiency, 0.0, capacity
    )


def battery_power(
    price: ColumnOrName, imbalance: ColumnOrName, capacity: ColumnOrName
) -> Column:
    """Return rule-based battery power in MW, which decreases as price and imbalance increase."""
    capacity = as_column(capacity)
    signal = 0.55 * (as_column(price) - 72) + 25 * as_column(imbalance)
    return clip(-signal, -capacity, capacity)
