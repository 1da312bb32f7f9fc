"""Labels, features and hyperparameters for each forecast model."""

from __future__ import annotations

from dataclasses import dataclass, replace

from fleetwatt.functions.assets import BATTERY, SOLAR, WIND
from fleetwatt.schemas import (
    FORECAST_COLUMN_BY_MEASURE,
    HORIZON_HOURS,
    POWER,
    PRICE,
    TARGET,
    WEATHER_VALUES,
)

MIN_ROWS_PER_MODEL = 100


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    ``learning_rate`` is the fraction of the residual that each tree after the first corrects. Each
    level of each tree takes a pass over the data, so the default tree count is the point at which
    doubling it reduces a fleet model's validation error by less than one percent.
    """

    trees: int = 40
    depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 0.85
    feature_share: float = 0.85
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class ModelSpec:
    """A model's features, label and hyperparameters. ``thorough`` trains longer than ``default``."""

    name: str
    features: tuple[str, ...]
    thorough: BoostingParams
    label: str = TARGET
    horizon_hours: int = HORIZON_HOURS
    may_be_missing: tuple[str, ...] = ()
    default: BoostingParams = BoostingParams()


_CALENDAR_FEATURES = ("hour", "dayofweek")
_MARKET_FEATURES = (PRICE, "grid_imbalance")
_POWER_HISTORY_FEATURES = ("power_mw_lag_1", "power_mw_lag_24", "power_roll_6")
_COMMON_FEATURES = (*_MARKET_FEATURES, *_CALENDAR_FEATURES, *_POWER_HISTORY_FEATURES)
_WIND_COMMON_FEATURES = (
    *WEATHER_VALUES,
    "wind_power_curve_factor",
    "historical_capacity_factor",
    "historical_capacity_factor_24h",
    "power_roll_6",
    *_CALENDAR_FEATURES,
    *_MARKET_FEATURES,
)
_DAY_AHEAD_PARAMS = BoostingParams(trees=500, learning_rate=0.05)
# A few trees are enough to fit the power curve's residuals; more increase the validation error.
_RESIDUAL_PARAMS = BoostingParams(trees=10)

NOWCAST = ModelSpec(
    "nowcast",
    (
        *FORECAST_COLUMN_BY_MEASURE,
        *_COMMON_FEATURES,
        "market_price_eur_mwh_lag_1",
        "price_roll_6",
    ),
    BoostingParams(trees=300, learning_rate=0.05),
    label=POWER,
    horizon_hours=0,
    may_be_missing=(*FORECAST_COLUMN_BY_MEASURE, *_MARKET_FEATURES),
)
# The rolling nowcast also needs the asset type, one-hot encoded.
TYPE_FLAGS = {
    f"is_{asset_type.lower()}": asset_type for asset_type in (SOLAR, WIND, BATTERY)
}
ROLLING_NOWCAST = replace(
    NOWCAST, name="hourly_outlook", features=(*NOWCAST.features, *TYPE_FLAGS)
)
OUTAGE_NOWCAST = replace(NOWCAST, name="outage_nowcast")
DAY_AHEAD = ModelSpec(
    "day_ahead", (*WEATHER_VALUES, *_COMMON_FEATURES, "price_roll_6"), _DAY_AHEAD_PARAMS
)
WIND_PHYSICS = ModelSpec(
    "wind_physics",
    (*_WIND_COMMON_FEATURES, "physics_wind_power_mw"),
    BoostingParams(trees=600, learning_rate=0.04, feature_share=0.9),
    default=_RESIDUAL_PARAMS,
)
WIND_RESIDUAL = ModelSpec(
    "wind_residual",
    (
        *_WIND_COMMON_FEATURES,
        "physics_forecast_mw",
        "wind_speed_squared",
        "wind_speed_cubed",
    ),
    BoostingParams(
        trees=700, depth=5, learning_rate=0.035, feature_share=0.9, min_leaf_rows=5
    ),
    label="physics_residual_mw",
    default=_RESIDUAL_PARAMS,
)
# Corrects the physics forecast from the current reading only, so streaming inference is stateless.
LIVE_WIND = ModelSpec(
    "live_wind",
    (
        *WEATHER_VALUES,
        "wind_power_curve_factor",
        "physics_forecast_mw",
        "capacity_mw",
        POWER,
    ),
    WIND_RESIDUAL.thorough,
    label="physics_residual_mw",
    may_be_missing=("temperature_forecast_c", "cloud_cover_forecast", POWER),
    default=_RESIDUAL_PARAMS,
)
# Features as of one day before the delivery hour. Any of them may be null.
_POINT_IN_TIME_FEATURES = (
    *WEATHER_VALUES,
    "known_power_mw",
    "known_price",
    "known_age_hours",
    "known_mean_mw",
    "known_peak_mw",
    "weather_power_mw",
)
POINT_IN_TIME = ModelSpec(
    "point_in_time",
    (*_POINT_IN_TIME_FEATURES, *_CALENDAR_FEATURES, *TYPE_FLAGS),
    _DAY_AHEAD_PARAMS,
    label="target_power_mw",
    may_be_missing=_POINT_IN_TIME_FEATURES,
)

# Day-ahead features by asset type, shared by the per-type and the per-asset models.
SPECS_BY_TYPE = {
    asset_type: ModelSpec(
        f"day_ahead_{asset_type.lower()}",
        (*type_features, *_COMMON_FEATURES),
        _DAY_AHEAD_PARAMS,
    )
    for asset_type, type_features in {
        SOLAR: ("temperature_forecast_c", "cloud_cover_forecast"),
        WIND: ("temperature_forecast_c", "wind_speed_forecast_ms"),
        BATTERY: ("state_of_charge", "price_roll_6"),
    }.items()
}
