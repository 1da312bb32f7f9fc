"""Input table schemas and column groups shared across the library."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetwatt.errors import MissingColumnsError

KEY = ["ts", "asset_id"]
POWER = "power_mw"
PRICE = "market_price_eur_mwh"
MEASURES = [
    "temperature_c",
    "wind_speed_ms",
    "cloud_cover",
    PRICE,
    "grid_imbalance",
    POWER,
    "state_of_charge",
]

# Maps each observed weather measure to its forecast column.
FORECAST_COLUMN_BY_MEASURE = {
    "temperature_c": "temperature_forecast_c",
    "wind_speed_ms": "wind_speed_forecast_ms",
    "cloud_cover": "cloud_cover_forecast",
}
WEATHER_VALUES = list(FORECAST_COLUMN_BY_MEASURE.values())
FORECAST_SPEED = FORECAST_COLUMN_BY_MEASURE["wind_speed_ms"]

# Target and prediction column names in the day-ahead and wind tables.
TARGET = "target_power_mw_24h"
PREDICTION = "prediction_mw"
WIND_TARGET = "target_power_mw"
WIND_PREDICTION = "final_prediction_mw"

HORIZON_HOURS = 24


@dataclass(frozen=True)
class Table:
    """An input table definition. ``arrival`` optionally names a column that increases in arrival order."""

    name: str
    columns: dict[str, DataType]
    arrival: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )


def _build_keyed_schema(*double_cols: str) -> dict[str, DataType]:
    return {"ts": TimestampType(), "asset_id": StringType()} | dict.fromkeys(
        double_cols, DoubleType()
    )


OBSERVATIONS = Table(
    "energy_observations",
    {"reading_id": LongType(), "batch_id": LongType(), "received_at": TimestampType()}
    | _build_keyed_schema(*MEASURES),
    arrival="reading_id",
)
DELIVERIES = Table(
    "observation_files",
    {
        "file_id": LongType(),
        "file_name": StringType(),
        "received_at": TimestampType(),
        "csv_text": StringType(),
    },
    arrival="file_id",
)
WEATHER = Table(
    "weather_forecast",
    {"weather_id": LongType()} | _build_keyed_schema(*WEATHER_VALUES),
    arrival="weather_id",
)
ASSETS = Table("assets", {"asset_id": StringType(), "capacity_mw": DoubleType()})
DAY_AHEAD_LOG = Table("day_ahead_log", _build_keyed_schema(POWER, TARGET, PREDICTION))
WIND_LOG = Table(
    "wind_forecast_log",
    _build_keyed_schema(FORECAST_SPEED, WIND_TARGET, WIND_PREDICTION),
)
MODEL_RUNS = Table(
    "model_runs",
    {
        "run_id": LongType(),
        "written_at": TimestampType(),
        "metadata_json": StringType(),
    },
    arrival="run_id",
)
SETTLEMENT_PRICES = Table(
    "settlement_prices",
    {"price_id": LongType()} | _build_keyed_schema(PRICE),
    arrival="price_id",
)
WEATHER_ISSUES = Table(
    "weather_issues", {"weather_id": LongType(), "issued_at": TimestampType()}
)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing columns. Only inspects the schema."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise MissingColumnsError(
            f"Missing columns in {source_name}: {', '.join(missing_cols)}"
        )
