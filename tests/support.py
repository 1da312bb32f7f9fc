"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fleetwatt import plain_sql, schemas
from fleetwatt.schemas import Table
from fleetwatt.sources import files

START = datetime(2026, 1, 1, tzinfo=UTC)
TABLES = [
    schemas.OBSERVATIONS,
    schemas.DELIVERIES,
    schemas.WEATHER,
    schemas.ASSETS,
    schemas.DAY_AHEAD_LOG,
    schemas.WIND_LOG,
    schemas.MODEL_RUNS,
    schemas.SETTLEMENT_PRICES,
    schemas.WEATHER_ISSUES,
]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2026-01-01 00:00 UTC (a Thursday)."""
    return START + timedelta(hours=hours)


def make_reading(
    reading_id: int, hours: float, asset_id: str | None = "WIND_A", **values
) -> dict:
    """Build a telemetry row with valid defaults, overridden by ``values``."""
    return {
        "reading_id": reading_id,
        "batch_id": 1,
        "received_at": at(hours + 1),
        "ts": at(hours),
        "asset_id": asset_id,
        "temperature_c": 5.0,
        "wind_speed_ms": 7.0,
        "cloud_cover": 0.2,
        "market_price_eur_mwh": 80.0,
        "grid_imbalance": 0.1,
        "power_mw": 100.0,
        "state_of_charge": None,
    } | values


def make_weather_forecast(
    weather_id: int, hours: float, speed=7.0, asset_id="WIND_A"
) -> dict:
    """Build a weather forecast row for the given hour."""
    return dict(
        zip(schemas.WEATHER.columns, (weather_id, at(hours), asset_id, 5.0, speed, 0.2))
    )


def make_wind_forecast(
    hours: float, actual, predicted, speed=7.0, asset_id="WIND_A"
) -> dict:
    """Build a wind forecast log row."""
    return dict(
        zip(schemas.WIND_LOG.columns, (at(hours), asset_id, speed, actual, predicted))
    )


def make_day_ahead_forecast(hours: float, actual, predicted, asset_id="WIND_A") -> dict:
    """Build a day-ahead forecast log row."""
    return dict(
        zip(
            schemas.DAY_AHEAD_LOG.columns, (at(hours), asset_id, 0.0, actual, predicted)
        )
    )


def make_settlement_price(
    price_id: int, hours: float, price, asset_id="WIND_A"
) -> dict:
    """Build a settlement price row for the given delivery hour."""
    return dict(
        zip(schemas.SETTLEMENT_PRICES.columns, (price_id, at(hours), asset_id, price))
    )


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write each table as Parquet and return the directory; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, optionally sorted by the ``order_by`` columns."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the columns as sorted tuples, with timestamps comparable to those from ``at``."""
    sorted_df = df.select(*columns).orderBy(*columns)
    return [tuple(row.values()) for row in sorted_df.toArrow().to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(
    data_dir: str, name: str, outer_query: str = "FROM {}"
) -> pd.DataFrame:
    """Run the named reference SQL on ``data_dir`` in DuckDB, as a subquery of ``outer_query``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'")
        return connection.sql(
            outer_query.format(f"({plain_sql.load_statement(name)})")
        ).df()


def to_pandas_utc(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame with timezone-aware timestamps normalized to UTC."""
    df = df.toArrow().to_pandas() if isinstance(df, DataFrame) else df.copy()
    for name in df.select_dtypes("datetimetz"):
        df[name] = df[name].dt.tz_convert("UTC").dt.as_unit("us")
    return df


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    atol: float = 1e-7,
) -> None:
    """Assert that two DataFrames are equal within numeric tolerance, ignoring row order."""
    actual, expected = to_pandas_utc(actual), to_pandas_utc(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    numeric_cols = list(actual.select_dtypes("number"))
    other_cols = [name for name in actual.columns if name not in numeric_cols]

    def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pd.DataFrame(
            {name: _as_text(pdf[name]) for name in other_cols}
            | {name: pdf[name].astype("float64") for name in numeric_cols}
        ).reset_index(drop=True)
        return pdf.loc[
            pdf.round(5).sort_values(other_cols + numeric_cols).index
        ].reset_index(drop=True)

    if len(actual):
        pd.testing.assert_frame_equal(
            normalize(actual), normalize(expected), rtol=1e-9, atol=atol
        )


def rmse(actual: pd.Series, predicted: pd.Series) -> float:
    return float(((actual - predicted) ** 2).mean() ** 0.5)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stop_at(control_file: str) -> Iterator[None]:
    """Inject a failure before a matching commit or marker write; expect the block to raise."""
    write_text = files.write_text

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if control_file in path:
            raise RuntimeError("stopped by the test")
        write_text(spark, path, text)

    with patch.object(files, "write_text", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _as_text(values: pd.Series) -> pd.Series:
    if pd.api.types.infer_dtype(values) in ("date", "datetime", "datetime64"):
        text = pd.to_datetime(values, utc=True).dt.as_unit("us").array.asi8.astype(str)
    else:
        text = [
            str(list(v)) if pd.api.types.is_list_like(v) else str(v) for v in values
        ]
    return pd.Series(text, index=values.index).where(values.notna(), "<null>")
