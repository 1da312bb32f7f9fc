"""A small synthetic fleet dataset covering every edge case that the input tables allow.

The malformed CSV files and metadata documents below are deliberately corrupted for the tests.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from fleetwatt.schemas import DELIVERIES, MEASURES, WEATHER_VALUES
from tests.support import (
    at,
    make_reading,
    make_settlement_price,
    make_wind_forecast,
    write_tables,
)

SKEWED_FARM = "WIND_BUSY"
HOURS = 264
HEADER = ",".join(["timestamp", "asset_id", *MEASURES])

_REGULAR_ASSET_IDS = ["WIND_A", "WIND_Ö", "SOLAR_A", "BATTERY_A", "HYDRO_A"]
_EDGE_CASE_ASSET_IDS = [
    "ALL",
    "",
    "_A",
    " WIND_A",
    "wind_a",
    "WIND",
    'WIND_"q",1',
    "WIND_" + "x" * 400,
]
_INVALID_VALUES = [None, math.nan, math.inf, -math.inf]
_PRE_EPOCH_HOURS = -500_000.25


def write_edge_case_fleet(data_dir: Path) -> str:
    rng = random.Random(7)
    capacities = {
        "WIND_A": 600.0,
        "WIND_Ö": math.nan,
        SKEWED_FARM: 0.0,
        "SOLAR_A": math.inf,
    }
    capacities |= {
        "BATTERY_A": None,
        "WIND_SILENT": 300.0,
        "WIND_IDLE": -5.0,
        "ALL": 10.0,
    }
    observations = _generate_observations(rng)
    weather = _generate_weather(rng)
    return write_tables(
        data_dir,
        energy_observations=observations,
        weather_forecast=weather,
        assets=[
            {"asset_id": asset_id, "capacity_mw": capacity}
            for asset_id, capacity in capacities.items()
        ],
        day_ahead_log=_generate_day_ahead_log(rng),
        wind_forecast_log=_generate_wind_log(rng),
        observation_files=_generate_deliveries(),
        model_runs=_generate_model_runs(),
        settlement_prices=_generate_prices(rng),
        weather_issues=_generate_issue_times(rng, weather),
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.01
) -> float | None:
    return (
        rng.choice(_INVALID_VALUES) if rng.random() < probability else round(value, 2)
    )


def _wind_speed_at(hours: float) -> float:
    return 11 + 9 * math.sin(hours / 9) + 8 * (int(hours) % 97 == 0)


def _generate_asset_hours(rng: random.Random) -> list[tuple[str, float]]:
    """Generate (asset, hour) keys with gaps, edge-case IDs, and a farm skewed towards one hour."""
    keys = [
        (a, h)
        for a in [*_REGULAR_ASSET_IDS, SKEWED_FARM]
        for h in range(HOURS)
        if rng.random() > 0.03
    ]
    keys = [(a, h) for a, h in keys if a != "WIND_Ö" or not 60 < h < 130]
    keys += [(SKEWED_FARM, 140 + rng.random()) for _ in range(500)]
    keys += [(SKEWED_FARM, rng.uniform(0, HOURS)) for _ in range(200)]
    return [
        *keys,
        *[(a, h) for a in _EDGE_CASE_ASSET_IDS for h in (3, 200)],
        ("WIND_A", _PRE_EPOCH_HOURS),
    ]


def _generate_observations(rng: random.Random) -> list[dict]:
    keys = _generate_asset_hours(rng)
    keys += rng.sample(keys, 120) + [("SOLAR_A", 100)] * 400 + [(None, 5)] * 3
    reading_ids = rng.sample(range(-100, 10 * len(keys)), len(keys))
    rows = []
    for reading_id, (asset_id, hours) in zip(reading_ids, keys):
        availability = 0.1 if 20 < hours < 40 or 150 < hours < 190 else 1.0
        power = (
            600 * availability * min(1, max(0, (_wind_speed_at(hours) - 3) / 9)) ** 3
        )
        raw_measures = {
            "temperature_c": rng.uniform(-40, 70),
            "wind_speed_ms": _wind_speed_at(hours) - 3 * (rng.random() < 0.05),
            "cloud_cover": rng.uniform(0, 1.01),
            "market_price_eur_mwh": rng.gauss(70, 60),
            "grid_imbalance": rng.gauss(0, 0.02),
            "power_mw": power + rng.gauss(0, 10),
            "state_of_charge": rng.uniform(5, 95),
        }
        measures = {
            name: _maybe_corrupt(rng, value) for name, value in raw_measures.items()
        }
        if asset_id in ("HYDRO_A", SKEWED_FARM) and 210 <= hours < 235:
            measures |= {"temperature_c": 3.5, "wind_speed_ms": None}
        row = make_reading(reading_id, hours, asset_id, **measures)
        delay_hours = rng.choice([1] * 30 + [24, 25, 200])
        rows.append(
            row
            | {
                "batch_id": reading_id // 40,
                "received_at": at(max(hours, 0) + delay_hours),
            }
        )
    for row in rng.sample(rows, 4):
        row["ts"] = None
    rng.shuffle(rows)
    return rows


def _generate_weather(rng: random.Random) -> list[dict]:
    keys = [
        (a, h)
        for a in [*_REGULAR_ASSET_IDS[:4], SKEWED_FARM]
        for h in range(HOURS + 24)
    ]
    keys = [key for key in keys if rng.random() > 0.03]
    keys += (
        rng.sample(keys, 60) + [("WIND_A", 90)] * 300 + [(None, 5), ("WIND_SILENT", 5)]
    )
    rng.shuffle(keys)
    rows = []
    for weather_id, (asset_id, hours) in enumerate(keys):
        values = (
            rng.uniform(-10, 30),
            _wind_speed_at(hours) + rng.gauss(0, 0.5),
            rng.random(),
        )
        forecast = dict(
            zip(WEATHER_VALUES, [_maybe_corrupt(rng, value) for value in values])
        )
        rows.append(
            {"weather_id": weather_id, "ts": at(hours), "asset_id": asset_id} | forecast
        )
    rows[0]["ts"] = None
    return rows


def _generate_issue_times(rng: random.Random, weather: list[dict]) -> list[dict]:
    rows = []
    for forecast in rng.sample(weather, len(weather) - 40):
        lead_time = timedelta(hours=rng.choice([40, 40, 40, 30, 24, 23.99, -5]))
        issued_at = (
            forecast["ts"] - lead_time
            if forecast["ts"] and rng.random() > 0.02
            else None
        )
        rows.append({"weather_id": forecast["weather_id"], "issued_at": issued_at})
    return rows


def _generate_prices(rng: random.Random) -> list[dict]:
    keys = [
        (a, h)
        for a in [*_REGULAR_ASSET_IDS[1:], SKEWED_FARM, "ALL"]
        for h in range(HOURS + 24)
    ]
    keys = [key for key in keys if rng.random() > 0.1]
    keys += (
        rng.sample(keys, 200) + [("SOLAR_A", 90)] * 300 + [(None, 30), ("WIND_Ö", 30.5)]
    )
    rng.shuffle(keys)
    return [
        make_settlement_price(
            price_id, hours, _maybe_corrupt(rng, rng.gauss(40, 60), 0.1), asset_id
        )
        for price_id, (asset_id, hours) in enumerate(keys)
    ]


def _generate_day_ahead_log(rng: random.Random) -> list[dict]:
    rows = []
    for asset_id, hours in _generate_asset_hours(rng):
        actual = rng.choice([0.0, -0.5, rng.uniform(-50, 900)])
        predicted = actual + rng.gauss(0, 20 + abs(hours) % 300)
        rows.append(
            {
                "ts": at(hours),
                "asset_id": asset_id,
                "power_mw": _maybe_corrupt(
                    rng, actual if asset_id == "_A" else rng.uniform(0, 900)
                ),
                "target_power_mw_24h": _maybe_corrupt(rng, actual),
                "prediction_mw": (
                    None if asset_id == "HYDRO_A" else _maybe_corrupt(rng, predicted)
                ),
            }
        )
    outlier = rows[0] | {
        "ts": at(0.5),
        "target_power_mw_24h": 0.0,
        "prediction_mw": 5000.0,
    }
    return rows + rng.sample(rows, 50) + [outlier] * 12


def _generate_wind_log(rng: random.Random) -> list[dict]:
    rows = []
    for asset_id, hours in _generate_asset_hours(rng):
        if asset_id.startswith(("WIND", "ALL")):
            predicted = rng.uniform(-80, 1200)
            values = (predicted + rng.gauss(0, 190), predicted, _wind_speed_at(hours))
            rows.append(
                make_wind_forecast(
                    hours, *[_maybe_corrupt(rng, v, 0.03) for v in values], asset_id
                )
            )
    rows += [
        make_wind_forecast(h * 1.5, 9.0 * (h % 7 == 0), 0.0, 6.0, "WIND_IDLE")
        for h in range(150)
    ]
    rows += [
        make_wind_forecast(h, None, 50.0, 10.0, "WIND_UNMEASURED") for h in range(15)
    ]
    rows += [
        make_wind_forecast(h, 60.0 if h > 16 else None, 50.0, 9.0, "WIND_LATE")
        for h in range(20)
    ]
    return [*rows, make_wind_forecast(1, 20.0, 30.0, 14.0, "WIND_ONCE")]


def _generate_deliveries() -> list[dict]:
    def make_csv_lines(asset_id: str, hours: range, power: str = "12.5") -> list[str]:
        return [
            f"{at(h).isoformat()},{asset_id},1,7,0.5,80,0.1,{power}," for h in hours
        ]

    reversed_header = ",".join(reversed(HEADER.split(",")))
    csv_texts = [
        "\n".join([HEADER, *make_csv_lines("WIND_A", range(250, 1500))]),
        "\r\n".join(
            [
                HEADER,
                "",
                *make_csv_lines("WIND_A", range(260, 262), power="ERR") * 2,
                "",
                "",
            ]
        ),
        f'note,{reversed_header}\n"a, ""b""",,3,0,70,1,inf,-2e1,"WIND_""q"",1",2026-01-01 05:00:00+02:00',
        f"{HEADER}\n2026-01-01 03:00:00.25, WIND_A,1,7,0,80\n"
        + "2026-01-02T03:00:00Z,B,1,7,0,80,0,1,2,3",
        "\n".join(
            [
                HEADER,
                *make_csv_lines("SOLAR_A", range(3)),
                "clock unset,SOLAR_A,1,7,0.5,80,0,1,",
            ]
        ),
        "\n".join(
            [
                HEADER,
                *make_csv_lines("SOLAR_A", range(3)),
                "2026-01-01T09:00:00Z,,1,7,1.5",
            ]
        ),
        "\n".join([HEADER.upper(), *make_csv_lines("SOLAR_A", range(3))]),
        "timestamp,asset_id\n2026-01-01T09:00:00Z,SOLAR_A",
        HEADER,
        "",
        None,
    ]
    return [
        dict(zip(DELIVERIES.columns, (10 * i, f"upload_{i % 4}.csv", at(i), text)))
        for i, text in enumerate(csv_texts)
    ]


def _generate_model_runs() -> list[dict]:
    def make_metadata_json(
        asset_id: object, *importances: tuple, **overrides: object
    ) -> str:
        entries = [
            {"feature": name, "importance": importance}
            for name, importance in importances
        ]
        defaults = {
            "model": "trees",
            "features": ["b", "a"],
            "mae_mw": 10.5,
            "rmse_mw": 20,
        }
        defaults |= {"train_rows": 80, "test_rows": 20, "feature_importance": entries}
        return json.dumps(
            {"asset_id": asset_id} | defaults | overrides, indent=len(overrides) or None
        )

    json_texts = [
        make_metadata_json("WIND_A", ("a", 1.0)),
        make_metadata_json(
            "WIND_A",
            ("a", 0.2),
            ("b", 0.4),
            ("c", 0.4),
            (None, 0.9),
            ("d", None),
            notes="x",
        ),
        make_metadata_json("WIND_A", ("z", 1.0))[:-25],
        make_metadata_json(
            "WIND_Ö", ("c", 0.4), ("a", 1e-07), mae_mw=30.25, test_rows=60
        ),
        make_metadata_json("WIND_B", ("a", 0.5)),
        make_metadata_json(
            "WIND_B", rmse_mw=None, features=None, feature_importance=None
        ),
        make_metadata_json("ALL", ("a", 1), test_rows=0),
        make_metadata_json("SOLAR_A"),
        make_metadata_json("SOLAR_A"),
        make_metadata_json(17),
        make_metadata_json(None),
        '[{"asset_id": "WIND_A"}]',
        "",
        None,
    ]
    return [
        {"run_id": i, "written_at": at(i), "metadata_json": text}
        for i, text in enumerate(json_texts)
    ]
