"""Command-line interface: ``python -m fleetwatt JOB --data-dir DIR [--output-dir DIR] ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fleetwatt.errors import FleetwattError
from fleetwatt.plans import (
    asset_training,
    audits,
    champions,
    datasets,
    dispatch,
    evaluation,
    experiments,
    incremental,
    ingestion,
    intervals,
    performance,
    registry,
    robustness,
    serving,
    training,
    warehouse,
    workflows,
)
from fleetwatt.session import build_session
from fleetwatt.streaming import dispatch as live_dispatch
from fleetwatt.streaming import ingestion as live_ingestion
from fleetwatt.streaming import monitoring as live_monitoring
from fleetwatt.streaming import scoring as live_scoring

_JOB_MODULES = (
    workflows,
    ingestion,
    warehouse,
    audits,
    incremental,
    datasets,
    performance,
    training,
    asset_training,
    experiments,
    robustness,
    champions,
    serving,
    evaluation,
    registry,
    intervals,
    dispatch,
    live_ingestion,
    live_scoring,
    live_monitoring,
    live_dispatch,
)
_OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") == "SparkSession"
        and function.__annotations__.get("return") == "DataFrame"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per scalar parameter."""
    parser = argparse.ArgumentParser(
        prog="fleetwatt", description="Run one Fleetwatt job."
    )
    parser.add_argument(
        "--web-ui", action="store_true", help="turn Spark's web page on"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation == "bool":
                subparser.add_argument(option, action="store_true")
            elif parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    option,
                    type=_OPTION_TYPES[parameter.annotation],
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run a job, save or show its result, and return the process exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    name, save_path, web_ui = (
        options.pop(option) for option in ("command", "save", "web_ui")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetwatt").setLevel(logging.INFO)
    try:
        result = discover_jobs(modules)[name](
            build_session(f"fleetwatt {name}", web_ui), **options
        )
    except FleetwattError as exc:
        print(f"fleetwatt: {exc}", file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(30, truncate=False)
    return 0
