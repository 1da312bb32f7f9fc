"""The jobs restated in plain DuckDB SQL, to cross-check them on data that fits one machine.

Statements lie in the ``sql`` folder of their job's package. They read the input tables as views of
the same names, assume a connection in UTC, and include one another as ``${name}``. They take the
obvious route, such as one window over a whole asset, and so share no technique with the jobs.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_PACKAGES = ("fleetwatt.plans", "fleetwatt.streaming")


def list_statement_names() -> list[str]:
    """The names of all statements, including the parts that others are built from."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """The statement of that name, with its includes filled in."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    parts = {part: f"({load_statement(part)})" for part in template.get_identifiers()}
    return template.substitute(parts)


def _find_sql_files() -> dict:
    entries = [
        entry for package in _PACKAGES for entry in (files(package) / "sql").iterdir()
    ]
    return {entry.name.removesuffix(".sql"): entry for entry in entries}
