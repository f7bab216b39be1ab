"""Reference DuckDB SQL that the tests use to compute each query's expected result.

Each statement lives in the ``sql`` folder next to its query's code. Its ``-- uses:`` line lists
the statements it depends on, each with an optional alias (``response_text AS incoming_text``).
The statements favor clarity over speed and omit wall-clock timestamps and random ids.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _text(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no statement named {name}")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            _collect_dependencies(_text(name), ctes)
            ctes.setdefault(alias or name, _text(name))


def build_expected_sql(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, to run on input table views."""
    ctes: dict[str, str] = {}
    _collect_dependencies(_text(name), ctes)
    if not ctes:
        return _text(name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{_text(name)})"
