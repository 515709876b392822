"""Load the DuckDB reference implementation of each query from the ``.sql`` files next to the query modules.

The statements favour clarity over speed and share no code with the Spark plans. A file declares its
dependencies in a ``-- uses: first, second`` line and reads them as CTEs. ``first as third`` substitutes
``first`` for every subsequent use of ``third``, which is how the archive's transformations are applied
to the messages. The session time zone must be UTC.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_files())


def compose_statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, ready to run against views of the input tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                _collect_dependencies(source, ctes)
                ctes[alias or source] = _load_sql_files()[source]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
