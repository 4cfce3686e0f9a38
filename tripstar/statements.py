"""Reference SQL queries that define the expected output of each job.

The ``.sql`` files are stored next to the jobs and run in DuckDB against the input tables. They
favor simplicity over scalability: they document the jobs, and the tests compare the results of
both. A ``-- uses: a, b as c`` line declares dependencies on other statements, which the file
references as the tables ``a`` and ``c``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as CTEs."""
    ctes = [
        f"{table} AS (\n{_read_sql(dependency)})"
        for table, dependency in _resolve_dependencies(name).items()
    ]
    if not ctes:
        return _read_sql(name)
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_read_sql(name)})"


def statement_names() -> set[str]:
    """Return the names of all SQL statements. A job's statement has the same name as the job."""
    return set(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Map table aliases to statement names for all transitive dependencies, in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_read_sql(name)):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            dependencies |= {
                **_resolve_dependencies(dependency),
                alias or dependency: dependency,
            }
    return dependencies
