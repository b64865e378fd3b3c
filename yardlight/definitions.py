"""Reference SQL definitions of each job's output under its default options.

The definitions are stored in ``sql`` folders next to the jobs, run on DuckDB against views named after the source
tables, and favour clarity over speed. Tests compare job output against them. A file declares its dependencies
with a ``-- uses: a, b`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, covering both jobs and their shared steps."""
    return sorted(_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
