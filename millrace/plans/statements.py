"""Reference queries that define each job's expected output, stored as DuckDB SQL files next to the jobs.

No job runs this SQL; the tests compare job output against it. A file may begin with `-- uses: a, b` to include
the queries `a` and `b`, from other jobs or a `parts` folder, as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    (sql_file,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = sql_file.read_text(encoding="utf-8")
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)


def build_job_sql(name: str) -> str:
    """Build the reference query for the job `name`, including its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    return (
        "WITH "
        + ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
        )
        + f"\nSELECT * FROM {name}"
    )
