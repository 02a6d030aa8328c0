"""Reference SQL definitions of each job's expected output.

The files in each package's `sql/` folder are DuckDB queries over the input tables, written for simplicity rather
than scale. No job runs them: the tests compare the Spark jobs' output against their results.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

from waymark.sources.inputs import DEFAULT_RUN_TIME

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    statements.setdefault(name, sql)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def definition(name: str, run_time: datetime = DEFAULT_RUN_TIME) -> str:
    """Build a self-contained query for the named definition, including its `-- uses:` dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return query.replace("{run_time}", str(run_time)).replace(
        "{today}", str(run_time.date())
    )
