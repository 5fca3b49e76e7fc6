"""Reference DuckDB queries that specify each job's expected output, without regard to scalability.

Each ``sql/NAME.sql`` next to a job is a single SELECT over the landing tables and any other specs declared
in its ``-- uses:`` line. The tests compare job output against these queries.
"""

import re
from functools import cache
from pathlib import Path


def build_spec_sql(name: str) -> str:
    """Build the query for spec ``name`` with its dependencies as CTEs, ready to run on the landing tables."""
    ctes = ",\n".join(
        f"{spec} AS MATERIALIZED (\n{_load_sql_files()[spec]})"
        for spec in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_spec(name: str) -> bool:
    return name in _load_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = " ".join(
        re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [
                *(spec for dep in dependencies for spec in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
