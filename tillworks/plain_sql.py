"""Single-node reference queries, in DuckDB's dialect, for the jobs that can be expressed in SQL.

The tests compare each job against its reference query. The queries are stored in ``sql/<name>.sql`` next to the
jobs and may reference one another by name. ``FROM name(table := other)`` selects from ``name`` with ``other``
substituted for ``table``.
"""

import re
from collections.abc import Mapping
from pathlib import Path

STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_TABLE_REFERENCE_PATTERN = re.compile(r"(?:FROM|JOIN|:=) (\w+)\b(?!\()")
_STATEMENT_CALL_PATTERN = re.compile(r"(\w+)\(((?:\s*\w+ := \w+,?)+)\s*\)")


def plain_sql(name: str, inputs: Mapping[str, str] | None = None) -> str:
    """Build a single query over the input tables for statement ``name``, with its dependencies as CTEs."""
    ctes = {
        table: f"FROM {replacement}" for table, replacement in (inputs or {}).items()
    }

    def add_cte(statement_name: str) -> None:
        sql = STATEMENTS[statement_name].read_text(encoding="utf-8")
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in STATEMENTS and dependency not in ctes:
                add_cte(dependency)
        ctes[statement_name] = _STATEMENT_CALL_PATTERN.sub(_as_subquery, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _as_subquery(call: re.Match[str]) -> str:
    inputs = dict(re.findall(r"(\w+) := (\w+)", call[2]))
    return f"({plain_sql(call[1], inputs)})"
