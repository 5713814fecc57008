"""Reference SQL definitions of the exact (non-approximate) jobs, which DuckDB can run on a small copy of the data.

Statements are stored in the ``sql`` directory of their job's package and reference each other by name. The directive
``-- with a = b`` substitutes table ``b`` for ``a`` in a statement and all its dependencies. The statements favour
readability over performance, and the tests check each job's output against its statement.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files

_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"(\w+) = (\w+)")


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [
        package / "sql"
        for package in files("touchledger").iterdir()
        if (package / "sql").is_dir()
    ]
    sql_files = (file for sql_dir in sql_dirs for file in sql_dir.iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _load_statements()


def build_definition_sql(name: str) -> str:
    """Build a single query over the input table views, with the named statement and its dependencies as CTEs."""
    cte_names_by_sql: dict[str, str] = {}

    def resolve_table(table: str, substitutions: Mapping[str, str]) -> str:
        if table in substitutions or not has_definition(table):
            return substitutions.get(table, table)
        statement = _load_statements()[table]
        overrides = _SUBSTITUTION_PATTERN.findall(
            "".join(re.findall(r"^-- with .*", statement, re.MULTILINE))
        )
        substitutions = {
            **substitutions,
            **{old: resolve_table(new, substitutions) for old, new in overrides},
        }
        sql = _TABLE_REF_PATTERN.sub(
            lambda match: f"{match[1]} {resolve_table(match[2], substitutions)}",
            statement,
        )
        return cte_names_by_sql.setdefault(sql, f"{table}_{len(cte_names_by_sql)}")

    final_cte = resolve_table(name, {})
    return (
        "WITH "
        + ",\n".join(
            f"{cte_name} AS (\n{sql})" for sql, cte_name in cte_names_by_sql.items()
        )
        + f"\nSELECT * FROM {final_cte}"
    )
