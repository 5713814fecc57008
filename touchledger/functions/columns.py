"""Helpers for aliasing and reshaping columns.

Wherever the library takes an expression, it accepts a ``Column`` or a Spark SQL string. A string needs one JVM
call instead of several per operator, which keeps wide plans fast to build.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert an expression to a ``Column``."""
    return expr(expression) if isinstance(expression, str) else expression


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def column_map(**expressions: Expression) -> dict[str, Column]:
    """Map each keyword name to its expression as a ``Column``, for use in ``withColumns``."""
    return {name: column(value) for name, value in expressions.items()}


def string_literals_sql(*values: str) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def struct_sql(*columns: str) -> str:
    """Build SQL for a struct of the columns. Structs compare field by field, so ``min`` selects a whole row."""
    return f"struct({', '.join(columns)})"


def stack_rows(rows: Iterable[Mapping[str, str | int]]) -> Column:
    """Build a generator expression that expands each input row into one row per mapping of column names to SQL."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return expr(
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )
