"""Helpers for column references and SQL literals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return expr(quote_identifier(column)) if isinstance(column, str) else column


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns aliased by keyword name, for use in `select` and `agg`."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]
