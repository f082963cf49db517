"""Reshape tables between long format (one measure per row) and wide format (one measure per column)."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oleometer.functions.columns import (
    alias_expressions,
    quote_identifier,
    string_literal,
)


def version_column(column: str) -> str:
    """Return the name of the version column that `pivot_latest` adds for `column`."""
    return f"{column}_version"


def pivot_latest(
    df: DataFrame,
    index: Sequence[str],
    code_col: str,
    value_col: str,
    version: str,
    codes: Mapping[str, str | int],
) -> DataFrame:
    """Pivot long to wide, keeping the non-null value with the highest `version` per `index` and code.

    `codes` maps output column names to their codes. Each output column has a matching `version_column`.
    Spark's built-in `pivot` is avoided because it would aggregate and shuffle twice.
    """
    agg_exprs = {}
    for column, code in codes.items():
        literal = string_literal(code) if isinstance(code, str) else f"{code:d}"
        version_sql = f"if({quote_identifier(code_col)} = {literal} AND {quote_identifier(value_col)} IS NOT NULL, {quote_identifier(version)}, NULL)"
        agg_exprs[column] = f"max_by({quote_identifier(value_col)}, {version_sql})"
        agg_exprs[version_column(column)] = f"max({version_sql})"
    return df.groupBy(*index).agg(*alias_expressions(**agg_exprs))


def combine_pivots(
    pivots_df: DataFrame, index: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge a union of `pivot_latest` results. Equivalent to pivoting all of their input rows at once."""
    agg_exprs = {}
    for column in columns:
        version_col = version_column(column)
        agg_exprs[column] = (
            f"max_by({quote_identifier(column)}, {quote_identifier(version_col)})"
        )
        agg_exprs[version_col] = f"max({quote_identifier(version_col)})"
    return pivots_df.groupBy(*index).agg(*alias_expressions(**agg_exprs))


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    exprs_by_label: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot wide to long with multiple value columns, returning one row per input row and label.

    `exprs_by_label` maps each value of `label_col` to the SQL expressions for its value columns.
    """
    value_cols = list(next(iter(exprs_by_label.values())))
    stack_args = [
        arg
        for label, expressions in exprs_by_label.items()
        for arg in (
            string_literal(label),
            *(expressions[column] for column in value_cols),
        )
    ]
    aliases = ", ".join(map(quote_identifier, [label_col, *value_cols]))
    return df.selectExpr(
        *map(quote_identifier, id_cols),
        f"stack({len(exprs_by_label)}, {', '.join(stack_args)}) AS ({aliases})",
    )


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union all tables, keeping duplicates, and prepend `label_col` with each row's source table name."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
