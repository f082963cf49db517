"""Deduplication by key. Every operator performs a map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from oleometer.functions.columns import ColumnLike, alias_expressions, quote_identifier


def keep_latest(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest integer `version` per key, preserving its nulls. Null versions sort lowest.

    Rows with the same key and version must be identical. Aggregating each column separately then yields a consistent
    row and, unlike aggregating a struct, lets Spark use hash aggregation instead of sort aggregation.
    """
    sort_key = f"coalesce({quote_identifier(version)}, {-(2**63)}L)"
    aggs = {
        column: f"max_by({quote_identifier(column)}, {sort_key})"
        for column in rows.columns
        if column not in keys
    }
    aggs[version] = f"max({quote_identifier(version)})"
    return rows.groupBy(*keys).agg(*alias_expressions(**aggs)).select(rows.columns)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null is treated as a regular key value."""
    return top_n_per_group(rows, keys, order_by, 1, "_place").drop("_place")


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per group, sorted by `order_by`, with a 1-based row number in `rank_col`."""
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(f"{quote_identifier(rank_col)} <= {n:d}")
