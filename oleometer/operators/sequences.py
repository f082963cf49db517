"""Skew-safe lag, lead and row numbering for ordered groups of any size.

A window processes each group in one task, which is fine for a calendar but not for all deliveries of a key
or for a whole table. Here, large groups are range-partitioned on their sort column. Each range is processed
independently, and one summary row per range propagates counts and lag/lead values across the boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from oleometer.functions.columns import ColumnLike, alias_expressions, quote_identifier
from oleometer.runtime import checkpoint

HASH_BUCKETS = 1 << 16
MAX_RANGES = 4096
# Groups up to this size are not worth splitting.
SMALL_GROUP_ROWS = 20_000
# Number of low bits in which `monotonically_increasing_id` stores the row's offset within its partition.
ROW_ID_BITS = 33


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    transform: Callable[[DataFrame, Sequence[int]], DataFrame],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Apply `transform(df, boundaries)`, with range boundaries on `order_col` for large groups and none for small ones.

    Large groups are detected by counting rows per hash bucket of the key, which bounds the data shuffled
    and collected. Small groups that share a bucket with a large one are also split, which is harmless.
    """
    bucket = pmod(xxhash64(*keys), lit(HASH_BUCKETS))
    candidate_buckets = expr(
        f"collect_list(if(count > {small_group_rows:d}, struct(bucket, count), NULL))"
    )
    total_rows, bucket_sizes = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .agg(F.sum("count"), candidate_buckets)
        .first()
    )
    rows_per_task = max(small_group_rows, (total_rows or 0) // MAX_RANGES)
    large_buckets = {
        bucket_id: size for bucket_id, size in bucket_sizes if size > rows_per_task
    }
    if not large_buckets:
        return transform(df, [])

    is_large = bucket.isin(list(large_buckets))
    num_ranges = math.ceil(sum(large_buckets.values()) / rows_per_task)
    percentiles = expr(
        f"array({', '.join(f'{i / num_ranges}d' for i in range(1, num_ranges))})"
    )
    (boundaries,) = (
        df.filter(is_large)
        .agg(percentile_approx(order_col, percentiles, 10 * num_ranges))
        .first()
    )
    return transform(df.filter(~is_large), []).unionByName(
        transform(df.filter(is_large), sorted(set(boundaries)))
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    boundaries: Sequence[int],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, along with lag and lead values.

    `previous` and `following` map input columns to their lag and lead column names. Keys must be non-null.
    `boundaries` are the ascending values of the integer `order_col` at which a new range starts. They only
    distribute the work and do not affect the result, provided `order_col` is unique within each group.
    """
    previous, following = previous or {}, following or {}

    def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return {
            "position": row_number().over(window).cast("bigint"),
            **{name: lag(column).over(window) for column, name in previous.items()},
            **{name: lead(column).over(window) for column, name in following.items()},
        }

    if not boundaries:
        return df.withColumns(build_window_columns(keys))

    range_keys = [*keys, "_range"]
    bucketed_df = df.withColumn("_range", _range_bucket_index(order_col, boundaries))
    range_window = Window.partitionBy(*keys).orderBy("_range")
    range_summary_df = bucketed_df.groupBy(*range_keys).agg(
        count("*").alias("_rows"),
        F.sum(count("*"))
        .over(range_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_rows_before"),
        *(
            lag(max_by(column, order_col)).over(range_window).alias(f"_{name}")
            for column, name in previous.items()
        ),
        *(
            lead(min_by(column, order_col)).over(range_window).alias(f"_{name}")
            for column, name in following.items()
        ),
    )
    adjusted_cols = alias_expressions(
        position="position + coalesce(_rows_before, 0)",
        **{
            name: f"if(position = 1, {quote_identifier('_' + name)}, {quote_identifier(name)})"
            for name in previous.values()
        },
        **{
            name: f"if(position = _rows, {quote_identifier('_' + name)}, {quote_identifier(name)})"
            for name in following.values()
        },
    )
    return (
        bucketed_df.withColumns(build_window_columns(range_keys))
        .join(range_summary_df, range_keys, "left")
        .select(*df.columns, *adjusted_cols)
    )


def _range_bucket_index(order_col: str, boundaries: Sequence[int]) -> Column:
    """Count the boundaries less than or equal to `order_col`, using binary search."""
    boundaries_sql = ", ".join(f"{boundary}L" for boundary in boundaries)
    steps_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    next_index_sql = f"if(get(array({boundaries_sql}), passed + step - 1) <= {quote_identifier(order_col)}, passed + step, passed)"
    return expr(f"aggregate(array({steps_sql}), 0, (passed, step) -> {next_index_sql})")


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Sort globally, across and within partitions, and prepend a 1-based row number.

    The sorted rows are checkpointed to keep the sampled range boundaries stable. Only one count per partition
    is collected, to compute each partition's starting row number.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_row_id", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_row_id, {ROW_ID_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}] + _row_id % {1 << ROW_ID_BITS}L"
    return sorted_df.selectExpr(
        f"{row_number_sql} AS {quote_identifier(output_col)}",
        *map(quote_identifier, df.columns),
    )
