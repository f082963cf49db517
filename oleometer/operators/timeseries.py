"""Time series resampling, gap filling and rolling statistics."""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    avg,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    last,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    var_pop,
    when,
    year,
)

from oleometer.functions.columns import as_column, alias_expressions, quote_identifier
from oleometer.functions.dates import month_start, month_sequence
from oleometer.functions.numbers import percent_of, round_half_even

# SQL aggregate templates for monthly resampling. Every rule ignores nulls.
RESAMPLING_RULES = {
    "first": "min_by({value}, if({value} IS NULL, NULL, {time}))",
    "last": "max_by({value}, if({value} IS NULL, NULL, {time}))",
    "mean": "avg({value})",
    "min": "min({value})",
    "max": "max({value})",
    "count": "count({value})",
}


def series_window(time_col: str, by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy(*by).orderBy(time_col)


def resample_monthly(
    df: DataFrame, time_col: str, rules: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per series and observed `month_date`, using each column's resampling rule."""
    unknown_rules = sorted(set(rules.values()) - RESAMPLING_RULES.keys())
    if unknown_rules:
        raise ValueError(f"unknown resampling rules: {', '.join(unknown_rules)}")
    agg_exprs = {
        column: RESAMPLING_RULES[rule].format(
            value=quote_identifier(column), time=quote_identifier(time_col)
        )
        for column, rule in rules.items()
    }
    return df.groupBy(*by, month_start(time_col).alias("month_date")).agg(
        *alias_expressions(**agg_exprs)
    )


def _repeat_until_next(df: DataFrame, time_col: str, by: Sequence[str]) -> DataFrame:
    """Repeat each row once per `_month` until the next row in its series. The last row appears only once."""
    month_span = coalesce(
        months_between(lead(time_col).over(series_window(time_col, by)), time_col).cast(
            "int"
        ),
        lit(1),
    )
    exploded_df = df.withColumn("_span", month_span).selectExpr(
        "*", "explode(sequence(0, _span - 1)) AS _step"
    )
    return exploded_df.withColumn("_month", add_months(time_col, "_step"))


def upsample_monthly(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Upsample to monthly by repeating each row until the next in its series. Dates must be month starts."""
    select_exprs = [
        (
            f"_month AS {quote_identifier(time_col)}"
            if column == time_col
            else quote_identifier(column)
        )
        for column in df.columns
    ]
    return _repeat_until_next(df, time_col, by).selectExpr(*select_exprs)


def insert_missing_months(
    df: DataFrame, time_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Insert a row with null values for each month missing from a monthly series."""
    select_exprs = {
        column: f"if(_month = {quote_identifier(time_col)}, {quote_identifier(column)}, NULL)"
        for column in df.columns
    }
    select_exprs |= {column: quote_identifier(column) for column in by} | {
        time_col: "_month"
    }
    return _repeat_until_next(df, time_col, by).select(
        *alias_expressions(**select_exprs)
    )


def missing_months(df: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each `month_date` missing between the first and last rows of a series."""
    month = month_start(time_col)
    expected_months = month_sequence(F.min(month), F.max(month))
    gaps_df = df.groupBy(*by).agg(
        array_except(expected_months, collect_set(month)).alias("_gaps")
    )
    return gaps_df.select(*by, explode("_gaps").alias("month_date"))


def forward_fill(
    df: DataFrame, time_col: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the last non-null value, regardless of its age. Leading nulls are left unchanged."""
    expanding_window = series_window(time_col, by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            column: last(column, ignorenulls=True).over(expanding_window)
            for column in columns
        }
    )


def with_previous_month(
    df: DataFrame,
    time_col: str,
    column_mapping: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the previous calendar month's values, named by `column_mapping`; null if that month is missing."""
    window = series_window(time_col, by)
    is_consecutive = add_months(F.lag(time_col).over(window), 1) == as_column(time_col)
    return df.withColumns(
        {
            name: when(is_consecutive, F.lag(column).over(window))
            for column, name in column_mapping.items()
        }
    )


def with_rolling_zscore(
    df: DataFrame,
    time_col: str,
    value_col: str,
    window_size: int,
    by: Sequence[str] = (),
    *,
    prefix: str = "",
    places: int | None = None,
) -> DataFrame:
    """Add `rolling_mean`, `rolling_std` (sample standard deviation) and `zscore`, each prefixed with `prefix`.

    The window covers the last `window_size` rows, including the current one, so gaps only extend its time span.
    All three are null unless the window is full and has no nulls. The z-score is also null for a constant window.

    Spark recomputes a sliding frame for every row. To limit that cost, the frame is built from smaller blocks
    whose moments are computed once, so the cost grows only with the square root of `window_size`.
    """
    if window_size < 2:
        raise ValueError("a rolling deviation needs at least two rows")
    window = series_window(time_col, by)
    block_size = next(
        size
        for size in range(math.isqrt(window_size - 1) + 1, window_size + 1)
        if window_size % size == 0
    )
    block_window = window.rowsBetween(1 - block_size, Window.currentRow)
    block_mean = when(
        count(value_col).over(block_window) == block_size,
        avg(value_col).over(block_window),
    )
    block_stats_df = df.withColumn(
        "_0",
        struct(
            block_mean.alias("mean"),
            var_pop(value_col).over(block_window).alias("variance"),
        ),
    )
    block_cols = [f"_{lag}" for lag in range(0, window_size, block_size)]
    lagged_df = block_stats_df.withColumns(
        {name: F.lag("_0", int(name[1:])).over(window) for name in block_cols[1:]}
    )

    # Centering on the latest block's mean keeps the standard deviation of a constant window at exactly zero.
    mean_col = quote_identifier(f"{prefix}rolling_mean")
    std_col = quote_identifier(f"{prefix}rolling_std")
    offsets_sql = " + ".join(f"({name}.mean - _0.mean)" for name in block_cols)
    squares_sql = " + ".join(
        f"{name}.variance + pow({name}.mean - {mean_col}, 2)" for name in block_cols
    )
    moments_df = lagged_df.selectExpr(
        "*", f"_0.mean + ({offsets_sql}) / {len(block_cols)} AS {mean_col}"
    ).selectExpr(
        *map(quote_identifier, df.columns),
        mean_col,
        f"sqrt(({squares_sql}) * {block_size} / {window_size - 1}) AS {std_col}",
    )
    zscore = expr(f"try_divide({quote_identifier(value_col)} - {mean_col}, {std_col})")
    return moments_df.withColumn(f"{prefix}zscore", round_half_even(zscore, places))


def rebase(
    df: DataFrame,
    time_col: str,
    column_mapping: Mapping[str, str],
    base_date: date,
    by: Sequence[str] = (),
    *,
    places: int | None = None,
) -> DataFrame:
    """Add columns indexed to 100 at `base_date`, named by `column_mapping`; null for a series with no base value."""
    window = Window.partitionBy(*by)
    is_base_date = as_column(time_col) == base_date
    return df.withColumns(
        {
            name: percent_of(
                column,
                F.max(when(is_base_date, as_column(column))).over(window),
                places,
            )
            for column, name in column_mapping.items()
        }
    )


def with_consecutive_run_id(
    df: DataFrame, time_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add an ID for each run of consecutive months in a series (gaps and islands)."""
    month_number = year(time_col) * 12 + F.month(time_col)
    return df.withColumn(
        output_col, month_number - row_number().over(series_window(time_col, by))
    )
