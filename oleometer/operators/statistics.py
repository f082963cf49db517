"""Summary statistics per series. Each operator aggregates all its columns in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from oleometer.functions.columns import alias_expressions, quote_identifier
from oleometer.functions.numbers import percent_of
from oleometer.operators.reshape import unpivot_columns

# Two predictors are treated as collinear when their squared correlation exceeds this value.
COLLINEARITY_THRESHOLD = 0.999999


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Return one row of SQL `aggregates` per series and column, with `{x}` as the column placeholder."""
    agg_exprs, exprs_by_label = {}, {}
    for i, column in enumerate(columns):
        exprs_by_label[column] = {name: f"_{i}_{name}" for name in aggregates}
        agg_exprs |= {
            f"_{i}_{name}": sql.replace("{x}", quote_identifier(column))
            for name, sql in aggregates.items()
        }
    return unpivot_columns(
        df.groupBy(*by).agg(*alias_expressions(**agg_exprs)), by, label, exprs_by_label
    )


def profile_columns(
    df: DataFrame, time_col: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, null count, date range, min, max and mean per series and column."""
    aggregates = {
        "row_count": "count(*)",
        "null_count": "count(*) - count({x})",
        "first_date": f"min({quote_identifier(time_col)})",
        "last_date": f"max({quote_identifier(time_col)})",
        "min_value": "min({x})",
        "max_value": "max({x})",
        "mean_value": "avg({x})",
    }
    return summarize_columns(df, columns, aggregates, by)


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact interpolated quartiles per series and column."""
    aggregates = {
        "value_count": "count({x})",
        "mean_value": "avg({x})",
        "deviation": "stddev_samp({x})",
        "values": "sort_array(collect_list({x}))",
    }
    # Exact quartiles need every value, so partial aggregation before the shuffle would save nothing.
    summary_df = summarize_columns(
        df.repartition(*by) if by else df, columns, aggregates, by
    )

    def build_quantile_sql(probability: float) -> str:
        position = f"{probability}d * (value_count - 1)"
        lower = f"get(values, int(floor({position})))"
        upper = f"get(values, int(ceil({position})))"
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    statistics = alias_expressions(
        # Merging partial aggregates can leave floating-point error in the standard deviation of a constant series.
        std_value="if(value_count > 1 AND array_min(values) = array_max(values), 0d, deviation)",
        min_value="array_min(values)",
        p25=build_quantile_sql(0.25),
        p50=build_quantile_sql(0.5),
        p75=build_quantile_sql(0.75),
        max_value="array_max(values)",
    )
    return summary_df.select(
        *by, "column_name", "value_count", "mean_value", *statistics
    )


def correlate(
    df: DataFrame, target_col: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's Pearson correlation with `target_col` per series, over rows where both are non-null.

    The result is null if either is constant over those rows; Spark's `corr` would raise a division-by-zero error.
    """
    x = f"if({quote_identifier(target_col)} IS NULL, NULL, {{x}})"
    y = f"if({{x}} IS NULL, NULL, {quote_identifier(target_col)})"
    pearson_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    aggregates = {
        "pair_count": f"count({x})",
        "correlation": f"if(min({x}) < max({x}) AND min({y}) < max({y}), {pearson_sql}, NULL)",
    }
    return summarize_columns(df, columns, aggregates, by)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count`, `share_pct` and rank per series, column and non-null label, breaking ties by label."""
    labels_df = df.unpivot(list(by), list(columns), "column_name", "label_text").filter(
        "label_text IS NOT NULL"
    )
    counts_df = labels_df.groupBy(*by, "column_name", "label_text").agg(
        *alias_expressions(row_count="count(*)")
    )
    window = Window.partitionBy(*by, "column_name")
    return counts_df.withColumns(
        {
            "share_pct": percent_of("row_count", F.sum("row_count").over(window)),
            "frequency_rank": row_number().over(
                window.orderBy(desc("row_count"), "label_text")
            ),
        }
    )


def fit_two_predictor_ols(
    df: DataFrame,
    target_col: str,
    slope_names: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit an OLS regression of `target_col` on two predictors per series, skipping rows missing any of the three.

    `slope_names` maps each predictor to its slope column. The result also has `row_count`, `intercept`
    and `r_squared`. The fit is null when a variable is constant or the predictors are collinear.
    """
    (first_predictor, first_slope), (second_predictor, second_slope) = (
        slope_names.items()
    )
    y, u, v = map(quote_identifier, (target_col, first_predictor, second_predictor))
    moments_df = (
        df.dropna(subset=[target_col, first_predictor, second_predictor])
        .groupBy(*by)
        .agg(
            *alias_expressions(
                row_count="count(*)",
                varies=" AND ".join(
                    f"min({column}) < max({column})" for column in (y, u, v)
                ),
                mean_y=f"avg({y})",
                mean_u=f"avg({u})",
                mean_v=f"avg({v})",
                yy=f"var_pop({y})",
                uu=f"var_pop({u})",
                vv=f"var_pop({v})",
                uv=f"covar_pop({u}, {v})",
                uy=f"covar_pop({u}, {y})",
                vy=f"covar_pop({v}, {y})",
            )
        )
    )
    determinant = f"if(varies AND uv * uv <= {COLLINEARITY_THRESHOLD}d * uu * vv, uu * vv - uv * uv, NULL)"
    slopes_df = moments_df.selectExpr(
        "*",
        f"try_divide(uy * vv - vy * uv, {determinant}) AS slope_u",
        f"try_divide(vy * uu - uy * uv, {determinant}) AS slope_v",
    )
    return slopes_df.selectExpr(
        *map(quote_identifier, by),
        "row_count",
        "mean_y - slope_u * mean_u - slope_v * mean_v AS intercept",
        f"slope_u AS {quote_identifier(first_slope)}",
        f"slope_v AS {quote_identifier(second_slope)}",
        "try_divide(slope_u * uy + slope_v * vy, yy) AS r_squared",
    )
