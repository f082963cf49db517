"""Joins onto a spine (the base table that defines the output rows) and skew-safe joins to shared lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from oleometer.functions.columns import as_column, quote_identifier
from oleometer.functions.dates import market_year_start
from oleometer.operators.timeseries import forward_fill


def join_spine(
    spine: DataFrame, others: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join each table onto the spine. Each table must be unique on the join keys `on`."""
    for other in others:
        spine = spine.join(other, list(on), "left")
    return spine


def join_within_series(
    spine: DataFrame, other: DataFrame, time_col: str, by: Sequence[str]
) -> DataFrame:
    """Left join on series and time like `join_spine`, for a spine that also needs partitioning by series.

    Each series in `other` is collected into one map from time to row. The join then uses only the series key, so
    it shares a shuffle with per-series window functions instead of adding one.
    """
    value_cols = [column for column in other.columns if column not in (*by, time_col)]
    map_entry = struct(time_col, struct(*value_cols))
    series_maps = other.groupBy(*by).agg(
        map_from_entries(collect_list(map_entry)).alias("_series")
    )
    joined = (
        spine.join(series_maps, list(by), "left")
        if by
        else spine.withColumn("_series", series_maps.scalar())
    )
    matched = joined.withColumn("_row", try_element_at("_series", time_col))
    return matched.selectExpr(*map(quote_identifier, spine.columns), "_row.*")


def skew_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join from `df` to `lookup` on keys that may be heavily skewed.

    Adaptive query execution splits skewed join partitions only if both sides come directly from a shuffle,
    but an input aggregated by the join keys would reuse its partitioning. The extra hash key forces a new shuffle.
    """
    key_hash = xxhash64(
        *(as_column(key).try_cast(df.schema[key].dataType) for key in on)
    )
    df, lookup = df.withColumn("_route", key_hash), lookup.withColumn(
        "_route", key_hash
    )
    return df.join(lookup, [*on, "_route"], how).drop("_route")


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], id_col: str, salts: int = 1024
) -> DataFrame:
    """Join each row of `df` to all matching `lookup` rows, salting the join keys to handle skew.

    The join fans out, so skew detection based on input sizes would react too late. Instead, `df` is salted by
    a hash of `id_col`, and lookup rows are replicated only to the salts in use for their key.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(id_col), lit(salts)))
    replicated = lookup.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def join_annual_to_spine(
    spine: DataFrame,
    annual: DataFrame,
    time_col: str,
    year_col: str,
    start_month: int,
    by: Sequence[str],
) -> DataFrame:
    """Join each annual row to the spine at the first month of its market year, then forward-fill its columns.

    This is not an as-of join: a year is dropped if its first month is missing from the spine, and nulls are
    filled with values from an earlier year.
    """
    joined = join_within_series(
        spine,
        annual.withColumn(time_col, market_year_start(year_col, start_month)),
        time_col,
        by,
    )
    return forward_fill(
        joined, time_col, [column for column in annual.columns if column not in by], by
    )
