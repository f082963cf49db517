"""Column selection and row filtering."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from oleometer.functions.columns import as_column, quote_identifier
from oleometer.functions.numbers import finite_or_null_sql


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""


def require_columns(
    available_cols: Sequence[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing."""
    missing_cols = [column for column in required_cols if column not in available_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing_cols)}"
        )


def select_renamed(
    df: DataFrame, column_mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select only the columns in `keep`, followed by those in `column_mapping` under their new names."""
    require_columns(df.columns, [*keep, *column_mapping], "the table")
    return df.selectExpr(
        *map(quote_identifier, keep),
        *(
            f"{quote_identifier(old)} AS {quote_identifier(new)}"
            for old, new in column_mapping.items()
        ),
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column.

    Spark treats NaN as greater than any other value, so it would exceed every threshold.
    """
    return df.selectExpr(
        *(
            (
                f"{finite_or_null_sql(quote_identifier(column))} AS {quote_identifier(column)}"
                if dtype == "double"
                else quote_identifier(column)
            )
            for column, dtype in df.dtypes
        )
    )


def filter_by_codes(df: DataFrame, **codes_by_column: Iterable) -> DataFrame:
    """Keep rows where every named column matches one of its allowed codes."""
    for column, allowed_codes in codes_by_column.items():
        df = df.filter(as_column(column).isin(list(allowed_codes)))
    return df


def filter_by_period(
    df: DataFrame, time_col: str, start: date | int, end: date | int | None = None
) -> DataFrame:
    """Keep rows whose date or year is between `start` and the optional `end`, both inclusive."""
    return df.filter(
        as_column(time_col) >= start
        if end is None
        else as_column(time_col).between(start, end)
    )
