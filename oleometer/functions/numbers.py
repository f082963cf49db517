"""Numeric parsing, rounding and arithmetic. Missing values are always null, and division by zero returns null."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_like, rint, try_divide, when

from oleometer.functions.columns import (
    ColumnLike,
    as_column,
    quote_identifier,
    string_literal,
)

# Spark's cast alone would also accept "1.5d", "0x1p3" and "NaN".
DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null. Spark orders NaN above infinity."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding whitespace. Return null for any other input."""
    text = as_column(text)
    return when(
        regexp_like(text, lit(DECIMAL_NUMBER)), finite_or_null(text.try_cast("double"))
    )


def round_half_even(value: ColumnLike, places: int | None) -> Column:
    """Round a double half-even on the scaled value, matching NumPy. `places=None` disables rounding.

    Spark's `round` and `bround` use the decimal representation instead, so their results differ at ties.
    """
    if places is None:
        return as_column(value)
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return rint(as_column(value) * scale) / scale + 0.0


def fixed_decimal_sql(column: str, precision: int, places: int) -> str:
    """Return SQL that casts a double to decimal, rounding to 15 significant digits and then half away from zero.

    This matches SQL databases: 1.005, stored as 1.00499999999999989, becomes 1.01. The 15-digit step only affects
    values near a tie, so the others skip the slow string conversion. Overflow raises an error regardless of ANSI mode.
    """
    value = quote_identifier(column)
    decimal_type = f"decimal({precision}, {places})"
    scaled = f"{value} * 1e{places}"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.49d AND abs({scaled}) < {10 ** min(precision, 12) - 1}d"
    error_prefix = string_literal(f"{column} does not fit {decimal_type}: ")
    cast_via_string = f"""coalesce(
        try_cast(format_number(x, '0.00000000000000E0') AS {decimal_type}), raise_error(concat({error_prefix}, x)))"""
    # The lambda makes Spark compile each column separately. With whole-stage codegen, a mart's casts are inlined
    # into a method too large for the JVM to JIT-compile, which runs several times slower.
    return f"""CASE
        WHEN {use_fast_path} THEN cast(bigint(rint({scaled})) * 1e-{places}BD AS {decimal_type})
        WHEN {value} IS NOT NULL THEN transform(array({value}), x -> {cast_via_string})[0]
    END"""


def fixed_decimal(column: str, precision: int, places: int) -> Column:
    """Return the `fixed_decimal_sql` expression as a Column."""
    return expr(fixed_decimal_sql(column, precision, places))


def percent_of(
    part: ColumnLike, total: ColumnLike, places: int | None = None
) -> Column:
    """Compute `part / total * 100`, optionally rounded."""
    return round_half_even(try_divide(part, total) * 100, places)


def invert_rate(rate: ColumnLike) -> Column:
    """Invert an exchange rate from USD per local unit to local units per USD, or vice versa."""
    return try_divide(lit(1.0), rate)


def mean_of_columns(columns: Sequence[ColumnLike]) -> Column:
    """Compute the row-wise mean of the columns, returning null if any of them is null."""
    return reduce(operator.add, map(as_column, columns)) / len(columns)
