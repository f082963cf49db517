"""Months and market years. A month is always the date of its first day."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    lit,
    make_date,
    months_between,
    regexp_like,
    regexp_substr,
    sequence,
    substring,
    transform,
    trunc,
    when,
)

from oleometer.functions.columns import ColumnLike


def parse_period(text: ColumnLike, separator: str) -> Column:
    """The month written exactly like `2015M01` (separator "M") or `2015-01` (separator "-"); else null."""
    is_period = regexp_like(
        text, lit(rf"\A(?!0000)\d{{4}}{re.escape(separator)}(0[1-9]|1[0-2])\z")
    )
    year = substring(text, 1, 4).cast("int")
    month = substring(text, -2, 2).cast("int")
    return when(is_period, make_date(year, month, lit(1)))


def parse_year(text: ColumnLike) -> Column:
    """The year written as exactly four digits; else null."""
    return regexp_substr(text, lit(r"\A\d{4}\z")).cast("int")


def format_period(day: ColumnLike) -> Column:
    """The month of a date as text like `2015-01`."""
    return date_format(day, "yyyy-MM")


def month_start(day: ColumnLike) -> Column:
    """The first day of the date's month."""
    return trunc(day, "month")


def market_year_start(year: ColumnLike, start_month: int) -> Column:
    """The first day of a market year, which is named after the calendar year it starts in."""
    return make_date(year, lit(start_month), lit(1))


def month_sequence(first: ColumnLike, last: ColumnLike) -> Column:
    """The array of months from `first` to `last`, both included. `last` must not be the earlier one."""
    # A sequence of dates goes through timestamps, and loses its last month where the clocks skip the first midnight.
    steps = sequence(lit(0), months_between(last, first).cast("int"))
    return transform(steps, lambda step: add_months(first, step))
