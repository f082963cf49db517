"""Unit conversions. Division is used because multiplying by a reciprocal can change the last bit of the result."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit

from oleometer.functions.columns import ColumnLike, as_column


def cents_to_dollars(cents: ColumnLike) -> Column:
    return as_column(cents) / 100


def kilograms_to_tonnes(kilograms: ColumnLike) -> Column:
    return as_column(kilograms) / 1000


def tonnes_to_millions(tonnes: ColumnLike) -> Column:
    return as_column(tonnes) / 1_000_000


def thousands_to_millions(thousands: ColumnLike) -> Column:
    """A decimal volume in thousand tonnes as million tonnes, rounded half away from zero to three places."""
    return (as_column(thousands) * lit(Decimal("0.001"))).cast("decimal(10,3)")


def per_barrel_to_per_tonne(
    price: ColumnLike, barrels_per_tonne: float | Decimal
) -> Column:
    """Convert a crude price to its gas oil equivalent. Decimal prices need a Decimal factor to stay exact."""
    return as_column(price) * lit(barrels_per_tonne)
