"""Staging layer: cast the clean monthly tables to the fixed-precision decimal types used in reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from oleometer.functions.columns import quote_identifier
from oleometer.functions.numbers import fixed_decimal_sql
from oleometer.schemas import OIL_PRICE_COLUMNS, VOLUME_COLUMNS

# Maps each staging view to its source table in the clean layer.
STAGING_VIEWS = {
    "stg_prices": "commodity_prices",
    "stg_currency": "currency_rates",
    "stg_supply": "monthly_supply",
}

# Decimal (precision, scale) of each staged measure.
DECIMAL_TYPES = {
    **dict.fromkeys(OIL_PRICE_COLUMNS, (10, 2)),
    "brent_crude_usd": (10, 2),
    "soybean_futures_usd": (10, 4),
    "usd_myr": (10, 4),
    "usd_idr": (12, 2),
    "usd_inr": (10, 4),
    "usd_cny": (10, 4),
    "myr_indexed": (10, 4),
    "idr_indexed": (10, 4),
    **dict.fromkeys(VOLUME_COLUMNS, (10, 2)),
    "biodiesel_share_pct": (6, 2),
}


def staging_expressions(
    columns: Sequence[str], measures: Collection[str] = DECIMAL_TYPES.keys()
) -> list[str]:
    """Build a SQL expression per column, casting `measures` to their decimal types and passing the rest through."""
    casts = {
        measure: fixed_decimal_sql(measure, *DECIMAL_TYPES[measure])
        for measure in measures
    }
    return [
        f"{casts.get(column, quote_identifier(column))} AS {quote_identifier(column)}"
        for column in columns
    ]


def staged(
    df: DataFrame, measures: Collection[str] = DECIMAL_TYPES.keys()
) -> DataFrame:
    """Cast the given measures (all by default) to their decimal types. Overflow fails the job."""
    return df.selectExpr(*staging_expressions(df.columns, measures))
