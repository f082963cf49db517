"""The four reporting tables.

Each is a projection of one wide table at market-month grain, such as `clean.build_market_months` output. They
apply the staging casts to its columns, which reproduces the staging views' values without joining to them.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from oleometer.functions import signals
from oleometer.functions.numbers import fixed_decimal, mean_of_columns
from oleometer.functions.units import per_barrel_to_per_tonne, thousands_to_millions
from oleometer.plans.clean import (
    CURRENCY_INDICES,
    MASTER_COLUMNS,
    MASTER_SUPPLY_COLUMNS,
    SUBSTITUTION_SPREADS,
    SUPPLY_STRUCT_COLUMN,
)
from oleometer.plans.staging import staged
from oleometer.schemas import MARKET_MONTH_KEYS, OIL_PRICE_COLUMNS, VOLUME_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings

BIODIESEL_INPUTS = ["cpo_price", "brent_crude_usd"]
DEMAND_SIGNALS = [
    "pogo_spread",
    "pogo_zone",
    "cpo_zscore",
    "price_cycle_position",
    "fao_veg_oil_index",
]
PRODUCER_CURRENCIES = [*CURRENCY_INDICES, *CURRENCY_INDICES.values()]


def build_mart_input(spreads: DataFrame) -> DataFrame:
    """Flatten the stored `all_spreads` table into the wide table that the marts select from."""
    return spreads.select(*MASTER_COLUMNS, f"{SUPPLY_STRUCT_COLUMN}.*")


def build_policy_tracker(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the policy mart: palm oil allocation to biodiesel and exports, with the active mandate and its cost.

    The spread is recomputed exactly from the decimal prices, and its zone is assigned before rounding.
    """
    spread = signals.pogo_spread(*BIODIESEL_INPUTS, _decimal_barrel_factor(settings))
    return staged(
        months, [*VOLUME_COLUMNS, "biodiesel_share_pct", *BIODIESEL_INPUTS]
    ).select(
        *MARKET_MONTH_KEYS,
        "market_year",
        thousands_to_millions("production_1000mt").alias("production_mmt"),
        thousands_to_millions("industrial_consumption_1000mt").alias(
            "biodiesel_allocation_mmt"
        ),
        thousands_to_millions("exports_1000mt").alias("exports_mmt"),
        thousands_to_millions("ending_stocks_1000mt").alias("ending_stocks_mmt"),
        "biodiesel_share_pct",
        *BIODIESEL_INPUTS,
        spread.cast("decimal(12,2)").alias("pogo_spread"),
        signals.pogo_zone(spread, settings, missing="COSTLY").alias("pogo_zone"),
        signals.active_mandate("month_date", settings).alias("active_mandate"),
    )


def build_demand_signal(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the demand mart: biodiesel incentive, price cycle and producer currencies."""
    gas_oil_price = per_barrel_to_per_tonne(
        "brent_crude_usd", _decimal_barrel_factor(settings)
    )
    return staged(months, [*BIODIESEL_INPUTS, *PRODUCER_CURRENCIES]).select(
        *MARKET_MONTH_KEYS,
        *BIODIESEL_INPUTS,
        gas_oil_price.cast("decimal(12,2)").alias("gasoil_equiv_usd_per_tonne"),
        *DEMAND_SIGNALS,
        *PRODUCER_CURRENCIES,
    )


def build_substitution(months: DataFrame) -> DataFrame:
    """Build the substitution mart: palm oil's spreads to soybean, sunflower and rapeseed oil, and their average."""
    with_avg_spread = months.withColumn(
        "avg_substitute_spread", mean_of_columns(list(SUBSTITUTION_SPREADS))
    )
    return staged(with_avg_spread, OIL_PRICE_COLUMNS).select(
        *MARKET_MONTH_KEYS,
        *OIL_PRICE_COLUMNS,
        *SUBSTITUTION_SPREADS,
        "substitution_risk",
        "pogo_spread",
        "pogo_zone",
        fixed_decimal("avg_substitute_spread", 12, 2).alias("avg_substitute_spread"),
    )


def build_summary(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the summary mart: all supply, biodiesel, cycle, currency and substitution signals, plus an overall signal."""
    return staged(months, [*MASTER_SUPPLY_COLUMNS, *PRODUCER_CURRENCIES]).select(
        *MARKET_MONTH_KEYS,
        "market_year",
        thousands_to_millions("industrial_consumption_1000mt").alias(
            "biodiesel_allocation_mmt"
        ),
        thousands_to_millions("exports_1000mt").alias("exports_mmt"),
        "biodiesel_share_pct",
        signals.active_mandate("month_date", settings).alias("active_mandate"),
        *BIODIESEL_INPUTS,
        *DEMAND_SIGNALS,
        *PRODUCER_CURRENCIES,
        *SUBSTITUTION_SPREADS.values(),
        *SUBSTITUTION_SPREADS,
        "substitution_risk",
        signals.overall_signal("pogo_zone", "substitution_risk").alias(
            "overall_signal"
        ),
    )


def _decimal_barrel_factor(settings: Settings) -> Decimal:
    return Decimal(str(settings.barrels_per_tonne))
