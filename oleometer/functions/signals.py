"""Price spreads and signal labels. Label rules are evaluated in order, and the first match applies."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, when

from oleometer.functions.columns import ColumnLike, as_column
from oleometer.functions.numbers import percent_of, round_half_even
from oleometer.functions.units import per_barrel_to_per_tonne
from oleometer.settings import DEFAULT_SETTINGS, Settings

# Accepted label values in reports.
POGO_ZONES = ("PROFITABLE", "MARGINAL", "COSTLY")
CYCLE_POSITIONS = ("EXPENSIVE", "FAIR", "CHEAP", "INSUFFICIENT DATA")
SUBSTITUTION_RISKS = ("HIGH", "MODERATE", "LOW", "UNKNOWN")
OVERALL_SIGNALS = (
    "STRONG TAILWIND",
    "MODERATE TAILWIND",
    "NEUTRAL",
    "MODERATE HEADWIND",
    "STRONG HEADWIND",
)

# Decimal places of published scores, indices and substitution spreads.
SIGNAL_PLACES = 4


def null_safe_flag(condition: Column) -> Column:
    """Return the condition as a boolean flag, treating null as false."""
    return coalesce(condition, lit(False))


def biodiesel_share(industrial_use: ColumnLike, production: ColumnLike) -> Column:
    """Compute industrial use (mostly biodiesel) as a percentage of production, rounded to two decimal places."""
    return percent_of(industrial_use, production, places=2)


def pogo_spread(
    palm_price: ColumnLike, crude_price: ColumnLike, barrels_per_tonne: float | Decimal
) -> Column:
    """Compute the unrounded palm oil minus gas oil (POGO) spread, the biodiesel blending cost in USD per tonne."""
    return as_column(palm_price) - per_barrel_to_per_tonne(
        crude_price, barrels_per_tonne
    )


def substitution_spread(palm_price: ColumnLike, substitute_price: ColumnLike) -> Column:
    """Compute the rounded spread of palm oil over a substitute oil. It is negative when palm oil is cheaper."""
    return round_half_even(
        as_column(palm_price) - as_column(substitute_price), SIGNAL_PLACES
    )


def pogo_zone(
    spread: ColumnLike,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    missing: str = "UNKNOWN"
) -> Column:
    """Classify a POGO spread by the subsidy biodiesel needs: none (PROFITABLE), small (MARGINAL) or large (COSTLY)."""
    spread = as_column(spread)
    return (
        when(isnull(spread), missing)
        .when(spread < settings.marginal_spread, "PROFITABLE")
        .when(spread < settings.costly_spread, "MARGINAL")
        .otherwise("COSTLY")
    )


def cycle_position(zscore: ColumnLike, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Classify a price relative to its recent range using its z-score."""
    zscore = as_column(zscore)
    return (
        when(isnull(zscore), "INSUFFICIENT DATA")
        .when(zscore > settings.cycle_limit, "EXPENSIVE")
        .when(zscore < -settings.cycle_limit, "CHEAP")
        .otherwise("FAIR")
    )


def substitution_risk(
    soy_spread: ColumnLike, settings: Settings = DEFAULT_SETTINGS
) -> Column:
    """Classify the risk of buyers switching to soybean oil. A smaller palm oil discount means a higher risk."""
    soy_spread = as_column(soy_spread)
    return (
        when(isnull(soy_spread), "UNKNOWN")
        .when(soy_spread > settings.high_risk_spread, "HIGH")
        .when(soy_spread > settings.moderate_risk_spread, "MODERATE")
        .otherwise("LOW")
    )


def active_mandate(date: ColumnLike, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the blending mandate in effect on a date."""
    date = as_column(date)
    mandates_desc = sorted(
        settings.mandates.items(), key=lambda mandate: mandate[1], reverse=True
    )
    return coalesce(
        *(when(date >= start, name) for name, start in mandates_desc),
        lit(settings.before_mandates)
    )


def overall_signal(zone: ColumnLike, risk: ColumnLike) -> Column:
    """Combine zone and risk into one palm oil demand signal. If they conflict, the favourable one takes precedence."""
    zone, risk = as_column(zone), as_column(risk)
    is_profitable = zone == "PROFITABLE"
    is_costly = zone == "COSTLY"
    is_low_risk = risk == "LOW"
    is_high_risk = risk == "HIGH"
    return (
        when(is_profitable & is_low_risk, "STRONG TAILWIND")
        .when(is_costly & is_high_risk, "STRONG HEADWIND")
        .when(is_profitable | is_low_risk, "MODERATE TAILWIND")
        .when(is_costly | is_high_risk, "MODERATE HEADWIND")
        .otherwise("NEUTRAL")
    )
