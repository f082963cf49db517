"""Build the annual supply and demand table from the long-format estimates feed, and analyze its revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from oleometer.functions.columns import alias_expressions
from oleometer.functions.dates import market_year_start
from oleometer.functions.numbers import percent_of
from oleometer.functions.signals import biodiesel_share
from oleometer.functions.text import contains_any
from oleometer.operators.deduplicate import keep_first
from oleometer.operators.joins import salted_join
from oleometer.operators.reshape import pivot_latest, unpivot_columns
from oleometer.operators.selection import filter_by_period, filter_by_codes
from oleometer.operators.sequences import apply_to_ordered_groups, with_lag_and_lead
from oleometer.operators.timeseries import series_window, upsample_monthly
from oleometer.schemas import (
    MARKET_YEAR_KEYS,
    SUPPLY_ATTRIBUTE_KEYS,
    SUPPLY_SERIES_KEYS,
    SUPPLY_YEAR_KEYS,
    VOLUME_COLUMNS,
)
from oleometer.settings import DEFAULT_SETTINGS, Settings

# Maps each volume column to its attribute ID in the feed.
VOLUME_ATTRIBUTE_IDS = {
    "production_1000mt": 28,
    "industrial_consumption_1000mt": 140,
    "exports_1000mt": 88,
    "ending_stocks_1000mt": 176,
}

# Attribute IDs of each published total and its components.
BALANCE_IDENTITIES = {
    "supply": (86, [20, 28, 57]),  # beginning stocks, production, imports
    "domestic": (125, [140, 149, 161]),  # industrial use, food use, feed and waste
    "distribution": (178, [88, 125, 176]),  # exports, domestic use, ending stocks
}


def with_biodiesel_share(supply: DataFrame) -> DataFrame:
    share = biodiesel_share("industrial_consumption_1000mt", "production_1000mt")
    return supply.withColumn("biodiesel_share_pct", share)


def filter_valid_estimates(estimates: DataFrame) -> DataFrame:
    """Drop estimates with a null amount or key column."""
    return estimates.filter(
        " AND ".join(
            f"{column} IS NOT NULL" for column in [*SUPPLY_ATTRIBUTE_KEYS, "amount"]
        )
    )


def filter_volume_estimates(
    estimates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return valid estimates of the four volume attributes, from the configured start year onward."""
    volume_estimates = filter_by_codes(
        filter_valid_estimates(estimates), attribute_id=VOLUME_ATTRIBUTE_IDS.values()
    )
    return filter_by_period(volume_estimates, "market_year", settings.start_date.year)


def get_latest_volumes(
    estimates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest estimate of each volume, with its line ID, per country, commodity and market year."""
    volume_estimates = filter_volume_estimates(estimates, settings)
    return pivot_latest(
        volume_estimates,
        SUPPLY_YEAR_KEYS,
        "attribute_id",
        "amount",
        "line_id",
        VOLUME_ATTRIBUTE_IDS,
    )


def build_annual_supply(
    estimates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest volumes and the biodiesel share per country, commodity and market year."""
    return with_biodiesel_share(
        get_latest_volumes(estimates, settings).select(
            *SUPPLY_YEAR_KEYS, *VOLUME_COLUMNS
        )
    )


def get_revised_usage(
    estimates: DataFrame, markets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest industrial use and export estimates per market and year, joined on country and commodity."""
    market_series = markets.select("market_id", *SUPPLY_SERIES_KEYS)
    joined = salted_join(
        market_series,
        build_annual_supply(estimates, settings),
        SUPPLY_SERIES_KEYS,
        "market_id",
    )
    return joined.select(
        *MARKET_YEAR_KEYS, "industrial_consumption_1000mt", "exports_1000mt"
    )


def _with_market_year_start(supply: DataFrame, settings: Settings) -> DataFrame:
    year_start = market_year_start("market_year", settings.market_year_start_month)
    return with_biodiesel_share(
        supply.select("market_id", year_start.alias("month_date"), *VOLUME_COLUMNS)
    )


def upsample_supply(
    supply: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsample annual supply to monthly, repeating each full row until the next market year starts.

    The last market year produces only one month.
    """
    return upsample_monthly(
        _with_market_year_start(supply, settings), "month_date", by=["market_id"]
    )


def deduplicate_by_production(
    supply: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest `upsample_supply` row per market and production value, without actually upsampling."""
    return keep_first(
        _with_market_year_start(supply, settings),
        ["market_id", "production_1000mt"],
        ["month_date"],
    )


def export_dips(annual_supply: DataFrame) -> DataFrame:
    """Find the years in `build_annual_supply` output where exports fell and the biodiesel share rose year over year."""
    window = series_window("market_year", SUPPLY_SERIES_KEYS)
    previous_year = window.rangeBetween(-1, -1)
    next_year = window.rangeBetween(1, 1)
    comparison = annual_supply.select(
        *SUPPLY_YEAR_KEYS,
        first("exports_1000mt").over(previous_year).alias("exports_before"),
        "exports_1000mt",
        first("exports_1000mt").over(next_year).alias("exports_after"),
        first("biodiesel_share_pct").over(previous_year).alias("share_before"),
        "biodiesel_share_pct",
    )
    dips = comparison.filter(
        "exports_1000mt < exports_before AND biodiesel_share_pct > share_before"
    )
    return dips.selectExpr("*", "exports_after >= exports_before AS recovered")


def summarize_revisions(estimates: DataFrame) -> DataFrame:
    """Compute the estimate count, change count and first-to-last percentage change per series, year and attribute."""
    valid_estimates = filter_valid_estimates(estimates).select(
        *SUPPLY_ATTRIBUTE_KEYS, "line_id", "amount"
    )
    summary = apply_to_ordered_groups(
        valid_estimates, SUPPLY_ATTRIBUTE_KEYS, "line_id", _count_changes
    )
    return summary.withColumn(
        "revision_pct",
        percent_of(expr("last_amount - first_amount"), F.abs("first_amount")),
    )


def _count_changes(estimates: DataFrame, split_points: Sequence[int]) -> DataFrame:
    lagged = with_lag_and_lead(
        estimates,
        SUPPLY_ATTRIBUTE_KEYS,
        "line_id",
        split_points,
        previous={"amount": "amount_before"},
    )
    return lagged.groupBy(SUPPLY_ATTRIBUTE_KEYS).agg(
        *alias_expressions(
            estimate_count="count(*)",
            change_count="count_if(amount != amount_before)",
            first_amount="min_by(amount, line_id)",
            last_amount="max_by(amount, line_id)",
        )
    )


def check_balances(
    estimates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether the latest component estimates sum to each published total, per country, commodity and year."""
    attributes = {
        f"a{code}": code
        for total_id, component_ids in BALANCE_IDENTITIES.values()
        for code in (total_id, *component_ids)
    }
    latest = pivot_latest(
        filter_valid_estimates(estimates),
        SUPPLY_YEAR_KEYS,
        "attribute_id",
        "amount",
        "line_id",
        attributes,
    )
    unpivot_spec = {
        name: {
            "stated_total": f"a{total_id}",
            "summed_total": " + ".join(f"a{code}" for code in component_ids),
        }
        for name, (total_id, component_ids) in BALANCE_IDENTITIES.items()
    }
    return unpivot_columns(
        latest, SUPPLY_YEAR_KEYS, "balance_name", unpivot_spec
    ).selectExpr(
        "*",
        f"""CASE
            WHEN stated_total IS NULL OR summed_total IS NULL THEN 'incomplete'
            WHEN abs(stated_total - summed_total) <= {settings.balance_tolerance}d THEN 'balanced'
            ELSE 'unbalanced'
        END AS status""",
    )


def build_code_catalog(estimates: DataFrame) -> DataFrame:
    """List every commodity, country and attribute code with a row count for each spelling of its description."""
    columns_by_kind = {
        "commodity": ("commodity_code", "commodity_description"),
        "country": ("country_code", "country_name"),
        "attribute": ("attribute_id", "attribute_description"),
    }
    unpivot_spec = {
        kind: {
            "code_text": f"string({code})",
            "description": f"coalesce({description}, '')",
        }
        for kind, (code, description) in columns_by_kind.items()
    }
    entries = unpivot_columns(estimates, [], "code_kind", unpivot_spec).filter(
        "code_text IS NOT NULL"
    )
    counts = entries.groupBy(entries.columns).agg(
        *alias_expressions(line_count="count(*)")
    )
    return counts.withColumn("mentions_palm", contains_any("description", ["palm"]))
