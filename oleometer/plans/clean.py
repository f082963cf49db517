"""The clean layer: align daily, monthly and annual data to each market's price months and derive the signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from oleometer.functions import signals
from oleometer.functions.dates import month_start
from oleometer.functions.numbers import invert_rate
from oleometer.functions.signals import SIGNAL_PLACES
from oleometer.functions.units import per_barrel_to_per_tonne
from oleometer.operators.joins import (
    join_annual_to_spine,
    skew_safe_lookup_join,
    join_spine,
    join_within_series,
)
from oleometer.operators.timeseries import (
    insert_missing_months,
    rebase,
    resample_monthly,
    with_rolling_zscore,
)
from oleometer.plans.supply import with_biodiesel_share
from oleometer.schemas import (
    CURRENCY_COLUMNS,
    FUTURES_COLUMNS,
    MARKET_MONTH_KEYS,
    OIL_PRICE_COLUMNS,
    VENUE_MONTH_KEYS,
    VOLUME_COLUMNS,
)
from oleometer.settings import DEFAULT_SETTINGS, Settings

# Producer currencies mapped to their index columns. Above 100, a currency is weaker than in the base month.
CURRENCY_INDICES = {"usd_myr": "myr_indexed", "usd_idr": "idr_indexed"}
# Palm oil spread columns mapped to the price column of each competing oil.
SUBSTITUTION_SPREADS = {
    "cpo_vs_soy_spread": "soyoil_price",
    "cpo_vs_sunflower_spread": "sunflower_price",
    "cpo_vs_rapeseed_spread": "rapeseed_price",
}
MASTER_SUPPLY_COLUMNS = [
    "industrial_consumption_1000mt",
    "exports_1000mt",
    "biodiesel_share_pct",
]
SUPPLY_STRUCT_COLUMN = "_supply"
# The published columns of the master table.
MASTER_COLUMNS = [
    *MARKET_MONTH_KEYS,
    *OIL_PRICE_COLUMNS,
    "brent_crude_usd",
    *CURRENCY_COLUMNS,
    *CURRENCY_INDICES.values(),
    "pogo_spread",
    "pogo_zone",
    "cpo_zscore",
    "price_cycle_position",
    *SUBSTITUTION_SPREADS,
    "substitution_risk",
    *MASTER_SUPPLY_COLUMNS,
    "fao_veg_oil_index",
]


def aggregate_monthly_quotes(closes: DataFrame) -> DataFrame:
    """Aggregate daily quotes by venue and month: mean local currency units per USD, and each future's last close.

    Daily rates are inverted before averaging; the mean of reciprocals is not the reciprocal of the mean.
    """
    inverted = closes.withColumns(
        {currency: invert_rate(currency) for currency in CURRENCY_COLUMNS}
    )
    aggregations = dict.fromkeys(CURRENCY_COLUMNS, "mean") | dict.fromkeys(
        FUTURES_COLUMNS, "last"
    )
    return resample_monthly(inverted, "quote_date", aggregations, by=["venue_id"])


def with_currency_indices(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add producer currency indices, rebased to the venue's base month, to `aggregate_monthly_quotes` output."""
    return rebase(
        months,
        "month_date",
        CURRENCY_INDICES,
        settings.base_month,
        ["venue_id"],
        places=SIGNAL_PLACES,
    )


def with_venue(months: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each market's venue. The result is partitioned by market, which downstream windows and joins reuse."""
    return join_spine(
        months.repartition("market_id"),
        [markets.select("market_id", "venue_id")],
        ["market_id"],
    )


def with_quotes(months: DataFrame, closes: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the `aggregate_monthly_quotes` columns for each market's venue, aggregating before the join fans out."""
    return skew_safe_lookup_join(
        with_venue(months, markets), aggregate_monthly_quotes(closes), VENUE_MONTH_KEYS
    )


def with_supply(
    months: DataFrame, supply: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the market year, its volumes and its biodiesel share. Volumes are repeated, not divided by twelve."""
    annual = with_biodiesel_share(supply)
    return join_annual_to_spine(
        months,
        annual,
        "month_date",
        "market_year",
        settings.market_year_start_month,
        by=["market_id"],
    )


def with_pogo(
    months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    missing: str = "UNKNOWN"
) -> DataFrame:
    """Add the biodiesel spread and its zone, which defaults to `missing` when the spread is null."""
    spread = signals.pogo_spread(
        "cpo_price", "brent_crude_usd", settings.barrels_per_tonne
    )
    zone = signals.pogo_zone("pogo_spread", settings, missing=missing)
    return months.withColumn("pogo_spread", spread).withColumn("pogo_zone", zone)


def with_price_cycle(
    months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    places: int | None = SIGNAL_PLACES,
) -> DataFrame:
    """Add the palm oil price's rolling mean, deviation and score within its market, and its cycle position."""
    scored = with_rolling_zscore(
        months,
        "month_date",
        "cpo_price",
        settings.cycle_rows,
        by=["market_id"],
        prefix="cpo_",
        places=places,
    )
    return scored.withColumn(
        "price_cycle_position", signals.cycle_position("cpo_zscore", settings)
    )


def with_substitution(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add palm oil's spread to each competing oil, and the substitution risk derived from the soybean oil spread."""
    spreads = {
        name: signals.substitution_spread("cpo_price", price_column)
        for name, price_column in SUBSTITUTION_SPREADS.items()
    }
    risk = signals.substitution_risk("cpo_vs_soy_spread", settings)
    return months.withColumns(spreads).withColumn("substitution_risk", risk)


def commodity_prices(
    prices: DataFrame, quotes: DataFrame, markets: DataFrame
) -> DataFrame:
    """Join each market's oil prices to its venue's month-end futures from `aggregate_monthly_quotes`."""
    return skew_safe_lookup_join(
        with_venue(prices, markets), quotes, VENUE_MONTH_KEYS
    ).select(*MARKET_MONTH_KEYS, *OIL_PRICE_COLUMNS, *FUTURES_COLUMNS)


def currency_rates(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each venue's rates and indices from `aggregate_monthly_quotes`, inserting empty rows for missing months."""
    return insert_missing_months(
        with_currency_indices(quotes.drop(*FUTURES_COLUMNS), settings),
        "month_date",
        by=["venue_id"],
    )


def monthly_supply(
    supply: DataFrame, prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill annual supply over each market's price months."""
    return with_supply(prices.select(MARKET_MONTH_KEYS), supply, settings)


def build_oil_index(index: DataFrame) -> DataFrame:
    """Truncate the vegetable oil index dates to the first of the month."""
    return index.withColumn("month_date", month_start("month_date"))


def all_spreads(
    prices: DataFrame,
    rates: DataFrame,
    supply: DataFrame,
    index: DataFrame,
    markets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the master table from the four clean tables above. All per-market operations share one shuffle.

    The remaining supply columns are stored in the `SUPPLY_STRUCT_COLUMN` struct to avoid a join in the marts.
    """
    aligned = with_venue(prices, markets)
    for source in (supply, index):
        aligned = join_within_series(aligned, source, "month_date", by=["market_id"])
    months = skew_safe_lookup_join(
        with_price_cycle(aligned, settings), rates, VENUE_MONTH_KEYS
    )
    return select_master_columns(
        with_substitution(with_pogo(months, settings), settings)
    )


def select_master_columns(months: DataFrame) -> DataFrame:
    """Select the master table's stored columns from a wide table such as `build_market_months` output."""
    supply_struct = struct(
        "market_year",
        *(column for column in VOLUME_COLUMNS if column not in MASTER_SUPPLY_COLUMNS),
    )
    return months.select(*MASTER_COLUMNS, supply_struct.alias(SUPPLY_STRUCT_COLUMN))


def build_market_months(
    prices: DataFrame,
    closes: DataFrame,
    markets: DataFrame,
    supply: DataFrame | None = None,
    index: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build every clean column and signal per market and month, directly from the raw tables.

    Produces the same values as `all_spreads` with fewer shuffles: all per-market operations share one, and
    the venue columns are joined last. `supply` and `index` can be omitted when their columns are not needed.
    """
    months = with_venue(prices, markets)
    if index is not None:
        months = join_within_series(
            months, build_oil_index(index), "month_date", by=["market_id"]
        )
    if supply is not None:
        months = with_supply(months, supply, settings)
    quotes = with_currency_indices(aggregate_monthly_quotes(closes), settings)
    months = skew_safe_lookup_join(
        with_price_cycle(months, settings), quotes, VENUE_MONTH_KEYS
    )
    return with_substitution(with_pogo(months, settings), settings)


def build_price_cycle_detail(
    prices: DataFrame,
    closes: DataFrame,
    markets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the biodiesel and cycle signals with their unrounded inputs, for months within the venue's date range."""
    quotes = insert_missing_months(
        aggregate_monthly_quotes(closes), "month_date", by=["venue_id"]
    )
    months = skew_safe_lookup_join(
        with_venue(prices, markets), quotes, VENUE_MONTH_KEYS, "inner"
    )
    months = with_price_cycle(months, settings, places=None)
    months = rebase(
        months, "month_date", CURRENCY_INDICES, settings.base_month, by=["market_id"]
    )
    return with_pogo(months, settings, missing="COSTLY").select(
        *MARKET_MONTH_KEYS,
        *OIL_PRICE_COLUMNS,
        "usd_inr",
        "usd_cny",
        "usd_idr",
        "usd_myr",
        "soybean_futures_usd",
        "brent_crude_usd",
        per_barrel_to_per_tonne("brent_crude_usd", settings.barrels_per_tonne).alias(
            "gasoil_usd_per_tonne"
        ),
        "pogo_spread",
        "pogo_zone",
        "cpo_rolling_mean",
        "cpo_rolling_std",
        # Zero out the floating-point noise left in the z-score when a price equals its mean.
        expr("if(abs(cpo_zscore) <= 1e-9, 0d, cpo_zscore) AS cpo_zscore"),
        "price_cycle_position",
        *CURRENCY_INDICES.values(),
    )
