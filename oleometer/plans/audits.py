"""Data quality checks for the clean and reporting tables, and audits of the stored and landed data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_set, explode, months_between

from oleometer.functions import signals
from oleometer.functions.dates import (
    format_period,
    market_year_start,
    month_start,
    month_sequence,
)
from oleometer.functions.numbers import finite_or_null, invert_rate
from oleometer.functions.text import map_codes
from oleometer.operators import quality, statistics, timeseries
from oleometer.operators.joins import skew_safe_lookup_join, join_spine
from oleometer.operators.quality import Check, accepted_values, not_null, unique
from oleometer.operators.reshape import unpivot_columns, union_with_source_label
from oleometer.plans.clean import (
    CURRENCY_INDICES,
    MASTER_SUPPLY_COLUMNS,
    with_price_cycle,
    with_supply,
    with_venue,
)
from oleometer.runtime import materialize
from oleometer.schemas import (
    MARKET_MONTH_KEYS,
    QUOTE_DAY_KEYS,
    SUPPLY_ATTRIBUTE_KEYS,
    VOLUME_COLUMNS,
)
from oleometer.settings import DEFAULT_SETTINGS, Settings


def _monthly_key_checks(series_key: str) -> list[Check]:
    return [unique("month_date", within=[series_key]), not_null("month_date")]


SOURCE_CHECKS = {
    "commodity_prices": [*_monthly_key_checks("market_id"), not_null("cpo_price")],
    "currency_rates": [*_monthly_key_checks("venue_id"), not_null("usd_myr")],
    "monthly_supply": _monthly_key_checks("market_id"),
    "all_spreads": _monthly_key_checks("market_id"),
}


def build_mart_checks(settings: Settings = DEFAULT_SETTINGS) -> dict[str, list[Check]]:
    """Build each mart's checks. An UNKNOWN biodiesel zone is not accepted, so a missing crude price raises a warning."""

    def category_checks(column: str, values: tuple[str, ...]) -> list[Check]:
        return [not_null(column), accepted_values(column, values)]

    key_checks = _monthly_key_checks("market_id")
    base_checks = [*key_checks, not_null("cpo_price")]
    zone_checks = category_checks("pogo_zone", signals.POGO_ZONES)
    cycle_checks = category_checks("price_cycle_position", signals.CYCLE_POSITIONS)
    risk_checks = category_checks("substitution_risk", signals.SUBSTITUTION_RISKS)
    mandate_checks = category_checks(
        "active_mandate", (settings.before_mandates, *settings.mandates)
    )
    return {
        "mart_policy_tracker": [*key_checks, *zone_checks, *mandate_checks],
        "mart_demand_signal": [*base_checks, *cycle_checks, *zone_checks],
        "mart_substitution": [*base_checks, *risk_checks],
        "mart_summary": [
            *base_checks,
            *category_checks("overall_signal", signals.OVERALL_SIGNALS),
            *zone_checks,
            *risk_checks,
            *cycle_checks,
        ],
    }


def spot_checks(
    spreads: DataFrame, markets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each manually recorded value in `markets` with the corresponding value in the master table."""
    exploded = markets.selectExpr(
        "market_id", "posexplode(spot_checks) AS (offset, note)"
    )
    expected_values = exploded.selectExpr(
        "market_id", "offset + 1 AS check_no", "note.*"
    ).withColumn("noted", finite_or_null("noted"))
    return quality.check_spot_values(
        spreads, expected_values, MARKET_MONTH_KEYS, settings.spot_tolerance
    )


def venues_without_base(rates: DataFrame) -> DataFrame:
    """Find each venue's currency indices that are entirely null because the base month has no rate."""
    index_columns = list(CURRENCY_INDICES.values())
    counts = statistics.summarize_columns(
        rates, index_columns, {"month_count": "count({x})"}, by=["venue_id"]
    )
    return counts.filter("month_count = 0").drop("month_count")


def get_expected_null_counts(
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, dict[str, int]]:
    """Return a complete market's null counts by clean table and column, before its first market year and z-score."""
    months_before_supply = (
        settings.market_year_start_month - settings.start_date.month
    ) % 12
    return {
        "monthly_supply": dict.fromkeys(
            [*VOLUME_COLUMNS, "biodiesel_share_pct"], months_before_supply
        ),
        "all_spreads": {
            "cpo_zscore": settings.cycle_rows - 1,
            **dict.fromkeys(MASTER_SUPPLY_COLUMNS, months_before_supply),
        },
    }


def find_unexpected_nulls(
    df: DataFrame, table_name: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the markets and columns of a clean table whose null counts differ from `get_expected_null_counts`."""
    return quality.check_null_counts(
        df, get_expected_null_counts(settings)[table_name], by=["market_id"]
    ).filter("NOT passed")


def check_warmup_nulls(
    prices: DataFrame, supply: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check all `get_expected_null_counts` per market, directly from the raw tables. Shared columns are counted once."""
    counts_by_table = get_expected_null_counts(settings)
    expected_counts = {
        column: count
        for column_counts in counts_by_table.values()
        for column, count in column_counts.items()
    }
    months = with_price_cycle(with_supply(prices, supply, settings), settings)
    results = quality.check_null_counts(months, expected_counts, by=["market_id"])
    tables_by_column = {
        column: [table for table in counts_by_table if column in counts_by_table[table]]
        for column in expected_counts
    }
    table_name = explode(map_codes("column_name", tables_by_column)).alias("table_name")
    return results.select(
        "market_id", table_name, "column_name", "null_count", "expected_nulls", "passed"
    )


def compute_join_coverage(
    prices: DataFrame,
    closes: DataFrame,
    supply: DataFrame,
    index: DataFrame,
    markets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count, per market and source, the price months the source covers and the source months with no matching price.

    Each series is first aggregated to its set of months, so the joins process one row per series.
    """

    def collect_months(
        df: DataFrame, series_key: str, time_column: str, alias: str
    ) -> DataFrame:
        return df.groupBy(series_key).agg(
            collect_set(month_start(time_column)).alias(alias)
        )

    year_start = market_year_start("market_year", settings.market_year_start_month)
    supply_months = supply.withColumn(
        "month_date", explode(month_sequence(year_start, add_months(year_start, 11)))
    )
    market_sources = [
        collect_months(index, "market_id", "month_date", "index"),
        collect_months(supply_months, "market_id", "month_date", "supply"),
    ]
    spines = join_spine(
        collect_months(prices, "market_id", "month_date", "spine"),
        market_sources,
        ["market_id"],
    )
    venue_months = collect_months(closes, "venue_id", "quote_date", "closes")
    joined = skew_safe_lookup_join(
        with_venue(spines, markets), venue_months, ["venue_id"]
    )
    metrics_by_source = {
        source: {
            "spine_months": "bigint(array_size(spine))",
            "source_months": f"coalesce(array_size({source}), 0L)",
            "matched_months": f"coalesce(array_size(array_intersect(spine, {source})), 0L)",
        }
        for source in ("closes", "index", "supply")
    }
    return unpivot_columns(
        joined, ["market_id"], "source_name", metrics_by_source
    ).selectExpr(
        "*",
        "spine_months - matched_months AS uncovered_months",
        "source_months - matched_months AS lost_months",
    )


def check_freshness(
    prices: DataFrame,
    closes: DataFrame,
    supply: DataFrame,
    index: DataFrame,
    markets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the last populated month per market and source, and its lag behind the source's latest month.

    Each source is compared with its own latest month, because publication delays differ between sources.
    """

    def get_latest_months(table: DataFrame, source: str) -> tuple[DataFrame, Column]:
        populated = _normalize_series_keys(table, settings).dropna(
            how="all", subset=table.columns[2:]
        )
        latest_month = month_start(F.max("day")).alias(source)
        latest_by_series = materialize(
            populated.groupBy(col("series_id").alias(table.columns[0])).agg(
                latest_month
            ),
            "last_months",
        )
        return latest_by_series, latest_by_series.agg(F.max(source)).scalar()

    joined = markets.select("market_id", "venue_id")
    latest_by_source = {}
    for source, table in {
        "prices": prices,
        "index": index,
        "supply": supply,
        "closes": closes,
    }.items():
        latest_by_series, latest_by_source[source] = get_latest_months(table, source)
        joined = (
            skew_safe_lookup_join(joined, latest_by_series, ["venue_id"])
            if table is closes
            else join_spine(joined, [latest_by_series], ["market_id"])
        )
    unpivoted = joined.unpivot(
        "market_id", list(latest_by_source), "source_name", "last_month"
    )
    months_behind = months_between(
        map_codes("source_name", latest_by_source), "last_month"
    ).cast("int")
    return unpivoted.withColumn("months_behind", months_behind).selectExpr(
        "*", f"coalesce(months_behind >= {settings.stale_months:d}, true) AS is_stale"
    )


def _normalize_series_keys(table: DataFrame, settings: Settings) -> DataFrame:
    """Normalize a raw table's series key and time, which must be its first two columns, to `series_id` and `day`."""
    series_key, time_column, *measures = table.columns
    day = (
        market_year_start(time_column, settings.market_year_start_month)
        if time_column == "market_year"
        else col(time_column)
    )
    return table.select(col(series_key).alias("series_id"), day.alias("day"), *measures)


def missing_months(
    raw_tables: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the missing months in each series of the raw tables."""
    dates_by_table = {
        name: _normalize_series_keys(table, settings).select("series_id", "day")
        for name, table in raw_tables.items()
    }
    gaps = timeseries.missing_months(
        union_with_source_label(dates_by_table, "table_name"),
        "day",
        by=["table_name", "series_id"],
    )
    return gaps.withColumn("period_text", format_period("month_date"))


def profile_raw_tables(
    raw_tables: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each raw table by series and measure: row and null counts, first and last period, range and mean."""
    profiles = {
        name: statistics.profile_columns(
            _normalize_series_keys(table, settings),
            "day",
            table.columns[2:],
            by=["series_id"],
        )
        for name, table in raw_tables.items()
    }
    return union_with_source_label(profiles, "table_name")


def count_duplicate_keys(quotes: DataFrame, estimates: DataFrame) -> DataFrame:
    """Count the duplicate natural keys in each long-format feed, and how many have conflicting values."""
    audits = {
        "quote_feed": quality.audit_keys(quotes, QUOTE_DAY_KEYS, "close_price"),
        "supply_estimates": quality.audit_keys(
            estimates, SUPPLY_ATTRIBUTE_KEYS, "amount"
        ),
    }
    return union_with_source_label(audits, "table_name")


def check_fx_direction(
    closes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per venue and currency: the mean inverted rate against its usual size. Below 1, it is quoted upside down."""
    expected_rates = {
        currency: float(rate) for currency, rate in settings.expected_rates.items()
    }
    inverted = closes.withColumns(
        {currency: invert_rate(currency) for currency in expected_rates}
    )
    aggregates = {"day_count": "count({x})", "mean_rate": "avg({x})"}
    means = statistics.summarize_columns(
        inverted, list(expected_rates), aggregates, by=["venue_id"]
    )
    return means.withColumn(
        "expected_rate", map_codes("column_name", expected_rates)
    ).selectExpr(
        "*",
        "mean_rate / expected_rate AS ratio",
        "coalesce(mean_rate < 1, false) AS upside_down",
    )
