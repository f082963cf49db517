"""Analytical queries on the monthly signals. `months` is the output of `clean.build_market_months`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, lag

from oleometer.functions import signals
from oleometer.functions.columns import alias_expressions
from oleometer.functions.dates import month_start
from oleometer.functions.numbers import round_half_even
from oleometer.functions.signals import SIGNAL_PLACES, null_safe_flag
from oleometer.functions.units import per_barrel_to_per_tonne
from oleometer.operators.deduplicate import top_n_per_group
from oleometer.operators.joins import skew_safe_lookup_join, join_spine
from oleometer.operators.reshape import unpivot_columns
from oleometer.operators.sequences import sort_with_row_number
from oleometer.operators.statistics import summarize_columns, value_counts
from oleometer.operators.timeseries import (
    series_window,
    with_consecutive_run_id,
    rebase,
    with_previous_month,
)
from oleometer.plans import clean
from oleometer.schemas import CURRENCY_COLUMNS, MARKET_MONTH_KEYS, VENUE_MONTH_KEYS
from oleometer.settings import DEFAULT_SETTINGS, Settings

LABEL_COLUMNS = ["pogo_zone", "price_cycle_position", "substitution_risk"]


def sort_prices(prices_df: DataFrame) -> DataFrame:
    """Sort and number all prices by month, then by palm oil price descending with nulls last."""
    return sort_with_row_number(
        prices_df,
        ["month_date", desc_nulls_last("cpo_price"), "market_id"],
        "sort_position",
    )


def compute_condition_flags(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute five market condition flags per month. Comparisons are strict, and a null operand yields false."""
    pogo_spread = col("pogo_spread")
    soy_spread = col("cpo_vs_soy_spread")
    conditions = {
        "both_supports": (soy_spread < settings.high_risk_spread)
        & (pogo_spread > settings.marginal_spread),
        "idr_weaker": expr("idr_indexed > myr_indexed"),
        "heavy_subsidy": pogo_spread > settings.costly_spread,
        "self_funding": pogo_spread < settings.marginal_spread,
        "switching_likely": soy_spread > settings.high_risk_spread,
    }
    return months.select(
        *MARKET_MONTH_KEYS,
        *(
            null_safe_flag(condition).alias(name)
            for name, condition in conditions.items()
        ),
    )


def compute_label_distribution(months: DataFrame) -> DataFrame:
    """Return the count, share and frequency rank of each label per market."""
    return value_counts(months, LABEL_COLUMNS, by=["market_id"]).withColumnRenamed(
        "row_count", "month_count"
    )


def get_latest_signals(
    prices_df: DataFrame,
    closes_df: DataFrame,
    markets_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each market's latest rows, ranked by recency, with the main columns of the summary mart.

    Only the z-score needs the full history, so the rows are filtered before any joins.
    """
    scored_df = clean.with_price_cycle(prices_df, settings)
    latest_df = top_n_per_group(
        scored_df,
        ["market_id"],
        [desc("month_date")],
        settings.latest_months,
        "recency",
    )
    enriched_df = join_spine(
        latest_df,
        [markets_df.select("market_id", "market_name", "venue_id")],
        ["market_id"],
    )
    months = skew_safe_lookup_join(
        enriched_df, clean.aggregate_monthly_quotes(closes_df), VENUE_MONTH_KEYS
    )
    return clean.with_substitution(clean.with_pogo(months, settings), settings).select(
        "market_id",
        "recency",
        "market_name",
        "month_date",
        "cpo_price",
        "brent_crude_usd",
        "pogo_spread",
        "pogo_zone",
        "cpo_zscore",
        "price_cycle_position",
        "cpo_vs_soy_spread",
        "substitution_risk",
        signals.active_mandate("month_date", settings).alias("active_mandate"),
        signals.overall_signal("pogo_zone", "substitution_risk").alias(
            "overall_signal"
        ),
    )


def risk_episodes(
    prices_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each unbroken run of calendar months at high substitution risk, with its peak."""
    risk_df = clean.with_substitution(prices_df, settings)
    with_last_month_df = risk_df.withColumn(
        "last_month", F.max("month_date").over(Window.partitionBy("market_id"))
    )
    high_risk_df = with_consecutive_run_id(
        with_last_month_df.filter("substitution_risk = 'HIGH'"),
        "month_date",
        ["market_id"],
        "spell",
    )
    episodes_df = high_risk_df.groupBy("market_id", "spell").agg(
        *alias_expressions(
            start_month="min(month_date)",
            end_month="max(month_date)",
            month_count="int(count(*))",
            peak_spread="max(cpo_vs_soy_spread)",
            peak_month="min(struct(-cpo_vs_soy_spread, month_date)).month_date",
            is_ongoing="max(month_date) = max(last_month)",
        )
    )
    return episodes_df.drop("spell")


def detect_cycle_changes(
    prices_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Each scored month whose cycle position differs from that of the market's previous scored month."""
    scored_df = clean.with_price_cycle(prices_df, settings).filter(
        "cpo_zscore IS NOT NULL"
    )
    return scored_df.select(
        *MARKET_MONTH_KEYS,
        lag("price_cycle_position")
        .over(series_window("month_date", ["market_id"]))
        .alias("old_position"),
        col("price_cycle_position").alias("new_position"),
        "cpo_zscore",
    ).filter("old_position != new_position")


def summarize_mandate_periods(policy_tracker_df: DataFrame) -> DataFrame:
    """Return the date range, mean share, exports and spread, and costly month count per market and mandate."""
    # Cast to double because averaging decimals would return a decimal with only a few places.
    build_mean_sql = "try_divide(double(sum({0})), count({0}))".format
    return policy_tracker_df.groupBy("market_id", "active_mandate").agg(
        *alias_expressions(
            month_count="count(*)",
            first_month="min(month_date)",
            last_month="max(month_date)",
            mean_share_pct=build_mean_sql("biodiesel_share_pct"),
            mean_exports_mmt=build_mean_sql("exports_mmt"),
            mean_pogo_spread=build_mean_sql("pogo_spread"),
            costly_months="count_if(pogo_zone = 'COSTLY' AND pogo_spread IS NOT NULL)",
            unpriced_months="count_if(pogo_spread IS NULL)",
        )
    )


def build_gas_oil_prices(
    prices_df: DataFrame,
    closes_df: DataFrame,
    markets_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return months with both palm oil and month-end crude prices, adding crude in USD per tonne as `gasoil`."""
    priced_df = clean.with_quotes(prices_df, closes_df, markets_df).filter(
        "cpo_price IS NOT NULL AND brent_crude_usd IS NOT NULL"
    )
    return priced_df.withColumn(
        "gasoil", per_barrel_to_per_tonne("brent_crude_usd", settings.barrels_per_tonne)
    )


def decompose_spread_changes(gas_oil_prices_df: DataFrame) -> DataFrame:
    """Split month-on-month biodiesel spread changes into palm oil and gas oil components, given `build_gas_oil_prices` output."""
    lag_names = {"cpo_price": "cpo_before", "gasoil": "gasoil_before"}
    lagged_df = with_previous_month(
        gas_oil_prices_df, "month_date", lag_names, by=["market_id"]
    )
    changes_df = lagged_df.filter("cpo_before IS NOT NULL").selectExpr(
        *MARKET_MONTH_KEYS,
        "cpo_price - cpo_before AS cpo_change",
        "gasoil - gasoil_before AS gasoil_change",
    )
    return changes_df.selectExpr(
        "*",
        "cpo_change - gasoil_change AS pogo_change",
        """CASE
            WHEN abs(cpo_change) > abs(gasoil_change) THEN 'PALM'
            WHEN abs(cpo_change) < abs(gasoil_change) THEN 'ENERGY'
            ELSE 'EVEN'
        END AS driver""",
    )


def compute_barrel_factor_sensitivity(
    gas_oil_prices_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count months per zone under the base and alternative barrel factors, given `build_gas_oil_prices` output."""
    base_spread = signals.pogo_spread(
        "cpo_price", "brent_crude_usd", settings.barrels_per_tonne
    )
    alt_spread = signals.pogo_spread(
        "cpo_price", "brent_crude_usd", settings.alternative_barrels_per_tonne
    )
    zones = {
        "base_zone": signals.pogo_zone(base_spread, settings),
        "other_zone": signals.pogo_zone(alt_spread, settings),
    }
    grouped_by_zones = gas_oil_prices_df.withColumns(zones).groupBy("market_id", *zones)
    return grouped_by_zones.agg(
        count("*").alias("month_count"),
        F.max(F.abs(base_spread - alt_spread)).alias("max_difference"),
    )


def find_signal_extremes(months: DataFrame) -> DataFrame:
    """Return the record low and high, the first month of each, and the latest value per market and signal."""
    with_gap_df = months.withColumn(
        "currency_gap",
        round_half_even(expr("idr_indexed - myr_indexed"), SIGNAL_PLACES),
    )
    aggregates = {
        "low_value": "min({x})",
        "low_month": "min(if({x} IS NULL, NULL, struct({x}, month_date))).month_date",
        "high_value": "max({x})",
        "high_month": "min(if({x} IS NULL, NULL, struct(-{x}, month_date))).month_date",
        "latest_value": "max_by({x}, if({x} IS NULL, NULL, month_date))",
        "latest_month": "max(if({x} IS NULL, NULL, month_date))",
    }
    signal_cols = ["pogo_spread", "cpo_zscore", "cpo_vs_soy_spread", "currency_gap"]
    extremes_df = summarize_columns(
        with_gap_df, signal_cols, aggregates, by=["market_id"], label="signal_name"
    )
    observed_df = extremes_df.filter("latest_month IS NOT NULL")
    return observed_df.selectExpr(
        "*", "latest_value IN (low_value, high_value) AS at_record"
    )


def compute_local_currency_prices(
    prices_df: DataFrame,
    closes_df: DataFrame,
    markets_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the local palm oil price and its index relative to the base month, per market, month and currency."""
    converted_df = clean.with_quotes(prices_df, closes_df, markets_df).selectExpr(
        "*",
        *(
            f"cpo_price * {rate_col} AS {rate_col}_price"
            for rate_col in CURRENCY_COLUMNS
        ),
    )
    index_names = {
        f"{rate_col}_price": f"{rate_col}_indexed" for rate_col in CURRENCY_COLUMNS
    }
    indexed_df = rebase(
        converted_df, "month_date", index_names, settings.base_month, by=["market_id"]
    )
    exprs_by_currency = {
        rate_col.removeprefix("usd_").upper(): {
            "units_per_usd": rate_col,
            "local_price": f"{rate_col}_price",
            "local_indexed": f"{rate_col}_indexed",
        }
        for rate_col in CURRENCY_COLUMNS
    }
    return unpivot_columns(
        indexed_df, MARKET_MONTH_KEYS, "currency_code", exprs_by_currency
    )


def count_days_per_zone(
    prices_df: DataFrame,
    closes_df: DataFrame,
    markets_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count trading days in each biodiesel zone per market and month, with the spread range and month-end zone.

    Daily prices are collected into one array per venue and month, so the join does not fan out to one row per day.
    """
    gas_oil_price = per_barrel_to_per_tonne(
        "brent_crude_usd", settings.barrels_per_tonne
    )
    daily_df = closes_df.filter("brent_crude_usd IS NOT NULL").withColumn(
        "gasoil", gas_oil_price
    )
    venue_months_df = daily_df.groupBy(
        "venue_id", month_start("quote_date").alias("month_date")
    ).agg(
        *alias_expressions(
            days="collect_list(gasoil)",
            low="min(gasoil)",
            high="max(gasoil)",
            month_end="max_by(gasoil, quote_date)",
        )
    )
    priced_df = clean.with_venue(prices_df.filter("cpo_price IS NOT NULL"), markets_df)
    build_days_below_sql = (
        "bigint(size(filter(days, gasoil -> cpo_price - gasoil < {}d)))".format
    )
    day_counts_df = skew_safe_lookup_join(
        priced_df, venue_months_df, VENUE_MONTH_KEYS, "inner"
    ).select(
        "*",
        *alias_expressions(
            profitable_days=build_days_below_sql(settings.marginal_spread),
            bearable=build_days_below_sql(settings.costly_spread),
        ),
    )
    return day_counts_df.select(
        *MARKET_MONTH_KEYS,
        "profitable_days",
        *alias_expressions(
            marginal_days="bearable - profitable_days",
            costly_days="size(days) - bearable",
            min_spread="cpo_price - high",
            max_spread="cpo_price - low",
        ),
        signals.pogo_zone(expr("cpo_price - month_end"), settings).alias(
            "month_end_zone"
        ),
    )


def find_changed_labels(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per market, month and label that differs between two versions of the monthly signals."""
    joined_df = before_df.alias("before").join(
        after_df.alias("after"), MARKET_MONTH_KEYS
    )
    exprs_by_label = {
        label: {"old_label": f"before.{label}", "new_label": f"after.{label}"}
        for label in LABEL_COLUMNS
    }
    return unpivot_columns(
        joined_df, MARKET_MONTH_KEYS, "column_name", exprs_by_label
    ).filter("old_label != new_label")
