"""Jobs that analyse and model the monthly prices and signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oleometer.operators.merge import merge
from oleometer.operators.statistics import describe_columns
from oleometer.plans import (
    analysis,
    batches,
    clean,
    indices,
    mandates,
    marts,
    models,
    outlook,
    replay,
)
from oleometer.refresh import extract
from oleometer.refresh.load import build_price_batch
from oleometer.refresh.transform import read_market_months
from oleometer.runtime import target_task_count, materialize
from oleometer.schemas import MARKET_MONTH_KEYS, OIL_PRICE_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sources.tables import read_table
from oleometer.warehouse import Warehouse, read_inputs

PRICE_INPUTS = ("raw_prices", "raw_closes", "markets")


def _read_market_signals(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return clean.build_market_months(
        *read_inputs(spark, data_dir, settings, *PRICE_INPUTS), settings=settings
    )


def _read_months_with_gas_oil(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return analysis.build_gas_oil_prices(
        *read_inputs(spark, data_dir, settings, *PRICE_INPUTS), settings
    )


def describe_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each oil price per market."""
    return describe_columns(
        *read_inputs(spark, data_dir, settings, "raw_prices"),
        OIL_PRICE_COLUMNS,
        by=["market_id"]
    )


def index_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate each market's oil index with its four prices to check for redundancy. Export the matched index rows."""
    warehouse = Warehouse(spark, data_dir, settings)
    matched = materialize(
        indices.join_index_to_prices(*warehouse.read_all("raw_index", "raw_prices")),
        "matched_months",
    )
    warehouse.export(
        "matched_oil_index", matched.select(*MARKET_MONTH_KEYS, "fao_veg_oil_index")
    )
    return indices.compute_price_correlation(matched, settings)


def condition_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag the months with price support, a subsidy burden, a substitution threat or a currency advantage."""
    return analysis.compute_condition_flags(
        _read_market_signals(spark, data_dir, settings), settings
    )


def label_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """How often each market was in each biodiesel zone, cycle position and substitution risk."""
    return analysis.compute_label_distribution(
        _read_market_signals(spark, data_dir, settings)
    )


def latest_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the key dashboard signals for each market's most recent months, newest first."""
    return analysis.get_latest_signals(
        *read_inputs(spark, data_dir, settings, *PRICE_INPUTS), settings
    )


def risk_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each market's runs of consecutive months with high soybean oil substitution risk."""
    return analysis.risk_episodes(
        *read_inputs(spark, data_dir, settings, "raw_prices"), settings
    )


def mandate_period_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize biodiesel share, exports and subsidy burden per market and blending mandate."""
    market_months = read_market_months(
        Warehouse(spark, data_dir, settings), index=False
    )
    return analysis.summarize_mandate_periods(
        marts.build_policy_tracker(market_months, settings)
    )


def spread_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify whether palm oil or energy was the main driver of each monthly change in the biodiesel spread."""
    return analysis.decompose_spread_changes(
        _read_months_with_gas_oil(spark, data_dir, settings)
    )


def signal_extremes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each market's record highs and lows for the main signals, and flag whether its latest month matches one."""
    return analysis.find_signal_extremes(
        _read_market_signals(spark, data_dir, settings)
    )


def local_currency_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert the palm oil price to the local currencies of the two producers and the two buyers."""
    return analysis.compute_local_currency_prices(
        *read_inputs(spark, data_dir, settings, *PRICE_INPUTS), settings
    )


def pogo_zone_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count trading days per market and biodiesel zone, capturing intra-month changes that month-end values miss."""
    return analysis.count_days_per_zone(
        *read_inputs(spark, data_dir, settings, *PRICE_INPUTS), settings
    )


def barrel_factor_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the biodiesel zone labels that change under different barrels-per-tonne conversion factors."""
    return analysis.compute_barrel_factor_sensitivity(
        _read_months_with_gas_oil(spark, data_dir, settings), settings
    )


def revision_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run a workbook load and return the published labels it would change. The raw layer is not modified."""
    warehouse = Warehouse(spark, data_dir, settings)
    batch = build_price_batch(warehouse, warehouse.read("price_workbooks"))
    existing = (
        warehouse.raw_table("raw_prices")
        .read()
        .join(batch.select("market_id").distinct(), "market_id")
    )
    revised = merge(existing, batch, MARKET_MONTH_KEYS, version="file_id")
    closes, markets = warehouse.read_all("raw_closes", "markets")
    before, after = (
        clean.build_market_months(prices, closes, markets, settings=settings)
        for prices in (existing, revised)
    )
    return analysis.find_changed_labels(before, after)


def replay_monthly_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the key signals as of each past monthly run, and flag whether later data changed them.

    The replay starts from the raw tables in `data_dir`, because the warehouse tables already include later downloads.
    """
    warehouse = Warehouse(spark, data_dir, settings)
    workbooks, quote_feed = warehouse.read_all("price_workbooks", "quote_feed")
    extracted = extract.price_rows(warehouse, workbooks)
    with target_task_count(spark, extracted.count() / settings.task_rows):
        accepted = materialize(
            batches.accepted_rows(extracted, batches.unloadable_files(extracted)),
            "accepted_prices",
        )
    baseline_tables = (read_table(spark, data_dir, name) for name in PRICE_INPUTS)
    return replay.monthly_runs(
        workbooks, accepted, quote_feed, *baseline_tables, settings
    )


def label_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure signal persistence as month-to-month transition rates between labels, including self-transitions."""
    return outlook.count_label_transitions(
        _read_market_signals(spark, data_dir, settings)
    )


def signal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the signals by measuring palm oil price changes in the months after each label."""
    return outlook.backtest(_read_market_signals(spark, data_dir, settings), settings)


def subsidy_burden(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each market's annual cost of blending palm oil priced above gas oil, under the current and next mandates."""
    return outlook.estimate_subsidy_cost(
        read_market_months(Warehouse(spark, data_dir, settings), index=False), settings
    )


def price_driver_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares regression of the palm oil price on gas oil and soybean oil prices for each market."""
    return models.fit_price_regression(
        _read_months_with_gas_oil(spark, data_dir, settings), settings
    )


def spread_mean_reversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each market's long-run palm oil discount to soybean oil and the spread's speed of mean reversion."""
    return models.fit_mean_reversion(
        *read_inputs(spark, data_dir, settings, "raw_prices"), settings
    )


def price_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each market's oil prices one month past its latest observation to cover the publication lag."""
    return models.forecast_prices(
        *read_inputs(spark, data_dir, settings, "raw_prices"), settings
    )


def spread_regimes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all market months into regimes by palm oil's spreads to its three substitutes."""
    return models.cluster_regimes(
        *read_inputs(spark, data_dir, settings, "raw_prices"), settings
    )


def substitution_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The chance of high substitution risk next month, learned before `holdout_start` and scored from then on."""
    warehouse = Warehouse(spark, data_dir, settings)
    examples = materialize(
        models.build_risk_examples(warehouse.read("raw_prices"), settings),
        "risk_examples",
    )
    is_holdout = col("month_date") >= settings.holdout_start
    probability = models.fit_risk_model(examples.filter(~is_holdout))
    predictions = examples.filter(is_holdout).select(
        *MARKET_MONTH_KEYS, "next_high", probability.alias("probability")
    )
    warehouse.summarize("risk_model_quality", models.evaluate_risk_model(predictions))
    return predictions


def mandate_effect_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each blending mandate increase's effect on exports and palm oil prices, and project the next one's."""
    supply, *price_inputs = read_inputs(
        spark, data_dir, settings, "raw_supply", *PRICE_INPUTS
    )
    return mandates.estimate_mandate_effects(
        supply, clean.with_quotes(*price_inputs), settings
    )
