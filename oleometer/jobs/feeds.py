"""Jobs for the two long-format feeds (daily quotes and supply estimates) and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from oleometer.plans import quotes, supply
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.warehouse import read_inputs


def ticker_rolling_zscore(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rolling z-score of each daily close within its quote series."""
    return quotes.compute_rolling_zscores(
        *read_inputs(spark, data_dir, settings, "quote_feed"), settings
    )


def closes_forward_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill holiday gaps in the stored daily closes with each column's last non-null value."""
    return quotes.forward_fill_closes(
        *read_inputs(spark, data_dir, settings, "raw_closes")
    )


def redundant_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the correlation matrix of each venue's tickers to identify redundant series."""
    return quotes.find_redundant_tickers(
        *read_inputs(spark, data_dir, settings, "quote_feed"), settings
    )


def quote_revision_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every version of each revised close with its validity interval, including those upserts overwrite."""
    return quotes.build_revision_history(
        *read_inputs(spark, data_dir, settings, "quote_feed")
    )


def bad_tick_clipping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect bad daily closes by iterative outlier clipping, so that large errors do not mask smaller ones."""
    return quotes.find_bad_ticks(
        *read_inputs(spark, data_dir, settings, "quote_feed"), settings
    )


def frozen_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of identical consecutive daily closes in each series, which indicate a stale feed."""
    return quotes.find_stale_price_runs(
        *read_inputs(spark, data_dir, settings, "quote_feed"), settings
    )


def approx_close_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the distribution of all closes in the feed per ticker and year, with approximate quartiles."""
    return quotes.approximate_quartiles(
        *read_inputs(spark, data_dir, settings, "quote_feed")
    )


def approx_feed_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct venue and venue-day counts per ticker and year across overlapping downloads."""
    return quotes.approximate_coverage(
        *read_inputs(spark, data_dir, settings, "quote_feed")
    )


def annual_supply_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the full supply feed to one row per country, commodity and market year, using the latest estimates."""
    return supply.build_annual_supply(
        *read_inputs(spark, data_dir, settings, "supply_estimates"), settings
    )


def supply_code_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the supply feed's commodity, country and attribute codes with all of their descriptions."""
    return supply.build_code_catalog(
        *read_inputs(spark, data_dir, settings, "supply_estimates")
    )


def supply_first_per_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate monthly supply for annual charts, keeping the earliest month per market and production value."""
    return supply.deduplicate_by_production(
        *read_inputs(spark, data_dir, settings, "raw_supply"), settings
    )


def export_dips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find years when exports fell while the biodiesel share rose, and flag whether they recovered a year later."""
    return supply.export_dips(annual_supply_table(spark, data_dir, settings))


def supply_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change between the first and latest estimates of each supply figure."""
    return supply.summarize_revisions(
        *read_inputs(spark, data_dir, settings, "supply_estimates")
    )
