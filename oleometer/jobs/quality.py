"""Data quality jobs that test built tables and audit raw and landed data. Failures are returned as rows, not raised."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oleometer.operators.quality import run_checks
from oleometer.plans import audits, clean, supply, workbooks
from oleometer.refresh import transform
from oleometer.refresh.publish import MARTS, publish_mart
from oleometer.runtime import target_task_count, materialize, run_concurrently
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.warehouse import RAW_TABLES, Warehouse, read_inputs

STORED_INPUTS = ("raw_prices", "raw_closes", "raw_supply", "raw_index", "markets")


def source_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run key and not-null tests on the clean tables upstream of the marts, building them first if needed."""
    tables = transform.get_or_build_tables(
        Warehouse(spark, data_dir, settings), audits.SOURCE_CHECKS
    )
    return run_checks(tables, audits.SOURCE_CHECKS)


def mart_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run key, not-null and accepted-value tests on the four marts, building them first if needed."""
    warehouse = Warehouse(spark, data_dir, settings)
    tables = {name: warehouse.table("mart", name) for name in MARTS}
    missing_marts = [name for name, table in tables.items() if not table.exists()]
    if missing_marts:
        market_months = materialize(
            transform.read_market_months(warehouse), "market_months"
        )
        run_concurrently(
            spark,
            *(
                partial(publish_mart, warehouse, name, market_months)
                for name in missing_marts
            )
        )
    return run_checks(
        {name: table.read() for name, table in tables.items()},
        audits.build_mart_checks(settings),
    )


def spot_value_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Spot-check the master table against manually recorded published values to catch unit and conversion errors."""
    warehouse = Warehouse(spark, data_dir, settings)
    spreads = transform.read_market_months(warehouse).select(clean.MASTER_COLUMNS)
    return audits.spot_checks(spreads, warehouse.read("markets"), settings)


def expected_null_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each market's scores and supply values are null for exactly their warm-up months."""
    return audits.check_warmup_nulls(
        *read_inputs(spark, data_dir, settings, "raw_prices", "raw_supply"), settings
    )


def join_coverage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each source's join coverage of each market's price months, and count months the master table drops."""
    return audits.compute_join_coverage(
        *read_inputs(spark, data_dir, settings, *STORED_INPUTS), settings
    )


def source_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stale or missing sources per market, which gap detection within a series cannot catch."""
    return audits.check_freshness(
        *read_inputs(spark, data_dir, settings, *STORED_INPUTS), settings
    )


def missing_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find all gaps in the monthly sequence of each stored price, index and quote series."""
    names = ["raw_prices", "raw_index", "raw_closes"]
    return audits.missing_months(
        dict(zip(names, read_inputs(spark, data_dir, settings, *names))), settings
    )


def raw_table_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every measure of each stored series: row count, time span, null count, value range and mean."""
    return audits.profile_raw_tables(
        dict(zip(RAW_TABLES, read_inputs(spark, data_dir, settings, *RAW_TABLES))),
        settings,
    )


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count duplicate natural keys in the quote and supply feeds, and how many have conflicting values."""
    feeds = read_inputs(spark, data_dir, settings, "quote_feed", "supply_estimates")
    with target_task_count(
        spark, max(feed.count() for feed in feeds) / settings.task_rows
    ):
        return materialize(audits.count_duplicate_keys(*feeds), "duplicate_keys")


def workbook_layout_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect layout drift by listing each landed workbook's sheets and any missing required headers."""
    return workbooks.layout_audit(
        *read_inputs(spark, data_dir, settings, "price_workbooks")
    )


def fx_direction_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect inverted exchange rates by comparing each venue's mean rate with its expected magnitude."""
    return audits.check_fx_direction(
        *read_inputs(spark, data_dir, settings, "raw_closes"), settings
    )


def supply_balance_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that the latest supply estimates reconcile with their published totals."""
    return supply.check_balances(
        *read_inputs(spark, data_dir, settings, "supply_estimates"), settings
    )
