"""Streaming jobs that process all available input and return the table they maintain.

When `warehouse_dir` is set, each run resumes where the previous one finished or was interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, inline

from oleometer.operators.reshape import version_column
from oleometer.plans.supply import with_biodiesel_share
from oleometer.refresh.load import build_price_batch
from oleometer.refresh.run import RunMode, refresh
from oleometer.schemas import SUPPLY_YEAR_KEYS, VOLUME_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.streaming.files import catch_up, read_stream
from oleometer.streaming.tables import (
    COMMODITY_FLOW_KEYS,
    alerted_prices,
    stream_to_live_table,
)
from oleometer.warehouse import Warehouse


def stream_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    load: bool = True,
    rebuild: bool = True
) -> DataFrame:
    """Upsert newly landed workbooks into the raw prices table, then rebuild the clean tables and marts.

    Either step can run on its own. Returns the summary mart, or the raw prices if `rebuild` is false.
    """
    warehouse = Warehouse(spark, data_dir, settings)
    prices_table = warehouse.raw_table("raw_prices")
    if load:
        catch_up(
            warehouse,
            "raw_prices",
            read_stream(warehouse, "price_workbooks"),
            prices_table,
            build_price_batch,
        )
    if not rebuild:
        return prices_table.read()
    refresh_run = refresh(warehouse, RunMode.TRANSFORM_ONLY, tests=False)
    return refresh_run.hand_over(warehouse.table("mart", "mart_summary").read)


def stream_quote_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the current close per venue, ticker and day from overlapping, late and revised downloads."""
    return stream_to_live_table(Warehouse(spark, data_dir, settings), "current_closes")


def stream_monthly_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update each series' monthly mean, range and last close as daily quotes and revisions arrive."""
    return stream_to_live_table(
        Warehouse(spark, data_dir, settings), "monthly_quotes"
    ).drop("days")


def stream_feed_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monitor incoming quotes per delivery day and ticker: row count, missing closes, date range and backfill."""
    return stream_to_live_table(
        Warehouse(spark, data_dir, settings), "feed_health"
    ).drop("batch_no")


def stream_supply_latest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the annual supply table as revisions to individual estimates arrive."""
    annual_supply = with_biodiesel_share(
        stream_to_live_table(Warehouse(spark, data_dir, settings), "annual_supply")
    )
    last_line_id = greatest(*map(version_column, VOLUME_COLUMNS)).alias("last_line_id")
    return annual_supply.select(
        *SUPPLY_YEAR_KEYS, *VOLUME_COLUMNS, "biodiesel_share_pct", last_line_id
    )


def stream_trade_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update annual exports for every commodity, handling late and duplicate trade responses."""
    exports = stream_to_live_table(
        Warehouse(spark, data_dir, settings), "annual_exports"
    )
    return exports.select(
        *COMMODITY_FLOW_KEYS,
        "export_qty_tonnes",
        "export_value_usd",
        "is_reliable",
        "response_id"
    )


def stream_price_cycle_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert when a market moves between cheap, fair and expensive. Late monthly data updates or retracts alerts."""
    warehouse = Warehouse(spark, data_dir, settings)
    market_alerts = stream_to_live_table(warehouse, "cycle_alerts")
    alerted_prices(warehouse).compact()
    return market_alerts.select("market_id", inline("alerts"))
