"""Live table definitions: how each micro-batch is reduced, and how rows are merged across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from oleometer.operators.deduplicate import keep_latest
from oleometer.operators.reshape import combine_pivots
from oleometer.operators.selection import filter_by_period
from oleometer.plans import analysis, quotes, supply, trade
from oleometer.refresh import extract
from oleometer.runtime import target_task_count
from oleometer.schemas import (
    MARKET_MONTH_KEYS,
    QUOTE_DAY_KEYS,
    QUOTE_MONTH_KEYS,
    SUPPLY_YEAR_KEYS,
    VOLUME_COLUMNS,
)
from oleometer.sinks.table import Table
from oleometer.streaming.files import (
    ReduceFn,
    catch_up,
    estimate_rows_per_batch,
    read_stream,
)
from oleometer.warehouse import Warehouse

COMMODITY_FLOW_KEYS = ["reporter_code", "partner_code", "cmd_code", "trade_year"]


@dataclass(frozen=True)
class LiveTableSpec:
    """A live table's source, keys, SQL year expression, reduce and resolve functions, and compaction options."""

    source: str
    keys: Sequence[str]
    year: str
    reduce: ReduceFn
    resolve: Callable[..., DataFrame]
    in_key_ranges: bool = False
    packed_rows: int = 1


def stream_to_live_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Stream new source data into a live table and return the table's contents."""
    spec = LIVE_TABLES[name]
    table = get_live_table(warehouse, name)
    stream = read_stream(warehouse, spec.source)
    num_tasks = (
        estimate_rows_per_batch(warehouse, spec.source) / warehouse.settings.task_rows
    )
    with target_task_count(warehouse.spark, num_tasks, shuffles=False):
        catch_up(warehouse, name, stream, table, spec.reduce)
    return table.read()


def get_live_table(warehouse: Warehouse, name: str) -> Table:
    """Return a live table. While its stream is running, reads reflect the latest completed batch."""
    spec = LIVE_TABLES[name]
    return warehouse.table(
        "live",
        name,
        spec.keys,
        year=spec.year,
        resolve=spec.resolve,
        in_key_ranges=spec.in_key_ranges,
        packed_rows=spec.packed_rows,
    )


def alerted_prices(warehouse: Warehouse) -> Table:
    """Return the alert stream's price history. Markets are read in full, so it is not partitioned by year."""
    resolve = partial(keep_latest, keys=MARKET_MONTH_KEYS, version="batch_no")
    return warehouse.table(
        "live", "alerted_prices", MARKET_MONTH_KEYS, year="0", resolve=resolve
    )


def _reduce_closes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    recent = filter_by_period(batch, "quote_date", warehouse.settings.start_date)
    closes = quotes.partition_closes_by_month(
        recent.select(
            *QUOTE_DAY_KEYS, "close_price", "traded_lots", "fetch_id", "fetched_at"
        )
    )
    return closes.drop("month_date")


def _reduce_monthly_closes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Aggregate by month, retaining daily closes because a revised close cannot be retracted from a maximum."""
    return quotes.compute_monthly_statistics(
        quotes.collect_closes_by_month(
            filter_by_period(batch, "quote_date", warehouse.settings.start_date)
        )
    )


def _reduce_feed_health(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    return quotes.compute_batch_health(batch, warehouse.settings)


def _reduce_volumes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    return supply.get_latest_volumes(batch, warehouse.settings)


def _reduce_exports(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return the largest record for each export flow, and report responses that have no records."""
    records = extract.write_extracted_table(
        warehouse, "streamed_export_records", trade.read_export_records(batch)
    )
    extract.report_empty_responses(warehouse, records)
    flow_records = trade.with_trade_year(records).select(
        *COMMODITY_FLOW_KEYS, "qty_kg", "fob_value", "response_id"
    )
    return trade.with_export_volumes(
        trade.get_largest_records(flow_records, COMMODITY_FLOW_KEYS), warehouse.settings
    )


def _reduce_market_alerts(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Recompute all `alerts`, if any, for each market in the batch, since a late month can change every later score."""
    prices = alerted_prices(warehouse)
    # A replayed batch only appends duplicate prices, so no batch label is needed.
    prices.append(None, batch.select(*MARKET_MONTH_KEYS, "cpo_price", "batch_no"))
    markets = batch.select("market_id", "batch_no").distinct()
    alerts = analysis.detect_cycle_changes(
        prices.read().join(markets, "market_id", "left_semi"), warehouse.settings
    )
    alerts_by_market = alerts.groupBy("market_id").agg(
        collect_list(struct(*alerts.columns[1:])).alias("alerts")
    )
    return markets.join(alerts_by_market, "market_id", "left")


LIVE_TABLES = {
    "current_closes": LiveTableSpec(
        "quote_feed",
        QUOTE_DAY_KEYS,
        "year(quote_date)",
        _reduce_closes,
        quotes.current_closes,
        in_key_ranges=True,
    ),
    "monthly_quotes": LiveTableSpec(
        "quote_feed",
        QUOTE_MONTH_KEYS,
        "year(month_date)",
        _reduce_monthly_closes,
        quotes.merge_months,
        in_key_ranges=True,
        packed_rows=31,
    ),
    "feed_health": LiveTableSpec(
        "quote_feed",
        quotes.DELIVERY_KEYS,
        "year(delivery_date)",
        _reduce_feed_health,
        quotes.aggregate_batch_health,
    ),
    "annual_supply": LiveTableSpec(
        "supply_estimates",
        SUPPLY_YEAR_KEYS,
        "market_year",
        _reduce_volumes,
        partial(combine_pivots, index=SUPPLY_YEAR_KEYS, columns=VOLUME_COLUMNS),
    ),
    "annual_exports": LiveTableSpec(
        "trade_responses",
        COMMODITY_FLOW_KEYS,
        "trade_year",
        _reduce_exports,
        partial(trade.get_largest_records, flow=COMMODITY_FLOW_KEYS),
    ),
    "cycle_alerts": LiveTableSpec(
        "raw_prices",
        ["market_id"],
        "0",
        _reduce_market_alerts,
        partial(keep_latest, keys=["market_id"], version="batch_no"),
    ),
}
