"""Jobs that process the annual trade feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oleometer.plans import trade
from oleometer.refresh import extract
from oleometer.runtime import materialize, run_concurrently
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.warehouse import Warehouse, read_inputs


def _read_exports(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return trade.build_palm_oil_exports(
        *read_inputs(spark, data_dir, settings, "trade_responses"), settings
    )


def scan_trade_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse all landed trade responses into one typed table of records, and report empty responses."""
    warehouse = Warehouse(spark, data_dir, settings)
    records = extract.write_extracted_table(
        warehouse,
        "trade_records",
        trade.read_records(warehouse.read("trade_responses")),
    )
    extract.report_empty_responses(warehouse, records)
    return records.filter("record_no IS NOT NULL")


def trade_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute annual palm oil exports per exporter and destination without double counting. Flag unreliable years."""
    warehouse = Warehouse(spark, data_dir, settings)
    responses, area_lists = warehouse.read_all("trade_responses", "area_lists")
    records = extract.write_extracted_table(
        warehouse,
        "export_records",
        trade.read_export_records(responses, settings.palm_oil_trade_code),
    )
    exports = materialize(
        trade.build_annual_exports(records, settings), "annual_exports"
    )
    run_concurrently(
        spark,
        partial(extract.report_empty_responses, warehouse, records),
        partial(
            warehouse.report,
            "unreliable_exports",
            exports.filter("NOT is_reliable"),
            "unreliable export volumes",
        ),
    )
    return trade.with_destination(exports, area_lists).select(
        *trade.EXPORT_FLOW_KEYS,
        "destination",
        "export_qty_tonnes",
        "export_value_usd",
        "is_reliable"
    )


def search_area_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up trade area codes by name, with usage counts to help identify expired codes with similar names."""
    return trade.search_areas(
        *read_inputs(spark, data_dir, settings, "area_lists", "trade_responses"),
        settings
    )


def trade_top_destinations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each exporter's top palm oil destinations per year."""
    (area_lists,) = read_inputs(spark, data_dir, settings, "area_lists")
    return trade.rank_top_destinations(
        _read_exports(spark, data_dir, settings), area_lists, settings
    )


def trade_supplier_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the top exporter and supplier concentration per destination and year."""
    return trade.compute_supplier_concentration(
        _read_exports(spark, data_dir, settings)
    )


def trade_total_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check whether the largest record is the total in each response with multiple records for a period."""
    return trade.reconcile_totals(
        *read_inputs(spark, data_dir, settings, "trade_responses"), settings
    )


def trade_mirror_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each exporter's reported palm oil shipments with the figures reported by the importer."""
    return trade.compute_mirror_gaps(
        *read_inputs(spark, data_dir, settings, "trade_responses"), settings
    )


def trade_volume_vs_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each market's annual palm oil price with the volume and unit value reported by its exporter."""
    prices, markets = read_inputs(spark, data_dir, settings, "raw_prices", "markets")
    return trade.compare_volume_to_price(
        _read_exports(spark, data_dir, settings), prices, markets
    )


def reexport_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find possible palm oil routes through re-export hubs, which direct trade figures understate."""
    return trade.find_reexport_routes(_read_exports(spark, data_dir, settings))
