"""Parse landed downloads into the extracted layer and report the unusable ones.

Parsing is the expensive part of a load, so its output is written once and reused for both data and reports.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from oleometer.plans import archives, indices, quotes, trade, workbooks
from oleometer.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_extracted_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a table in the extracted layer, log its metrics and read it back."""
    table = warehouse.table("extracted", name)
    log.info("extracted %s: %s", name, table.replace(df, metrics))
    return table.read()


def price_rows(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse price workbooks, logging counts of retained rows, rows with an invalid period and rejected files."""
    metrics = {
        "kept_rows": "count_if(kept)",
        "rows_with_bad_periods": "count_if(row_no IS NOT NULL AND month_date IS NULL)",
        "refused_files": "count(problem)",
    }
    return write_extracted_table(
        warehouse,
        "price_rows",
        workbooks.price_rows(files, warehouse.settings),
        metrics,
    )


def extract_index_rows(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Parse index files, logging the count of retained rows."""
    index_rows = indices.parse_oil_index(files, warehouse.settings)
    return write_extracted_table(
        warehouse, "index_rows", index_rows, {"kept_rows": "count_if(kept)"}
    )


def daily_quotes(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Pivot quote downloads into daily rows, logging the date range and each ticker column's null count."""
    null_counts = {
        f"{column}_nulls": f"count_if({column} IS NULL)"
        for column in warehouse.settings.tickers
    }
    metrics = {
        "first_date": "min(quote_date)",
        "last_date": "max(quote_date)",
        **null_counts,
    }
    return write_extracted_table(
        warehouse,
        "daily_quotes",
        quotes.pivot_daily_closes(feed, warehouse.settings),
        metrics,
    )


def extract_supply_volumes(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Unzip supply archives, keeping the records for the four volume attributes."""
    return write_extracted_table(
        warehouse, "supply_volumes", archives.unpack_volumes(files)
    )


def report_irregular_archives(warehouse: Warehouse, unpacked: DataFrame) -> None:
    """Warn about archives that were rejected, are missing columns or were read from a fallback member."""
    statuses = ["refused", "missing_columns", "fallback_member"]
    status_counts = {status: f"count_if(status = '{status}')" for status in statuses}
    warehouse.report(
        "irregular_archives",
        archives.irregular_archives(unpacked),
        "irregular archives",
        status_counts,
    )


def report_empty_responses(warehouse: Warehouse, records: DataFrame) -> None:
    warehouse.report(
        "responses_without_data",
        trade.find_empty_responses(records),
        "trade responses without data",
    )
