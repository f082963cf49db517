"""Ingestion jobs that scan landed files, extract the tracked metrics and load the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from oleometer.plans import archives, batches, indices, quotes, workbooks
from oleometer.refresh import extract
from oleometer.refresh.load import load_table
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sources.workbooks import explode_cells, read_sheets
from oleometer.warehouse import Warehouse, read_inputs

log = logging.getLogger(__name__)


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all non-empty cells from every sheet of the landed workbooks, for exploring unknown layouts."""
    warehouse = Warehouse(spark, data_dir, settings)
    files = warehouse.read("price_workbooks").select("file_id", "file_bytes")
    sheets = extract.write_extracted_table(
        warehouse, "workbook_sheets", read_sheets(files)
    )
    unreadable_files = sheets.filter("problem IS NOT NULL").select("file_id", "problem")
    warehouse.report("unreadable_workbooks", unreadable_files, "unreadable workbooks")
    return explode_cells(sheets)


def workbook_keyword_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract prices from all columns whose header mentions an oil crop, regardless of exact wording or position."""
    return workbooks.keyword_prices(
        *read_inputs(spark, data_dir, settings, "price_workbooks"), settings
    )


def scan_supply_archives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read all records from the zipped supply files into one typed table, preserving record order."""
    warehouse = Warehouse(spark, data_dir, settings)
    unpacked = extract.write_extracted_table(
        warehouse,
        "supply_records",
        archives.unpack_archives(warehouse.read("supply_archives")),
    )
    extract.report_irregular_archives(warehouse, unpacked)
    return archives.select_records(unpacked)


def scan_index_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse all five food price indices from the landed CSV files by column position, because headers vary."""
    return indices.parse_indices(*read_inputs(spark, data_dir, settings, "index_files"))


def extract_oil_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the four monthly oil prices from each landed workbook. Report rejected files with the reason."""
    warehouse = Warehouse(spark, data_dir, settings)
    extracted = extract.price_rows(warehouse, warehouse.read("price_workbooks"))
    rejected_files = extracted.filter("problem IS NOT NULL").select(
        "file_id", "market_id", "problem"
    )
    warehouse.report("refused_workbooks", rejected_files, "refused workbooks")
    return batches.kept_rows(extracted)


def extract_daily_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each quote download to daily rows with the closes of four currencies and two futures."""
    warehouse = Warehouse(spark, data_dir, settings)
    return extract.daily_quotes(warehouse, warehouse.read("quote_feed"))


def extract_annual_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each supply archive to one row per country, commodity and market year, with the biodiesel share."""
    warehouse = Warehouse(spark, data_dir, settings)
    unpacked = extract.extract_supply_volumes(
        warehouse, warehouse.read("supply_archives")
    )
    extract.report_irregular_archives(warehouse, unpacked)
    return archives.pivot_annual_volumes(unpacked, settings)


def extract_oil_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the monthly vegetable oil index from each landed index file. Report files that yield no rows."""
    warehouse = Warehouse(spark, data_dir, settings)
    extracted = extract.extract_index_rows(warehouse, warehouse.read("index_files"))
    warehouse.report(
        "empty_index_files", batches.empty_files(extracted), "index files without rows"
    )
    return batches.kept_rows(extracted)


def _loaded(warehouse: Warehouse, name: str) -> DataFrame:
    load_table(warehouse, name)
    return warehouse.raw_table(name).read()


def load_oil_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all workbooks into `raw_prices`. The latest file wins; files with duplicate months are rejected."""
    return _loaded(Warehouse(spark, data_dir, settings), "raw_prices")


def load_daily_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all quote downloads into `raw_closes`. The latest download for a day overwrites the entire row."""
    return _loaded(Warehouse(spark, data_dir, settings), "raw_closes")


def load_annual_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the latest archived estimates for each market's country and commodity into `raw_supply`."""
    return _loaded(Warehouse(spark, data_dir, settings), "raw_supply")


def load_oil_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert all index files into `raw_index`. The latest file wins; files with duplicate months are rejected."""
    return _loaded(Warehouse(spark, data_dir, settings), "raw_index")


def upsert_partial_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert restated crude prices into `raw_closes`, preserving other columns. Return each row with its outcome."""
    warehouse = Warehouse(spark, data_dir, settings)
    closes_table = warehouse.raw_table("raw_closes")
    upsert_result = closes_table.upsert(
        quotes.get_restated_crude(warehouse.read("quote_feed"), settings)
    )
    log.info(
        "restated crude on %d rows, %d of them new",
        upsert_result.rows,
        upsert_result.inserted,
    )
    return closes_table.read_outcomes().drop("fetch_id")
