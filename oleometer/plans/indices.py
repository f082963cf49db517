"""Parse the landed food price index files and correlate their oil index with the oil prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from oleometer.functions.dates import parse_period
from oleometer.functions.numbers import parse_number
from oleometer.functions.signals import null_safe_flag
from oleometer.operators.statistics import correlate
from oleometer.runtime import repartition_small_scan
from oleometer.schemas import MARKET_MONTH_KEYS, OIL_PRICE_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sources.delimited import read_csv_lines

# The layout of an index file: three preamble lines and a header, then the period and these indices by position.
PREAMBLE_LINES = 4
INDEX_COLUMNS = ["food_price_index", "meat", "dairy", "cereals", "oils"]


def _read_index_lines(files: DataFrame) -> DataFrame:
    file_contents = repartition_small_scan(
        files.select("file_id", "market_id", "file_text")
    )
    return read_csv_lines(file_contents, PREAMBLE_LINES, ["date_str", *INDEX_COLUMNS])


def parse_indices(files: DataFrame) -> DataFrame:
    """Parse the month and the five indices from each non-empty line, including note lines."""
    non_empty_lines = _read_index_lines(files).dropna(
        how="all", subset=["date_str", *INDEX_COLUMNS]
    )
    return non_empty_lines.select(
        "file_id",
        "line_no",
        "date_str",
        parse_period("date_str", "-").alias("month_date"),
        *(parse_number(index).alias(index) for index in INDEX_COLUMNS),
    )


def parse_oil_index(
    files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse each line's oil index, with at least one row per file; `kept` flags non-null values from the start date on."""
    parsed = _read_index_lines(files).select(
        "file_id",
        "line_no",
        "market_id",
        parse_period("date_str", "-").alias("month_date"),
        parse_number("oils").alias("fao_veg_oil_index"),
        expr("if(line_no IS NULL, 'nothing follows the header', NULL) AS problem"),
    )
    is_valid = (col("month_date") >= settings.start_date) & isnotnull(
        "fao_veg_oil_index"
    )
    return parsed.withColumn("kept", null_safe_flag(is_valid))


def join_index_to_prices(index: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join the index to the prices on market and month."""
    # Both sides are about the same size, so a broadcast join would be slower than a sort-merge join.
    return index.join(prices.hint("merge"), MARKET_MONTH_KEYS)


def compute_price_correlation(
    index_with_prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate the index with each oil price per market, flagging it as redundant above the configured threshold."""
    correlations = correlate(
        index_with_prices, "fao_veg_oil_index", OIL_PRICE_COLUMNS, by=["market_id"]
    )
    return correlations.withColumn(
        "is_redundant",
        null_safe_flag(col("correlation") > settings.redundant_correlation),
    )
