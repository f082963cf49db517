"""Parse and validate the landed bulk supply archives."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from oleometer import schemas
from oleometer.functions.columns import string_literal
from oleometer.functions.numbers import parse_number
from oleometer.operators.deduplicate import keep_latest
from oleometer.operators.joins import salted_join, skew_safe_lookup_join
from oleometer.operators.reshape import pivot_latest
from oleometer.plans.supply import (
    VOLUME_ATTRIBUTE_IDS,
    filter_volume_estimates,
    with_biodiesel_share,
)
from oleometer.schemas import (
    MARKET_YEAR_KEYS,
    SUPPLY_ATTRIBUTE_KEYS,
    SUPPLY_SERIES_KEYS,
    SUPPLY_YEAR_KEYS,
    VOLUME_COLUMNS,
)
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sources.archives import read_zipped_csv

# The CSV member of a supply archive, and the mapping from its headers to column names.
SUPPLY_MEMBER = "psd_oilseeds.csv"
SUPPLY_HEADERS = {
    "Commodity_Code": "commodity_code",
    "Commodity_Description": "commodity_description",
    "Country_Code": "country_code",
    "Country_Name": "country_name",
    "Market_Year": "market_year",
    "Calendar_Year": "calendar_year",
    "Month": "report_month",
    "Attribute_ID": "attribute_id",
    "Attribute_Description": "attribute_description",
    "Unit_ID": "unit_id",
    "Unit_Description": "unit_description",
    "Value": "amount",
}


def unpack_archives(
    archives: DataFrame, columns: Collection[str] = SUPPLY_HEADERS.values()
) -> DataFrame:
    """Extract typed records from each archive, plus one metadata row per archive with a null `record_no`."""
    headers = {
        header: column for header, column in SUPPLY_HEADERS.items() if column in columns
    }
    raw_records = read_zipped_csv(
        archives.select("file_id", "file_bytes"), SUPPLY_MEMBER, headers
    )
    column_types = schemas.TABLE_SCHEMAS["supply_estimates"]
    return raw_records.withColumns(
        {
            column: (
                parse_number(column)
                if column_types[column] == "double"
                else expr(f"try_cast({column} AS int)")
            )
            for column in columns
            if column_types[column] != "string"
        }
    )


def unpack_volumes(archives: DataFrame) -> DataFrame:
    """Run `unpack_archives`, keeping only the columns and attributes that the annual table needs."""
    is_volume = col("attribute_id").isin(list(VOLUME_ATTRIBUTE_IDS.values()))
    return unpack_archives(archives, [*SUPPLY_ATTRIBUTE_KEYS, "amount"]).filter(
        isnull("record_no") | is_volume
    )


def select_records(unpacked: DataFrame) -> DataFrame:
    """Select the data records from `unpack_archives` output, dropping the archive metadata rows."""
    return unpacked.filter("record_no IS NOT NULL").select(
        "file_id", "record_no", "member_name", *SUPPLY_HEADERS.values()
    )


def irregular_archives(unpacked: DataFrame) -> DataFrame:
    """Return archives that are unreadable, lack columns or used a fallback member, with their member names."""
    archive_statuses = unpacked.filter("record_no IS NULL").selectExpr(
        "file_id",
        f"""CASE
            WHEN problem IS NOT NULL THEN 'refused'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN member_name != {string_literal(SUPPLY_MEMBER)} THEN 'fallback_member'
        END AS status""",
        "coalesce(problem, array_join(missing_columns, '|'), member_name) AS detail",
        "member_names",
    )
    return archive_statuses.filter("status IS NOT NULL")


def pivot_annual_volumes(
    unpacked: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot each volume's last record per archive, country, commodity and market year, and add the biodiesel share."""
    group_keys = ["file_id", *SUPPLY_YEAR_KEYS]
    volume_estimates = filter_volume_estimates(unpacked, settings)
    latest = pivot_latest(
        volume_estimates,
        group_keys,
        "attribute_id",
        "amount",
        "record_no",
        VOLUME_ATTRIBUTE_IDS,
    )
    return with_biodiesel_share(latest.select(*group_keys, *VOLUME_COLUMNS))


def build_market_batch(annual: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per market and year, taken entirely from the latest archive matching its country and commodity."""
    latest = keep_latest(annual, SUPPLY_YEAR_KEYS, "file_id")
    market_supply = salted_join(
        markets.select("market_id", *SUPPLY_SERIES_KEYS),
        latest,
        SUPPLY_SERIES_KEYS,
        "market_id",
    )
    return market_supply.select(
        *MARKET_YEAR_KEYS, *VOLUME_COLUMNS, "biodiesel_share_pct", "file_id"
    )


def unserved_markets(annual: DataFrame, markets: DataFrame) -> DataFrame:
    """Return markets whose country and commodity have no matching row in any archive."""
    available_series = annual.select(SUPPLY_SERIES_KEYS).distinct()
    return skew_safe_lookup_join(
        markets, available_series, SUPPLY_SERIES_KEYS, "left_anti"
    ).select("market_id", *SUPPLY_SERIES_KEYS)
