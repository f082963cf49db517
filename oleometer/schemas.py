"""Input table schemas and the column groups shared across plans."""

MARKET_MONTH_KEYS = ["market_id", "month_date"]
MARKET_YEAR_KEYS = ["market_id", "market_year"]
VENUE_DAY_KEYS = ["venue_id", "quote_date"]
VENUE_MONTH_KEYS = ["venue_id", "month_date"]
QUOTE_SERIES_KEYS = ["venue_id", "ticker"]
QUOTE_DAY_KEYS = [*QUOTE_SERIES_KEYS, "quote_date"]
QUOTE_MONTH_KEYS = [*QUOTE_SERIES_KEYS, "month_date"]
SUPPLY_SERIES_KEYS = ["country_code", "commodity_code"]
SUPPLY_YEAR_KEYS = [*SUPPLY_SERIES_KEYS, "market_year"]
SUPPLY_ATTRIBUTE_KEYS = [*SUPPLY_YEAR_KEYS, "attribute_id"]

# USD per tonne; "cpo" is crude palm oil.
OIL_PRICE_COLUMNS = ["cpo_price", "soyoil_price", "sunflower_price", "rapeseed_price"]
# USD per local unit in the raw layer; local units per USD in the clean layer and downstream.
CURRENCY_COLUMNS = ["usd_myr", "usd_idr", "usd_inr", "usd_cny"]
# USD per barrel and USD per bushel, respectively.
FUTURES_COLUMNS = ["brent_crude_usd", "soybean_futures_usd"]
# Thousand tonnes per market year.
VOLUME_COLUMNS = [
    "production_1000mt",
    "industrial_consumption_1000mt",
    "exports_1000mt",
    "ending_stocks_1000mt",
]

# Column types of each input table, in column order.
TABLE_SCHEMAS = {
    "markets": {
        "market_id": "bigint",
        "market_name": "string",
        "venue_id": "bigint",
        "country_code": "string",
        "commodity_code": "int",
        "reporter_code": "int",
        "spot_checks": "array<struct<month_date: date, measure: string, noted: double>>",
    },
    "price_workbooks": {
        "file_id": "bigint",
        "market_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "quote_feed": {
        "fetch_id": "bigint",
        "venue_id": "bigint",
        "ticker": "string",
        "quote_date": "date",
        "close_price": "double",
        "traded_lots": "bigint",
        "fetched_at": "timestamp_ntz",
    },
    "supply_archives": {
        "file_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "supply_estimates": {
        "line_id": "bigint",
        "commodity_code": "int",
        "commodity_description": "string",
        "country_code": "string",
        "country_name": "string",
        "market_year": "int",
        "calendar_year": "int",
        "report_month": "int",
        "attribute_id": "int",
        "attribute_description": "string",
        "unit_id": "int",
        "unit_description": "string",
        "amount": "double",
    },
    "index_files": {
        "file_id": "bigint",
        "market_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "file_name": "string",
        "file_text": "string",
    },
    "trade_responses": {
        "response_id": "bigint",
        "reporter_code": "int",
        "partner_code": "int",
        "flow_code": "string",
        "cmd_code": "string",
        "fetched_at": "timestamp_ntz",
        "response_text": "string",
    },
    "area_lists": {"list_name": "string", "list_text": "string"},
    "raw_prices": {
        "market_id": "bigint",
        "month_date": "date",
        **dict.fromkeys(OIL_PRICE_COLUMNS, "double"),
    },
    "raw_closes": {
        "venue_id": "bigint",
        "quote_date": "date",
        **dict.fromkeys(CURRENCY_COLUMNS + FUTURES_COLUMNS, "double"),
    },
    "raw_supply": {
        "market_id": "bigint",
        "market_year": "int",
        **dict.fromkeys(VOLUME_COLUMNS, "double"),
    },
    "raw_index": {
        "market_id": "bigint",
        "month_date": "date",
        "fao_veg_oil_index": "double",
    },
}


def get_ddl(table_name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table_name].items()
    )
