"""Annual trade flows between areas, parsed from the trade feed's JSON responses.

Responses contain both totals and their sub-records, and requests are repeated. To avoid double counting, the
quantities within a flow are never summed: its largest record is used as the total.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, when, year

from oleometer.functions.columns import alias_expressions
from oleometer.functions.dates import parse_year
from oleometer.functions.numbers import percent_of
from oleometer.functions.signals import null_safe_flag
from oleometer.functions.text import contains_any
from oleometer.functions.units import kilograms_to_tonnes, tonnes_to_millions
from oleometer.operators.deduplicate import keep_first, top_n_per_group
from oleometer.operators.joins import skew_safe_lookup_join
from oleometer.operators.reshape import unpivot_columns, union_with_source_label
from oleometer.operators.routes import find_widest_paths
from oleometer.operators.selection import (
    nullify_non_finite,
    select_renamed,
    filter_by_codes,
)
from oleometer.runtime import repartition_small_scan
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sources.responses import read_json_records

# Maps each JSON field of a trade record to its output column and data type.
RECORD_FIELDS = {
    "period": ("period_text", "string"),
    "cmdCode": ("cmd_code", "string"),
    "classificationCode": ("classification_code", "string"),
    "qty": ("qty_kg", "double"),
    "altQty": ("alt_qty", "double"),
    "fobvalue": ("fob_value", "double"),
    "cifvalue": ("cif_value", "double"),
    "isReported": ("is_reported", "boolean"),
    "isAggregate": ("is_aggregate", "boolean"),
}
# The code and name fields of each area list.
AREA_FIELDS = {
    "reporters": ("reporterCode", "reporterDesc"),
    "partners": ("PartnerCode", "PartnerDesc"),
}

REQUEST_COLUMNS = ["response_id", "reporter_code", "partner_code", "flow_code"]
EXPORT_FLOW_KEYS = ["reporter_code", "partner_code", "trade_year"]


def read_records(
    responses: DataFrame, fields: Collection[str] = RECORD_FIELDS.keys()
) -> DataFrame:
    """Parse responses into one row per record, with the selected `fields` and the request columns.

    An empty response yields a row with a null `record_no`. `cmd_code` comes from the record if `cmdCode` is
    selected, and from the request otherwise.
    """
    record_schema = ", ".join(f"{field}: {RECORD_FIELDS[field][1]}" for field in fields)
    payloads = repartition_small_scan(
        responses.select(*REQUEST_COLUMNS, "cmd_code", "response_text")
    )
    records = read_json_records(payloads, "response_text", "data", record_schema)
    metadata_columns = [
        "response_id",
        "record_no",
        *REQUEST_COLUMNS[1:],
        *([] if "cmdCode" in fields else ["cmd_code"]),
    ]
    return nullify_non_finite(
        select_renamed(
            records,
            {field: RECORD_FIELDS[field][0] for field in fields},
            metadata_columns,
        )
    )


def find_empty_responses(records: DataFrame) -> DataFrame:
    """Return the requests in `read_records` output whose response has no records."""
    return records.filter("record_no IS NULL").select(REQUEST_COLUMNS)


def read_export_records(
    responses: DataFrame, commodity_code: str | None = None
) -> DataFrame:
    """Parse export responses with `read_records`, optionally filtered to one commodity code."""
    exports = responses.filter("flow_code = 'X'")
    filtered = (
        exports
        if commodity_code is None
        else filter_by_codes(exports, cmd_code=[commodity_code])
    )
    return read_records(filtered, ["period", "qty", "fobvalue"])


def with_trade_year(records: DataFrame) -> DataFrame:
    """Parse the period into `trade_year`, dropping records whose period is not a year."""
    return records.withColumn("trade_year", parse_year("period_text")).filter(
        "trade_year IS NOT NULL"
    )


def get_largest_records(records: DataFrame, flow: Sequence[str]) -> DataFrame:
    """Return the record with the largest quantity per flow, breaking ties by highest value, then earliest response."""
    return keep_first(
        records,
        flow,
        [desc_nulls_last("qty_kg"), desc_nulls_last("fob_value"), "response_id"],
    )


def with_export_volumes(
    largest_records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add export tonnes, value and a reliability flag. A volume below the threshold indicates an incomplete year."""
    tonnes = kilograms_to_tonnes("qty_kg")
    return largest_records.withColumns(
        {
            "export_qty_tonnes": tonnes,
            "export_value_usd": col("fob_value"),
            "is_reliable": null_safe_flag(tonnes >= settings.reliable_tonnes),
        }
    )


def build_annual_exports(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate a single commodity's `read_export_records` output to one row per exporter, destination and year."""
    largest_records = get_largest_records(with_trade_year(records), EXPORT_FLOW_KEYS)
    volumes = with_export_volumes(largest_records, settings)
    return volumes.select(
        *EXPORT_FLOW_KEYS, "export_qty_tonnes", "export_value_usd", "is_reliable"
    )


def build_palm_oil_exports(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build annual palm oil exports from the raw responses."""
    return build_annual_exports(
        read_export_records(responses, settings.palm_oil_trade_code), settings
    )


def read_area_entries(area_lists: DataFrame, list_name: str) -> DataFrame:
    """Parse an area list into `area_code` and `area_name`, dropping entries with a null code."""
    code_field, name_field = AREA_FIELDS[list_name]
    payloads = area_lists.filter(col("list_name") == list_name).select("list_text")
    entries = read_json_records(
        payloads, "list_text", "results", f"{code_field}: int, {name_field}: string"
    )
    return select_renamed(
        entries, {code_field: "area_code", name_field: "area_name"}
    ).filter("area_code IS NOT NULL")


def with_destination(flows: DataFrame, area_lists: DataFrame) -> DataFrame:
    """Add the partner name as `destination`. If a code has several names, use the first in code point order."""
    names_by_code = read_area_entries(area_lists, "partners").groupBy(
        expr("area_code AS partner_code")
    )
    return skew_safe_lookup_join(
        flows,
        names_by_code.agg(*alias_expressions(destination="min(area_name)")),
        ["partner_code"],
    )


def rank_top_destinations(
    exports: DataFrame, area_lists: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each exporter's top destinations per year, with their share of its total export volume that year."""
    group_keys = ["reporter_code", "trade_year"]
    positive_exports = exports.filter("export_qty_tonnes > 0")
    totals = positive_exports.groupBy(group_keys).agg(
        *alias_expressions(total_tonnes="sum(export_qty_tonnes)")
    )
    order_by = [desc("export_qty_tonnes"), "partner_code"]
    ranked = top_n_per_group(
        positive_exports, group_keys, order_by, settings.top_buyers, "buyer_rank"
    ).join(totals, group_keys)
    return with_destination(ranked, area_lists).select(
        *group_keys,
        "buyer_rank",
        "partner_code",
        "destination",
        "export_qty_tonnes",
        percent_of("export_qty_tonnes", "total_tonnes").alias("share_pct"),
        when(col("is_reliable"), tonnes_to_millions("export_qty_tonnes")).alias(
            "reliable_mmt"
        ),
    )


def compute_supplier_concentration(exports: DataFrame) -> DataFrame:
    """Compute the top supplier and supplier concentration per destination and year.

    `concentration` is the Herfindahl-Hirschman index (sum of squared shares): 1 for a single supplier, and 1 / n
    for n equal suppliers. An area's reported trade with itself is excluded.
    """
    return (
        exports.filter("export_qty_tonnes > 0 AND reporter_code != partner_code")
        .groupBy("partner_code", "trade_year")
        .agg(
            *alias_expressions(
                supplier_count="count(*)",
                total_tonnes="sum(export_qty_tonnes)",
                top_supplier_code="min(struct(-export_qty_tonnes, reporter_code)).reporter_code",
                top_share_pct="max(export_qty_tonnes) / sum(export_qty_tonnes) * 100",
                concentration="sum(pow(export_qty_tonnes, 2)) / pow(sum(export_qty_tonnes), 2)",
            )
        )
    )


def reconcile_totals(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify multiple records for one response and period as duplicates, a total with sub-records, or unexplained."""
    records = read_records(responses, ["period", "qty"]).dropna(
        subset=["period_text", "qty_kg"]
    )
    # Each group comes from a single response, so it fits in memory. Sum the smaller records directly, because
    # subtracting the largest from the overall sum would lose precision.
    quantities = records.groupBy("response_id", "period_text").agg(
        *alias_expressions(sizes="sort_array(collect_list(qty_kg))")
    )
    comparison = quantities.filter("size(sizes) > 1").selectExpr(
        "*",
        "bigint(size(sizes)) AS record_count",
        "array_max(sizes) AS largest_kg",
        "aggregate(slice(sizes, 1, size(sizes) - 1), 0d, (total, size) -> total + size) AS others_kg",
    )
    pattern_sql = f"""CASE
        WHEN array_min(sizes) = largest_kg THEN 'duplicates'
        WHEN abs(largest_kg - others_kg) <= {settings.subtotal_tolerance_kg}d THEN 'total_with_subrecords'
        ELSE 'unexplained'
    END"""
    return comparison.withColumn("pattern_name", expr(pattern_sql)).drop("sizes")


def compute_mirror_gaps(
    responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare exporter-reported and importer-reported palm oil trade per exporter, importer and year."""
    palm_oil_responses = filter_by_codes(
        responses, cmd_code=[settings.palm_oil_trade_code], flow_code=["X", "M"]
    )
    records = with_trade_year(
        read_records(palm_oil_responses, ["period", "qty", "fobvalue", "cifvalue"])
    )
    party_keys = alias_expressions(
        exporter_code="if(flow_code = 'X', reporter_code, partner_code)",
        importer_code="if(flow_code = 'X', partner_code, reporter_code)",
    )
    # Structs compare field by field with nulls first, so `max` returns each side's largest record.
    mirror_flows = records.groupBy(*party_keys, "trade_year").agg(
        *alias_expressions(
            sent="max(if(flow_code = 'X', struct(qty_kg, fob_value), NULL))",
            received="max(if(flow_code = 'M', struct(qty_kg, cif_value), NULL))",
        )
    )
    comparison = mirror_flows.select(
        "exporter_code",
        "importer_code",
        "trade_year",
        expr(
            "if(received IS NULL, 'export_only', if(sent IS NULL, 'import_only', 'both')) AS sides"
        ),
        kilograms_to_tonnes(col("sent.qty_kg")).alias("export_tonnes"),
        kilograms_to_tonnes(col("received.qty_kg")).alias("import_tonnes"),
        *alias_expressions(fob_usd="sent.fob_value", cif_usd="received.cif_value"),
    )
    return comparison.selectExpr(
        "*",
        "try_divide(import_tonnes, export_tonnes) AS volume_ratio",
        "try_divide(cif_usd, fob_usd) AS value_ratio",
    )


def compare_volume_to_price(
    exports: DataFrame, prices: DataFrame, markets: DataFrame
) -> DataFrame:
    """Compare each market's annual mean palm oil price with its exporter's reported volume and unit value."""
    join_keys = ["reporter_code", "trade_year"]
    valid_exports = exports.filter("is_reliable AND export_value_usd IS NOT NULL")
    export_totals = valid_exports.groupBy(join_keys).agg(
        *alias_expressions(
            partner_count="count(*)",
            export_tonnes="sum(export_qty_tonnes)",
            unit_value_usd="try_divide(sum(export_value_usd), sum(export_qty_tonnes))",
        )
    )
    annual_prices = (
        prices.filter("cpo_price IS NOT NULL")
        .groupBy("market_id", year("month_date").alias("trade_year"))
        .agg(*alias_expressions(mean_cpo_price="avg(cpo_price)"))
        .join(markets.select("market_id", "reporter_code"), "market_id", "left")
    )
    return skew_safe_lookup_join(annual_prices, export_totals, join_keys).selectExpr(
        "market_id",
        "trade_year",
        "mean_cpo_price",
        "coalesce(partner_count, 0) AS partner_count",
        "export_tonnes",
        "unit_value_usd",
        "try_divide(unit_value_usd, mean_cpo_price) AS price_ratio",
    )


def find_reexport_routes(exports: DataFrame) -> DataFrame:
    """Find each year's origin-destination pairs linked by a path of reliable flows, with their bottleneck capacity."""
    edges = exports.filter("is_reliable AND reporter_code != partner_code").selectExpr(
        "trade_year AS network",
        "reporter_code AS origin",
        "partner_code AS destination",
        "export_qty_tonnes AS width",
    )
    column_mapping = {
        "network": "trade_year",
        "origin": "origin_code",
        "destination": "destination_code",
        "fewest_legs": "fewest_legs",
        "width": "route_tonnes",
        "direct_width": "direct_tonnes",
    }
    return select_renamed(find_widest_paths(edges), column_mapping)


def search_areas(
    area_lists: DataFrame, responses: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reporter and partner areas whose name contains a search term, with the request count for each code."""
    entries = union_with_source_label(
        {name: read_area_entries(area_lists, name) for name in AREA_FIELDS}, "list_name"
    )
    matches = entries.filter(contains_any("area_name", settings.area_search)).distinct()
    unpivot_spec = {
        "reporters": {"area_code": "reporter_code"},
        "partners": {"area_code": "partner_code"},
    }
    requests = unpivot_columns(responses, [], "list_name", unpivot_spec).groupBy(
        "list_name", "area_code"
    )
    counts = matches.join(
        requests.agg(*alias_expressions(response_count="count(*)")),
        ["list_name", "area_code"],
        "left",
    )
    return counts.fillna({"response_count": 0})
