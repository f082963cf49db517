"""Reader for JSON responses that wrap an array of records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    ltrim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from oleometer.functions.columns import quote_identifier

BYTE_ORDER_MARK = "\ufeff"


def read_json_records(
    responses_df: DataFrame, json_column: str, array_field: str, fields_ddl: str
) -> DataFrame:
    """Parse `json_column` and explode its `array_field` into one row per object, using the schema `fields_ddl`.

    `record_no` is the 1-based array position. Malformed JSON yields no records, not even those preceding
    the error. A response with no records yields one row with a null `record_no`.
    """
    passthrough_columns = [
        quote_identifier(column)
        for column in responses_df.columns
        if column != json_column
    ]
    records_type = f"array<struct<{fields_ddl}>>"
    # `from_json` partially parses truncated input and ignores trailing content. To detect both, wrap the JSON in an
    # array followed by a hash sentinel that it cannot forge. The sentinel is the second element only if neither occurs.
    body = ltrim(json_column, lit(BYTE_ORDER_MARK))
    sentinel = xxhash64(json_column)
    wrapped = concat(
        lit('{"parts": ['),
        body,
        lit(', {"end_mark": '),
        sentinel.cast("string"),
        lit("}]}"),
    )
    schema = f"parts array<struct<{quote_identifier(array_field)}: {records_type}, end_mark: bigint>>"
    parsed_df = responses_df.withColumn(
        "_parts", from_json(wrapped, schema, {"allowSingleQuotes": "false"})["parts"]
    )

    # A single non-object element makes `from_json` discard the array; parsing as a variant nulls only that element.
    lenient_records = try_variant_get(
        try_parse_json(body), f"$.{array_field}", records_type
    )
    strict_records = expr(f"get(_parts, 0).{quote_identifier(array_field)}")
    records = when(
        expr("get(_parts, 1).end_mark") == sentinel,
        coalesce(strict_records, lenient_records),
    )
    has_objects = "get(_records, 0) IS NOT NULL OR size(array_compact(_records)) > 0"
    exploded_df = parsed_df.select(
        *passthrough_columns, records.alias("_records")
    ).selectExpr(
        *passthrough_columns,
        f"posexplode_outer(if({has_objects}, _records, NULL)) AS (_offset, _record)",
    )
    records_df = exploded_df.filter("_offset IS NULL OR _record IS NOT NULL")
    return records_df.selectExpr(
        *passthrough_columns, "_offset + 1 AS record_no", "_record.*"
    )
