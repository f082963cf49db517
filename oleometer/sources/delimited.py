"""CSV readers for raw text with a preamble and for folders of files with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_csv,
    lit,
    octet_length,
    posexplode_outer,
    regexp_substr,
    split,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from oleometer.functions.columns import quote_identifier
from oleometer.operators.selection import require_columns

# Escape quotes by doubling them, as spreadsheets do; Spark's default is a backslash.
CSV_DIALECT = {"escape": '"', "dateFormat": "yyyy-MM-dd"}
CSV_FIELD_PATTERN = '(?:"[^"]*+"?)*+[^,]*+'


def read_csv_lines(
    files_df: DataFrame, skip_lines: int, columns: Sequence[str]
) -> DataFrame:
    """Explode `file_text` into lines, skip the first `skip_lines`, and parse the rest into string `columns`.

    Each line is one record. Fields are matched by position: extra fields are ignored, and missing or empty ones are
    null. `line_no` is 1-based and counts skipped lines. A file with no data lines yields one row with a null `line_no`.
    """
    passthrough_columns = [
        quote_identifier(column) for column in files_df.columns if column != "file_text"
    ]
    all_lines = split("file_text", r"\r?\n|\r\z")
    data_lines = F.slice(all_lines, skip_lines + 1, octet_length("file_text"))
    schema = ", ".join(f"{quote_identifier(column)} string" for column in columns)
    # The parser fails on lines with too many fields, so truncate each line to the requested ones.
    pattern = lit(f"^(?:{CSV_FIELD_PATTERN},?){{{len(columns)}}}")
    # Parse before the explode so that predicate pushdown on the fields does not parse each line twice.
    records = transform(
        data_lines,
        lambda line: from_csv(regexp_substr(line, pattern), schema, CSV_DIALECT),
    )
    return files_df.select(
        *passthrough_columns, posexplode_outer(records).alias("offset", "record")
    ).selectExpr(
        *passthrough_columns,
        f"offset + {skip_lines + 1} AS line_no",
        *(
            f"nullif(record.{quote_identifier(column)}, '') AS {quote_identifier(column)}"
            for column in columns
        ),
    )


def read_csv_folder(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read the columns of `schema` by name from CSV files that share the same header.

    A missing column raises an error naming it: eagerly for the first file, and at read time for the others.
    A value of the wrong type also fails the read. `multiline` allows line breaks in quoted fields, but
    each file must then be read by a single task.
    """
    options = {"header": True, "multiLine": multiline, **CSV_DIALECT}
    header = spark.read.csv(path, **options).columns
    require_columns(header, schema.names, f"the header of {path}")
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    # With a null sentinel that never matches, empty fields are still null but quoted empty strings are preserved.
    df = spark.read.csv(
        path,
        schema=file_schema,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
        **options,
    )
    return df.selectExpr(*map(quote_identifier, schema.names))
