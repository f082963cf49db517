"""Read folders of downloaded files as landing table rows.

Columns that are not in the file itself are extracted from its path, as in `market_id=7/prices.xlsx` or
`reporter_code=360/partner_code=699/flow_code=X/cmd_code=1511/2024.json`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    timestamp_millis,
    when,
    xxhash64,
)

from oleometer import schemas
from oleometer.functions.columns import alias_expressions
from oleometer.functions.numbers import parse_number
from oleometer.sinks.versions import FileSystem
from oleometer.sources.delimited import read_csv_lines
from oleometer.sources.folders import FILE_SCHEME, list_files, with_content

# The source file extension for each landing table.
FILE_TYPES = {
    "price_workbooks": "xlsx",
    "supply_archives": "zip",
    "index_files": "csv",
    "trade_responses": "json",
    "quote_feed": "csv",
}
# A quote file has a header line followed by these fields; the last is optional.
QUOTE_FIELDS = ["quote_date", "ticker", "close_price", "traded_lots"]
# Columns that uniquely identify a download.
DOWNLOAD_KEYS = ["path", "modified_ms"]
IDS_PER_MILLISECOND = 1_000_000
# Hash buckets for assigning IDs in parallel, since all files in a copied folder may share one modification time.
ID_BUCKETS = 64


def get_id_column(table: str) -> str:
    """Return the name of a landing table's download ID column."""
    return next(iter(schemas.TABLE_SCHEMAS[table]))


def hint_shuffle_join(paths_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Paths compress so well that Spark underestimates the table's size."""
    return paths_df.hint("merge")


def list_downloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Recursively list a landing table's files in `folder`. File content is read lazily.

    Local or mounted folders are listed on the executors. Glob patterns and stores that only Spark can access are
    listed by Spark's reader, which holds the listing in driver memory.
    """
    fs = FileSystem(spark, folder)
    if fs.absolute(folder).startswith(FILE_SCHEME) and fs.is_folder(folder):
        files_df = list_files(spark, fs.absolute(folder), f".{FILE_TYPES[table]}")
        return files_df.withColumn("modificationTime", timestamp_millis("modified_ms"))
    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{FILE_TYPES[table]}",
    )
    return files_df.selectExpr(
        "path",
        "modificationTime",
        "unix_millis(modificationTime) AS modified_ms",
        "content",
    )


def assign_download_ids(files_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Assign a `download_id` to each file version not yet in `ids_df`. IDs increase with modification time."""
    max_sequence_expr = (
        f"(max(download_id) - modified_ms * {IDS_PER_MILLISECOND}) div {ID_BUCKETS}"
    )
    max_sequence_df = ids_df.groupBy("modified_ms").agg(
        *alias_expressions(taken=max_sequence_expr)
    )
    new_df = files_df.select(DOWNLOAD_KEYS).join(
        hint_shuffle_join(ids_df), DOWNLOAD_KEYS, "left_anti"
    )
    new_df = new_df.join(max_sequence_df, "modified_ms", "left")
    bucket = pmod(xxhash64("path"), lit(ID_BUCKETS))
    sequence = row_number().over(
        Window.partitionBy("modified_ms", bucket).orderBy("path")
    ) + expr("coalesce(taken, 0)")
    overflow_error = raise_error(
        format_string("too many files share the modification time of %s", "path")
    )
    offset = when(
        sequence < IDS_PER_MILLISECOND // ID_BUCKETS, sequence * ID_BUCKETS + bucket
    ).otherwise(overflow_error)
    return new_df.select(
        *DOWNLOAD_KEYS,
        (col("modified_ms") * IDS_PER_MILLISECOND + offset).alias("download_id"),
    )


def read_downloads(files_df: DataFrame, ids_df: DataFrame, table: str) -> DataFrame:
    """Read the files in `ids_df` as landing table rows. A path missing a required `name=value` fails the job."""
    types = schemas.TABLE_SCHEMAS[table]
    text_expr = "make_valid_utf8(string(content))"
    if "content" in files_df.columns:
        downloads_df = files_df.join(ids_df, DOWNLOAD_KEYS)
    else:
        downloads_df = with_content(
            files_df.select(*DOWNLOAD_KEYS, "length").join(
                hint_shuffle_join(ids_df), DOWNLOAD_KEYS
            )
        )
    df = downloads_df.select(
        "path",
        col("download_id").alias(get_id_column(table)),
        *alias_expressions(
            fetched_at="timestampadd(MILLISECOND, modified_ms, TIMESTAMP_NTZ '1970-01-01')",
            file_name="substring_index(path, '/', -1)",
            file_bytes="content",
            file_text=text_expr,
            response_text=text_expr,
        ),
    )
    if table == "quote_feed":
        lines_df = read_csv_lines(df, 1, QUOTE_FIELDS).dropna(
            subset=["quote_date", "ticker"]
        )
        df = lines_df.withColumns(
            {column: parse_number(column) for column in ("close_price", "traded_lots")}
        )

    def build_expr(column: str) -> str:
        path_expr = f"nullif(regexp_extract(path, '/{column}=([^/]+)/'), '')"
        return (
            column
            if column in df.columns
            else f"coalesce({path_expr}, raise_error(path || ' names no {column}'))"
        )

    return df.select(
        *alias_expressions(
            **{
                column: f"cast({build_expr(column)} AS {dtype})"
                for column, dtype in types.items()
            }
        )
    )
