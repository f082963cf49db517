"""Ingest downloaded files into the data directory. This is the only step that writes there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from oleometer.functions.columns import alias_expressions
from oleometer.runtime import materialize, observe_metrics
from oleometer.sinks.table import Table
from oleometer.sinks.versions import FileSystem
from oleometer.sources.downloads import (
    DOWNLOAD_KEYS,
    get_id_column,
    list_downloads,
    hint_shuffle_join,
    assign_download_ids,
    read_downloads,
)
from oleometer.sources.tables import read_table, table_path


def land_new_files(
    spark: SparkSession, source_dir: str, data_dir: str, table: str
) -> int:
    """Append files in `source_dir` that have not been ingested yet to a landing table, and return the new row count.

    Compacting them into Parquet once saves every downstream job from listing and opening many small files.
    """
    files = list_downloads(spark, source_dir, table)
    target_path = table_path(data_dir, table)

    # Persist IDs before appending any rows, so each file keeps the same ID if the run is repeated or resumed.
    empty_registry = files.limit(0).selectExpr(*DOWNLOAD_KEYS, "0L AS download_id")
    registry = Table(
        spark, _registry_path(data_dir, table), DOWNLOAD_KEYS, initial=empty_registry
    )
    registry.upsert_unique(assign_download_ids(files, registry.read()))

    pending = registry.read()
    if FileSystem(spark, target_path).exists(target_path):
        landed_ids = read_table(spark, data_dir, table).selectExpr(
            f"{get_id_column(table)} AS download_id"
        )
        pending = materialize(
            pending.join(landed_ids.distinct(), "download_id", "left_anti"),
            "waiting_downloads",
        )
        (min_modified_ms,) = pending.agg(F.min("modified_ms")).first()
        if min_modified_ms is None:
            return 0
        # Filter on modification time so the scan skips older files without opening them.
        files = files.filter(
            col("modificationTime") >= timestamp_millis(lit(min_modified_ms))
        )
    new_rows, observation = observe_metrics(
        read_downloads(files, pending, table), {"row_count": "count(*)"}
    )
    new_rows.write.mode("append").parquet(target_path)
    return observation.get["row_count"]


def list_landed_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List the name, market, size and SHA-256 checksum of each file that `land_new_files` stored whole.

    Use this to verify landed files against their source. `market_id` is null for tables without that column.
    """
    landed = read_table(spark, data_dir, table)
    registry = (
        Table(spark, _registry_path(data_dir, table))
        .read()
        .withColumnRenamed("download_id", get_id_column(table))
    )
    file_metadata = landed.select(
        get_id_column(table),
        *alias_expressions(
            market_id="market_id" if "market_id" in landed.columns else "bigint(NULL)",
            byte_count=f"bigint(octet_length({landed.columns[-1]}))",
            content_sha256=f"sha2({landed.columns[-1]}, 256)",
        ),
    )
    joined = file_metadata.join(hint_shuffle_join(registry), get_id_column(table))
    return joined.selectExpr(
        "substring_index(path, '/', -1) AS file_name", *file_metadata.columns[1:]
    )


def _registry_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/download_ids/{table}"
