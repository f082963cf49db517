"""Read input tables as file streams, and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from oleometer import schemas
from oleometer.operators.selection import nullify_non_finite
from oleometer.runtime import target_task_count
from oleometer.sinks.table import Table
from oleometer.sinks.versions import FileSystem, VersionedFolder
from oleometer.sources.tables import read_table, table_path
from oleometer.warehouse import Warehouse

# Minimum rows per file when splitting a micro-batch into multiple files for parallel reads.
ROWS_PER_FILE = 50_000

# Transforms a micro-batch into the rows to append to a table.
ReduceFn = Callable[[Warehouse, DataFrame], DataFrame]


def read_stream(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema, in micro-batches of at most `stream_batch_bytes`.

    A directory is read directly, and files added later are picked up by the next run. A single-file table is
    treated as a completed backfill: it is split once, with rows unchanged, because batches consist of whole files.
    """
    spark = warehouse.spark
    settings = warehouse.settings
    path = table_path(warehouse.data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        path = _get_or_create_split_dir(warehouse, name)
    batch_bytes = FileSystem(spark, path).total_bytes(path) // settings.stream_batches
    reader = spark.readStream.option(
        "maxBytesPerTrigger", max(min(settings.stream_batch_bytes, batch_bytes), 1)
    )
    return nullify_non_finite(reader.schema(schemas.get_ddl(name)).parquet(path))


def estimate_rows_per_batch(warehouse: Warehouse, name: str) -> float:
    """Estimate the row count of a full `read_stream` micro-batch from the Parquet footers."""
    spark = warehouse.spark
    settings = warehouse.settings
    path = table_path(warehouse.data_dir, name)
    num_batches = max(
        settings.stream_batches,
        FileSystem(spark, path).total_bytes(path) / settings.stream_batch_bytes,
    )
    return read_table(spark, warehouse.data_dir, name).count() / num_batches


def _get_or_create_split_dir(warehouse: Warehouse, name: str) -> str:
    """Return the directory containing a multi-file copy of a single-file table, writing it on first use."""
    spark = warehouse.spark
    settings = warehouse.settings
    path = table_path(warehouse.data_dir, name)
    fs = FileSystem(spark, path)
    folder = VersionedFolder(spark, f"{warehouse.root}/streams/backfill/{name}")
    fingerprint = fs.fingerprint(path)
    if folder.current() is None:
        df = spark.read.schema(schemas.get_ddl(name)).parquet(path)
        subfolder = folder.new_subfolder(None)
        rows_per_batch = estimate_rows_per_batch(warehouse, name)
        files_per_batch = min(
            max(rows_per_batch // ROWS_PER_FILE, 1),
            spark.sparkContext.defaultParallelism,
        )
        max_rows_per_file = min(
            math.ceil(rows_per_batch / files_per_batch), settings.task_rows
        )
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            f"{folder.path}/{subfolder}"
        )
        folder.commit(None, written=subfolder, source=fingerprint)
    manifest = folder.current()
    if manifest["source"] != fingerprint:
        raise ValueError(
            f"{path} has changed since it was streamed; keep a growing table as a folder of files"
        )
    return f"{folder.path}/{manifest['written']}"


def catch_up(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    table: Table,
    reduce_fn: ReduceFn,
) -> None:
    """Apply `reduce_fn` to each pending micro-batch of stream `name`, append to `table`, and compact at the end.

    Each batch therefore writes only its own rows. Input rows are tagged with `batch_no`. After a restart, the
    unfinished batch is replayed with the same number and overwrites anything it already appended.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch_label = f"{name}/batch-{batch_no:06d}"
        tagged_batch = batch.selectExpr("*", f"{batch_no}L AS batch_no")
        with target_task_count(batch.sparkSession, batch.rdd.getNumPartitions()):
            table.append(
                batch_label,
                reduce_fn(warehouse.reporting_under(batch_label), tagged_batch),
            )

    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table.compact()
