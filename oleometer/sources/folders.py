"""List and read arbitrarily large mounted folders on the executors.

Spark's file readers keep an entry for every file in driver memory. This module stores the listing in a DataFrame.
Paths, modification times and file exclusion rules match Spark's `binaryFile` reader.
"""

import math
import os
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from oleometer.runtime import materialize, ship_package_to_executors, observe_metrics

FILE_SCHEME = "file:"
# Entries for folders that have not been listed yet have only `path` set.
ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "length": pa.int64()}
)
# After this many entries under one root, a task returns its unvisited subfolders for other tasks to list.
ENTRIES_PER_WALK = 20_000
BATCH_ENTRIES = 10_000
BATCH_BYTES = 4 << 20
TASK_BYTES = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2 << 10


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Recursively list the `path`, `modified_ms` and `length` of files ending in `suffix` in a `file:` folder.

    Skips empty files, hidden files and hidden folders.
    """
    max_entries = ENTRIES_PER_WALK

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = (root for batch in batches for root in batch["path"].to_pylist())
        entries = (
            entry for root in roots for entry in _walk(root, suffix, max_entries)
        )
        while chunk := list(islice(entries, BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)

    ship_package_to_executors()
    listings = []
    folders_df = spark.range(0, 1, numPartitions=1).select(lit(folder).alias("path"))
    while True:
        entries_df, observation = observe_metrics(
            folders_df.mapInArrow(list_partition, from_arrow_schema(ENTRY_SCHEMA)),
            {"left": "count_if(length IS NULL)"},
        )
        listings.append(materialize(entries_df, "listing"))
        if not observation.get["left"]:
            return reduce(DataFrame.unionByName, listings).where("length > 0")
        num_tasks = min(
            observation.get["left"], 2 * spark.sparkContext.defaultParallelism
        )
        folders_df = (
            listings[-1].where("length IS NULL").select("path").repartition(num_tasks)
        )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a `content` column to the output of `list_files`, dropping files modified since they were listed."""

    def attach_content(
        batch: pa.RecordBatch, contents: dict[int, bytes]
    ) -> pa.RecordBatch:
        return batch.take(list(contents)).append_column(
            "content", pa.array(list(contents.values()), pa.binary())
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = {}, 0
            for index, entry in enumerate(
                batch.select(["path", "modified_ms"]).to_pylist()
            ):
                if (content := _read_if_unchanged(**entry)) is not None:
                    contents[index] = content
                    buffered_bytes += len(content)
                if buffered_bytes >= BATCH_BYTES:
                    yield attach_content(batch, contents)
                    contents, buffered_bytes = {}, 0
            if contents:
                yield attach_content(batch, contents)

    ship_package_to_executors()
    files_df, observation = observe_metrics(
        files_df, {"work": f"coalesce(sum(length + {OPEN_COST_BYTES}), 0)"}
    )
    files_df = materialize(files_df, "files_to_read")
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(observation.get["work"] / TASK_BYTES),
        min(math.ceil(observation.get["work"] / BATCH_BYTES), num_cores),
        1,
    )
    return files_df.repartition(num_tasks).mapInArrow(
        read_partition,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )


def _walk(root: str, suffix: str, max_entries: int) -> Iterator[dict]:
    pending_folders = deque([root.removeprefix(FILE_SCHEME)])
    entry_count = 0
    while pending_folders and entry_count < max_entries:
        for entry in _visible_entries(pending_folders.popleft()):
            entry_count += 1
            if entry.is_dir():
                pending_folders.append(entry.path)
            elif entry.name.endswith(suffix):
                try:
                    status = entry.stat()
                except FileNotFoundError:
                    continue
                yield {
                    "path": FILE_SCHEME + entry.path,
                    "modified_ms": _modified_ms(status),
                    "length": status.st_size,
                }
    yield from ({"path": FILE_SCHEME + folder} for folder in pending_folders)


def _visible_entries(folder: str) -> Iterator[os.DirEntry]:
    try:
        entries = os.scandir(folder)
    except FileNotFoundError:
        return
    with entries:
        yield from (entry for entry in entries if not _is_hidden(entry.name))


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read_if_unchanged(path: str, modified_ms: int) -> bytes | None:
    with open(path.removeprefix(FILE_SCHEME), "rb", buffering=0) as file:
        content = file.readall()
        return content if _modified_ms(os.fstat(file.fileno())) == modified_ms else None


def _modified_ms(status: os.stat_result) -> int:
    return status.st_mtime_ns // 1_000_000
