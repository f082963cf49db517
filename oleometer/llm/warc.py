"""Read and write web archives (WARC), and deduplicate their payloads.

Only headers are shuffled. Payloads stay in the files, which tasks stream one record at a time. Each output
directory has a manifest, committed by Spark, that lists the files written by successful task attempts.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oleometer.llm import warc_files
from oleometer.llm.batches import SLICE_BYTES, SLICE_ROWS, slice_batches
from oleometer.llm.warc_files import PAGE_ID, Record, record_id
from oleometer.runtime import materialize, ship_package_to_executors
from oleometer.sinks.versions import FileSystem

MANIFEST = "manifest.parquet"
FILE_BYTES = 1 << 30
CAPTURE_SCHEMA = (
    "archive string, position bigint, record_id string, record_type string, url string, date string, page_id bigint,"
    " payload_digest string, payload_bytes bigint, refers_to_id string, payload binary"
)

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ID_FIELDS = {"warc-record-id", "warc-refers-to", "warc-concurrent-to"}
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Files are hash-partitioned, so extra partitions make it less likely that two files share a task.
_TASKS_PER_FILE = 2


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a response record for each row's `page_id`, `url` and `html` to a new directory.

    A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, and a null `page_id` is read
    back as null. Duplicate rows each get a record, and other columns are ignored. `captured_at` defaults to now.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_responses(rows: Iterable[dict]) -> Iterator[Record]:
        for position, page in enumerate(rows):
            payload = page["html"] or b""
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id(
                    output_dir, TaskContext.get().partitionId(), position
                ),
                "WARC-Date": date,
                "WARC-Target-URI": quote(
                    page["url"] or b"about:blank", safe=_URL_SAFE_CHARS
                ),
                "WARC-Payload-Digest": warc_files.labelled_digest(payload),
                PAGE_ID: page["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            yield warc_files.new_record(
                fields, _HTTP_HEADER.format(len(payload)).encode() + payload
            )

    _write(
        pages.selectExpr("string(page_id)", "binary(url)", "binary(html)"),
        build_responses,
        output_dir,
        file_bytes,
    )


def read_captures(
    spark: SparkSession, input_dir: str, *, payloads: bool = False
) -> DataFrame:
    """Read the response and revisit records from a directory's archives, using `CAPTURE_SCHEMA`.

    A response's digest and size are computed from its payload. A revisit stores only the digest; use
    `resolve_revisits` to look up the rest. `payload` is included only if `payloads` is true. Without a manifest,
    all `.warc` and `.warc.gz` files under the directory are read recursively.
    """
    schema = to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, batch_bytes = [], 0
        for file in _iter_rows(batches):
            for capture in _parse_captures(file["archive"]):
                buffer.append(capture if payloads else capture | {"payload": None})
                batch_bytes += capture["payload_bytes"] or 0
                if batch_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    ship_package_to_executors()
    files, num_tasks = _list_archives(spark, input_dir)
    captures = files.repartition(num_tasks).mapInArrow(read_partition, CAPTURE_SCHEMA)
    return captures if payloads else captures.drop("payload")


def deduplicate(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    least_bytes: int = 1000,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Rewrite the archives in `source` to the new directory `target`, deduplicating payloads.

    Among responses that share a payload of at least `least_bytes`, the one with the largest page id is kept as the
    original and the rest become revisits of it. Null ids sort lowest, and ties resolve to the last record by file
    and position. Existing revisits are redirected to the original, if the source has one. Other record types are
    copied. Every file gets a new warcinfo record, and every record's id, length and block digest are regenerated.
    References between records are remapped to the new ids.
    """
    headers = materialize(read_captures(spark, source), "warc_headers")
    is_response = col("record_type") == "response"
    sort_key = when(
        is_response,
        struct("page_id", "archive", "position", "record_id", "url", "date"),
    )
    payloads = headers.groupBy("payload_digest").agg(
        F.max(sort_key).alias("original"), count("*").alias("uses")
    )
    # Materialize first: Spark only splits a skewed digest's partition when both join inputs are plain scans.
    originals = materialize(
        payloads.where("uses > 1 AND original IS NOT NULL"), "warc_originals"
    )
    revisits = (
        headers.where(~is_response | (col("payload_bytes") >= least_bytes))
        .join(originals, "payload_digest")
        .where("archive != original.archive OR position != original.position")
        .select(
            "archive",
            "position",
            "payload_digest",
            "original.record_id",
            "original.url",
            "original.date",
        )
    )
    # Each file has a marker row with a null position, then its sorted revisits, which are merged in during the scan.
    files, num_tasks = _list_archives(spark, source)
    work = files.unionByName(revisits, allowMissingColumns=True).repartition(
        _TASKS_PER_FILE * num_tasks, "archive"
    )
    _write(
        work.sortWithinPartitions("archive", "position"),
        partial(_rewrite_records, target),
        target,
        file_bytes,
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its original response to fill in `payload_bytes` and, if present, `payload`.

    Adds `refers_to`, the original's page id, which is null for responses. All three columns are null for a revisit
    whose original is not in `captures`.
    """
    captures = materialize(captures, "warc_captures")
    payload_cols = [
        column for column in ("payload_bytes", "payload") if column in captures.columns
    ]
    responses = captures.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        captures.where("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(originals, "refers_to_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _list_archives(spark: SparkSession, input_dir: str) -> tuple[DataFrame, int]:
    """Return a directory's archive paths and a task count of one per file (minimum 1)."""
    filesystem = FileSystem(spark, input_dir)
    input_dir = filesystem.absolute(input_dir)
    if filesystem.exists(f"{input_dir}/{MANIFEST}"):
        files = spark.read.schema("name string").parquet(f"{input_dir}/{MANIFEST}")
        path = concat(lit(f"{input_dir}/"), "name")
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
        files = spark.read.load(input_dir, "binaryFile", **options)
        path = col("path")
    return files.select(path.alias("archive")), max(files.count(), 1)


def _write(
    df: DataFrame,
    to_records: Callable[..., Iterator[Record]],
    output_dir: str,
    file_bytes: int,
) -> None:
    output_dir = FileSystem(df.sparkSession, output_dir).absolute(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"part-{TaskContext.get().partitionId():05d}"
        for name in warc_files.write_files(
            to_records(_iter_rows(batches)), output_dir, prefix, file_bytes
        ):
            yield pa.record_batch({"name": [name]})

    ship_package_to_executors()
    df.mapInArrow(write_partition, "name string").write.parquet(
        f"{output_dir}/{MANIFEST}"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def _parse_captures(archive: str) -> Iterator[dict]:
    for position, record in enumerate(warc_files.read_file(archive)):
        record_type = record.get("WARC-Type")
        page_id = record.get(PAGE_ID)
        if record_type == "response":
            _, payload = record.split()
            digest = hashlib.sha1(payload).hexdigest()
            size = len(payload)
            refers_to = None
        elif record_type == "revisit":
            payload = size = None
            digest = warc_files.hex_digest(record.get("WARC-Payload-Digest"))
            refers_to = record.get("WARC-Refers-To")
        else:
            continue
        yield {
            "archive": archive,
            "position": position,
            "record_id": record.get("WARC-Record-ID"),
            "record_type": record_type,
            "url": record.get("WARC-Target-URI"),
            "date": record.get("WARC-Date"),
            "page_id": int(page_id) if page_id else None,
            "payload_digest": digest,
            "payload_bytes": size,
            "refers_to_id": refers_to,
            "payload": payload,
        }


def _rewrite_records(target: str, work: Iterable[dict]) -> Iterator[Record]:
    remap_id = partial(record_id, target)
    for archive, rows in groupby(work, itemgetter("archive")):
        revisits = (row for row in rows if row["position"] is not None)
        next_revisit = next(revisits, None)
        for position, record in enumerate(warc_files.read_file(archive)):
            record_type = record.get("WARC-Type")
            block = record.block
            overrides = {}
            if record_type == "warcinfo":
                continue
            if next_revisit and next_revisit["position"] == position:
                block = record.split()[0]
                overrides = _revisit_fields(next_revisit, remap_id)
                next_revisit = next(revisits, None)
            elif record_type == "revisit":
                # The original response is in an external archive, so its id must not be remapped.
                overrides = {"WARC-Refers-To": record.get("WARC-Refers-To")}
            fields = [
                (name, remap_id(value) if name.lower() in _ID_FIELDS else value)
                for name, value in record.fields
            ]
            yield Record(fields, block).renewed({"WARC-Warcinfo-ID": None, **overrides})


def _revisit_fields(
    original: dict, remap_id: Callable[[str], str]
) -> dict[str, str | None]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_files.REVISIT_PROFILE,
        "WARC-Payload-Digest": warc_files.label(
            bytes.fromhex(original["payload_digest"])
        ),
        "WARC-Refers-To": remap_id(original["record_id"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
