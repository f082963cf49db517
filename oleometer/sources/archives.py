"""Reader for zipped CSV files. Python only unzips and splits records; Spark handles casting and filtering."""

import csv
import io
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import IO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame

from oleometer.functions.columns import quote_identifier
from oleometer.sources.decoding import BATCH_BYTES, ZIP_ERRORS, Block, decode_files

ARCHIVE_SCHEMA = "problem string, member_names array<string>, missing_columns array<string>, member_name string"
MAX_FIELD_SIZE = 2**31 - 1
RECORDS_PER_CHUNK = 10_000


def read_zipped_csv(
    files_df: DataFrame, member: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read one CSV member from each zip in `file_bytes` into string columns named by `headers`.

    Uses `member` if present, otherwise the first member ending in ".csv". Headers must match exactly;
    missing columns and empty fields are null. `record_no` preserves the file order.

    Each archive also produces one metadata row with a null `record_no`. It lists the `member_names` and,
    if the archive is unreadable, reports the error in `problem`.
    """
    fields_ddl = ", ".join(
        f"{quote_identifier(column)} string" for column in headers.values()
    )
    decoder = partial(_decode_archive, preferred=member, headers=headers)
    return decode_files(
        files_df, decoder, f"{ARCHIVE_SCHEMA}, record_no bigint, {fields_ddl}"
    )


def _decode_archive(
    content: bytes | None, preferred: str, headers: Mapping[str, str]
) -> Iterator[Block]:
    names = None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        names = archive.namelist()
        member = (
            preferred
            if preferred in names
            else next((name for name in names if name.endswith(".csv")), None)
        )
        if member is None:
            raise ValueError("the archive has no CSV member")
        # Validate the whole member first: corruption may only surface at the end, after records have been emitted.
        with _open_text(archive, member) as stream:
            header = next(_split_records(stream), [])
            while stream.read(BATCH_BYTES):
                pass
    except ZIP_ERRORS as error:
        yield {"problem": [f"{type(error).__name__}: {error}"], "member_names": [names]}
        return

    missing_columns = [name for name in headers if name not in header]
    yield {
        "member_names": [names],
        "missing_columns": [missing_columns or None],
        "member_name": [member],
    }
    column_indexes = {
        column: header.index(name) for name, column in headers.items() if name in header
    }
    for first_record_no, fields in _read_fields(archive, member, len(header)):
        record_numbers = np.arange(first_record_no, first_record_no + len(fields[0]))
        yield {
            "record_no": record_numbers,
            "member_name": pa.repeat(member, len(record_numbers)),
            **{column: fields[index] for column, index in column_indexes.items()},
        }


def _read_fields(
    archive: zipfile.ZipFile, member: str, num_columns: int
) -> Iterator[tuple[int, Sequence]]:
    """Yield the records after the header in chunks of (first record number, columns by position)."""
    types = {str(index): pa.string() for index in range(num_columns)}
    options = (
        arrow_csv.ReadOptions(column_names=list(types), use_threads=False),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=types, null_values=[""], strings_can_be_null=True
        ),
    )
    records_read = 0
    try:
        for batch in arrow_csv.open_csv(
            _CrlfSafeReader(archive.open(member)), *options
        ):
            yield max(records_read, 1), batch.slice(0 if records_read else 1).columns
            records_read += len(batch)
    except pa.ArrowInvalid:
        # Fall back to the csv module. Arrow is much faster, but fails on very long records or mismatched field counts.
        with _open_text(archive, member) as stream:
            first_record_no = max(records_read, 1)
            records = islice(_split_records(stream), first_record_no, None)
            while chunk := [
                record + [""] * (num_columns - len(record))
                for record in islice(records, RECORDS_PER_CHUNK)
            ]:
                yield first_record_no, [
                    [field or None for field in column] for column in zip(*chunk)
                ]
                first_record_no += len(chunk)


class _CrlfSafeReader(io.RawIOBase):
    """A stream wrapper that never splits CRLF across reads. Arrow would drop the LF, even inside a quoted field."""

    def __init__(self, stream: IO[bytes]):
        self._stream, self._held_back = stream, b""

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        data = self._held_back + self._stream.read(size - len(self._held_back))
        self._held_back = b"\r" if len(data) == size and data.endswith(b"\r") else b""
        return data.removesuffix(self._held_back)


def _open_text(archive: zipfile.ZipFile, member: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", newline="")


def _split_records(stream: io.TextIOWrapper) -> Iterator[list[str]]:
    csv.field_size_limit(MAX_FIELD_SIZE)
    return filter(None, csv.reader(stream))
