"""Decode binary files in Python on the executors, for formats that Spark cannot read natively."""

import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oleometer.runtime import ship_package_to_executors, repartition_small_scan

# Exceptions raised when opening a corrupt, encrypted or unsupported zip file from memory.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
BATCH_BYTES = 1 << 20

# A chunk of decoded rows, as equal-length columns keyed by name. Omitted columns are null.
Block = Mapping[str, Sequence | pa.Array]


def decode_files(
    files_df: DataFrame,
    decoder: Callable[[bytes | None], Iterable[Block]],
    columns: str,
) -> DataFrame:
    """Expand each row's `file_bytes` into the rows produced by `decoder`, using the DDL schema `columns`.

    The other input columns are repeated on each output row. Each task decodes one file at a time and
    streams the resulting blocks.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name != "file_bytes"
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def decode_file(batch: pa.RecordBatch, index: int) -> Iterator[pa.RecordBatch]:
        for block in decoder(batch["file_bytes"][index].as_py()):
            num_rows = len(next(iter(block.values())))
            arrays = {
                **block,
                **{
                    field.name: pa.repeat(batch[field.name][index], num_rows)
                    for field in passthrough_fields
                },
            }
            null_arrays = {
                field.name: pa.nulls(num_rows, field.type)
                for field in arrow_schema
                if field.name not in arrays
            }
            yield pa.record_batch(arrays | null_arrays, schema=arrow_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_small_batches(
            block
            for batch in batches
            for index in range(len(batch))
            for block in decode_file(batch, index)
        )

    ship_package_to_executors()
    return repartition_small_scan(files_df).mapInArrow(decode_partition, schema)


def _coalesce_small_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files to amortize Spark's fixed per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
