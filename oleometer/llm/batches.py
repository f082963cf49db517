"""Helpers for applying vectorised Python functions to a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oleometer.llm.frames import unique_column_name
from oleometer.runtime import ship_package_to_executors

# Intermediate arrays can use up to 100x the memory of the input text.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, object]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to fit the byte and row limits. Rows are never split, so an oversized row gets its own batch."""
    for batch in batches:
        if len(batch) > 1 and (batch.nbytes > SLICE_BYTES or len(batch) > SLICE_ROWS):
            yield from slice_batches(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :])
            )
        elif len(batch):
            yield batch


def add_columns(
    df: DataFrame, batch_fn: Callable[..., Columns], ddl: str, *input_cols: Column
) -> DataFrame:
    """Add the columns declared in `ddl` by calling `batch_fn` with one Arrow array per input column.

    Only the input columns are serialised to Python. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.record_batch(
                batch_fn(*batch.columns), schema=arrow_schema
            ).to_struct_array()

    _configure_session(df.sparkSession)
    result_col = unique_column_name(df, "computed")
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    output_cols = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_columns(input_struct))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_slices(df: DataFrame, batch_fn: Callable[..., Columns], ddl: str) -> DataFrame:
    """Map each batch slice to output rows by calling `batch_fn` with one Arrow array per column."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(batch_fn(*batch.columns), schema=arrow_schema)

    _configure_session(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is already configured.

    Several copies of each batch are held off-heap and in Python, and Spark's default allows batches of up to 64 MB.
    """
    ship_package_to_executors()
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, str(3 * SLICE_BYTES))
