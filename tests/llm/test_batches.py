"""Tests for Arrow batch sizing in Python tasks."""

import pyarrow as pa

from oleometer.llm.batches import SLICE_BYTES, map_slices, slice_batches

MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_respect_size_limit_and_preserve_rows_in_order():
    texts = [str(i) * 300 for i in range(5000)] + ["x" * 3 * SLICE_BYTES, None]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert all(batch.nbytes <= SLICE_BYTES or len(batch) == 1 for batch in slices)


def test_map_slices_sets_batch_size_only_when_unset(spark):
    spark.conf.set(MAX_BYTES_PER_BATCH_KEY, "12345")
    map_slices(spark.range(1), lambda ids: {"id": ids}, "id bigint")
    configured_size = spark.conf.get(MAX_BYTES_PER_BATCH_KEY)
    spark.conf.unset(MAX_BYTES_PER_BATCH_KEY)
    map_slices(spark.range(1), lambda ids: {"id": ids}, "id bigint")
    assert (configured_size, spark.conf.get(MAX_BYTES_PER_BATCH_KEY)) == (
        "12345",
        str(3 * SLICE_BYTES),
    )
