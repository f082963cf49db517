"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.dataset
import pytest
from pyspark.errors import StreamingQueryException

from oleometer.jobs import streams
from oleometer.settings import Settings
from oleometer.sinks.table import Table
from oleometer.streaming import tables
from oleometer.streaming.files import catch_up, read_stream
from oleometer.warehouse import Warehouse
from tests.support import brute_force
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import (
    assert_matches_statement,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.support.files import append_table_file, month, read_rows, write_tables
from tests.support.frames import get_physical_plan, get_task_counts

SOURCES = {
    "stream_quote_upsert": "quote_feed",
    "stream_monthly_quotes": "quote_feed",
    "stream_feed_health": "quote_feed",
    "stream_supply_latest": "supply_estimates",
    "stream_trade_exports": "trade_responses",
    "stream_price_cycle_alerts": "raw_prices",
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("streamed")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def settings(tmp_path):
    """Return settings for a persistent warehouse that partitions tables regardless of size."""
    return Settings(
        warehouse_dir=str(tmp_path / "warehouse"),
        partition_from_rows=0,
        series_buckets=2,
    )


def catch_up_failing_before_commit(warehouse, name, stream_df, table, reduce_fn):
    """Run `catch_up`, failing after a batch is written but before it is committed to the checkpoint."""

    def append_and_fail(*args):
        table.append(*args)
        raise RuntimeError("stopped by the test")

    catch_up(
        warehouse, name, stream_df, SimpleNamespace(append=append_and_fail), reduce_fn
    )


def get_batch_sizes(warehouse, name):
    sizes = []
    counting_sink = SimpleNamespace(
        append=lambda _, batch_df: sizes.append(batch_df.count()), compact=lambda: None
    )
    catch_up(
        warehouse,
        "counted",
        read_stream(warehouse, name),
        counting_sink,
        lambda _, batch_df: batch_df,
    )
    return sorted(sizes)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_recovers_from_failure_with_out_of_order_rows(
    spark, awkward, tmp_path, settings, monkeypatch, name
):
    job = getattr(streams, name)
    rows = read_rows(awkward, SOURCES[name])
    random.Random(name).shuffle(rows)
    append_table_file(tmp_path, SOURCES[name], rows[20::2])
    job(spark, str(tmp_path), settings)

    append_table_file(tmp_path, SOURCES[name], rows[21::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(tables, "catch_up", catch_up_failing_before_commit)
        job(spark, str(tmp_path), settings)

    append_table_file(tmp_path, SOURCES[name], rows[:20])
    assert_matches_statement(job(spark, str(tmp_path), settings), name, awkward)


def test_refresh_keeps_latest_workbook_when_out_of_order_and_skips_write_without_new_data(
    spark, awkward, tmp_path, settings
):
    def run_refresh():
        return streams.stream_incremental_refresh(
            spark, str(tmp_path), settings, rebuild=False
        )

    workbooks = read_rows(awkward, "price_workbooks")
    append_table_file(
        tmp_path, "price_workbooks", [row for row in workbooks if row[0] >= 10]
    )
    write_tables(tmp_path, raw_prices=read_rows(awkward, "raw_prices"))
    run_refresh()
    append_table_file(
        tmp_path, "price_workbooks", [row for row in workbooks if row[0] < 10]
    )
    prices_df = run_refresh()
    assert_rows_equal(prices_df, brute_force.load_oil_prices(awkward))
    assert sorted(run_refresh().inputFiles()) == sorted(prices_df.inputFiles())
    assert not (tmp_path / "warehouse" / "mart").exists()


def test_late_arriving_month_retracts_alert(spark, tmp_path, settings):
    stable_prices = [(1, month(i), 700.0 + i % 3) for i in range(38) if i != 4]
    append_table_file(tmp_path, "raw_prices", [*stable_prices, (1, month(38), 900.0)])
    alerts_df = streams.stream_price_cycle_alerts(spark, str(tmp_path), settings)
    assert (month(38), "FAIR", "EXPENSIVE") in collect_sorted_rows(
        alerts_df, "month_date", "old_position", "new_position"
    )
    append_table_file(tmp_path, "raw_prices", [(1, month(4), None)])
    assert (
        collect_sorted_rows(
            streams.stream_price_cycle_alerts(spark, str(tmp_path), settings)
        )
        == []
    )


def test_single_file_is_split_into_batches_and_rejected_if_modified(
    spark, tmp_path, settings
):
    prices = [(1, month(i), 700.0) for i in range(10)]
    warehouse = Warehouse(spark, write_tables(tmp_path, raw_prices=prices), settings)
    assert get_batch_sizes(warehouse, "raw_prices") == [2, 4, 4]
    write_tables(tmp_path, raw_prices=prices[:1])
    with pytest.raises(ValueError, match="has changed"):
        read_stream(warehouse, "raw_prices")


def test_batch_size_respects_byte_limit(spark, tmp_path, settings):
    for market in range(9):
        append_table_file(tmp_path, "raw_prices", [(market, month(0), 700.0)])
    file_bytes = (tmp_path / "raw_prices.parquet" / "000.parquet").stat().st_size
    warehouse = Warehouse(
        spark, str(tmp_path), replace(settings, stream_batch_bytes=file_bytes * 5 // 2)
    )
    assert get_batch_sizes(warehouse, "raw_prices") == [1, 2, 2, 2, 2]


@pytest.mark.parametrize(
    "job", [streams.stream_quote_upsert, streams.stream_monthly_quotes]
)
def test_batches_are_written_incrementally_and_compacted_once(spark, tmp_path, job):
    for venue in range(4):
        append_table_file(
            tmp_path,
            "quote_feed",
            [(venue, venue, "BZ=F", month(i), 70.0) for i in range(10)] * 2,
        )
    job(
        spark,
        str(tmp_path),
        Settings(warehouse_dir=str(tmp_path / "out"), stream_batch_bytes=1),
    )
    versions = sorted((tmp_path / "out" / "live").glob("*/v*"))
    assert [pyarrow.dataset.dataset(version).count_rows() for version in versions] == [
        10,
        10,
        10,
        10,
        40,
    ]


def test_streaming_refresh_without_new_files_does_not_rewrite_tables(
    spark, awkward, tmp_path
):
    def get_versions():
        return {
            path
            for layer in ("raw", "clean", "mart")
            for path in (tmp_path / layer).glob("*/v*")
        }

    settings = Settings(warehouse_dir=str(tmp_path), catalog_prefix="streamed_")
    initial_rows = collect_sorted_rows(
        streams.stream_incremental_refresh(spark, str(awkward), settings)
    )
    initial_versions = get_versions()
    assert (
        collect_sorted_rows(
            streams.stream_incremental_refresh(spark, str(awkward), settings)
        )
        == initial_rows
    )
    assert get_versions() == initial_versions


@pytest.fixture
def shuffles_per_write(monkeypatch):
    shuffle_counts, original_store = [], Table._store

    def count_shuffles_and_store(table, df, *args):
        shuffle_counts.append(get_physical_plan(df).count("Exchange "))
        return original_store(table, df, *args)

    monkeypatch.setattr(Table, "_store", count_shuffles_and_store)
    return shuffle_counts


def write_revised_quotes(data_dir, months):
    """Write two quote downloads for two venues; the second revises half of the first one's days in each month."""
    for fetch_index, days in enumerate([range(1, 21), range(11, 29)]):
        dates = [month(i).replace(day=day) for i in range(months) for day in days]
        quotes = [
            (2 * fetch_index + venue, venue, "BZ=F", day, 70.0 + fetch_index + day.day)
            for venue in (0, 1)
            for day in dates
        ]
        append_table_file(data_dir, "quote_feed", quotes)
    return write_tables(data_dir)


def test_quote_upsert_shuffles_once_per_batch_and_once_for_partitioning(
    spark, tmp_path, settings, shuffles_per_write
):
    closes_df = streams.stream_quote_upsert(
        spark, write_revised_quotes(tmp_path, 14), settings
    )
    assert_matches_statement(closes_df, "stream_quote_upsert", tmp_path)
    assert all("partition_no=" in file for file in closes_df.inputFiles())
    assert shuffles_per_write == [1, 1, 1]


def test_monthly_quotes_shuffle_once_per_write_and_size_compaction_tasks_by_daily_rows(
    spark, tmp_path, settings, shuffles_per_write
):
    months = spark.sparkContext.defaultParallelism + 1
    results = []
    data_dir, settings = write_revised_quotes(tmp_path, months), replace(
        settings, task_rows=62
    )
    task_counts = get_task_counts(
        spark,
        lambda: results.append(
            streams.stream_monthly_quotes(spark, data_dir, settings)
        ),
    )
    assert_matches_statement(results[0], "stream_monthly_quotes", tmp_path)
    assert task_counts[0] >= len(read_rows(tmp_path, "quote_feed")) / settings.task_rows
    assert shuffles_per_write == [1, 1, 1]
