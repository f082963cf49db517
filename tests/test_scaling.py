"""Tests for the query plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from oleometer import jobs, runtime
from oleometer.operators.joins import skew_safe_lookup_join
from oleometer.plans import marts, quotes
from oleometer.refresh.transform import read_market_months
from oleometer.settings import Settings
from oleometer.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.files import (
    NOON,
    append_table_file,
    month,
    make_price_workbook,
    write_tables,
)
from tests.support.frames import get_physical_plan, session_options, get_task_counts

NO_AUTO_BROADCAST_OPTIONS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Expected shuffle count for each JVM-only job when no table is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "annual_supply_table": 1,
    "approx_close_quartiles": 1,
    "closes_forward_fill": 1,
    "describe_prices": 1,
    "fx_direction_check": 1,
    "missing_months": 1,
    "quote_revision_history": 1,
    "risk_episodes": 1,
    "spread_mean_reversion": 1,
    "supply_balance_check": 1,
    "supply_revisions": 1,
    "export_dips": 2,
    "frozen_quotes": 2,
    "ticker_rolling_zscore": 2,
    "trade_mirror_gaps": 2,
    "pogo_zone_days": 5,
}


@pytest.fixture
def warehouse(spark, samples):
    with session_options(spark, NO_AUTO_BROADCAST_OPTIONS):
        yield Warehouse(spark, str(samples / "sf0.001"))


def assert_scalable_plan(plan, expected_shuffles):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BroadcastExchange|Python|Arrow", plan
    )
    assert plan.count("Exchange ") == expected_shuffles


def test_summary_mart_scans_each_table_once(warehouse):
    plan = get_physical_plan(marts.build_summary(read_market_months(warehouse)))
    assert_scalable_plan(plan, 8)
    assert plan.count("FileScan") == 5


@pytest.mark.parametrize(
    "mart",
    [
        marts.build_summary,
        marts.build_policy_tracker,
        marts.build_demand_signal,
        marts.build_substitution,
    ],
)
def test_mart_codegen_stays_below_jit_method_size_limit(spark, samples, mart):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            mart(read_market_months(Warehouse(spark, str(samples / "sf0.001")))),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_quote_scan_uses_predicate_pushdown_and_column_pruning(warehouse):
    plan = get_physical_plan(
        quotes.build_daily_batch(warehouse.read("quote_feed")), "formatted"
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert (
        "In(ticker" in pushed_filters
        and "GreaterThanOrEqual(quote_date,2015-01-01)" in pushed_filters
    )
    assert "traded_lots" not in read_schema and "fetched_at" not in read_schema


def test_responses_are_filtered_before_parsing_and_parsed_once(warehouse):
    plan = get_physical_plan(
        jobs.trade.trade_mirror_gaps(warehouse.spark, warehouse.data_dir), "formatted"
    )
    assert "EqualTo(cmd_code,1511)" in plan
    assert plan.count("from_json") == 1


def test_skewed_join_key_is_split_across_tasks(spark):
    fact_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(3000).selectExpr("id AS k").groupBy("k").count()
    skew_join_options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_options(spark, NO_AUTO_BROADCAST_OPTIONS | skew_join_options):
        joined_df = skew_safe_lookup_join(fact_df, lookup_df, ["k"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_overlapping_task_count_contexts_apply_target_and_restore_session_config(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    original_conf = spark.conf.getAll
    first_context = runtime.target_task_count(spark, num_tasks + 1)
    second_context = runtime.target_task_count(spark, num_tasks)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), second_context:
        first_context.__exit__(None, None, None)
        assert (
            spark.range(100).selectExpr("id % 7").distinct().rdd.getNumPartitions()
            == num_tasks
        )
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_replay_task_count_scales_with_months_across_all_runs(spark, tmp_path):
    num_markets = spark.sparkContext.defaultParallelism
    num_runs = 3
    workbooks = [
        (
            run,
            0,
            NOON.replace(month=run + 1),
            "prices.xlsx",
            make_price_workbook([["2018M01", 700 + run, 800]]),
        )
        for run in range(num_runs)
    ]
    prices = [
        (market, month(i), 700.0 + i % 5)
        for market in range(num_markets)
        for i in range(36)
    ]
    data_dir = write_tables(tmp_path, price_workbooks=workbooks, raw_prices=prices)
    results = []

    def run_replay(**settings):
        results.append(
            collect_sorted_rows(
                jobs.signals.replay_monthly_runs(spark, data_dir, Settings(**settings))
            )
        )

    run_replay()
    assert (
        get_task_counts(spark, lambda: run_replay(task_rows=36))[0]
        >= num_markets * num_runs
    )
    assert results[0] == results[1] and len(results[0]) == num_markets * num_runs


def test_key_audit_task_count_scales_with_rows_before_and_after_shuffle(
    spark, tmp_path
):
    num_venues = 3 * spark.sparkContext.defaultParallelism
    results = []
    for venue in range(num_venues):
        append_table_file(
            tmp_path,
            "quote_feed",
            [
                (fetch_id, venue, "BZ=F", month(fetch_id // 2), 70.0 + fetch_id)
                for fetch_id in range(10)
            ],
        )
    data_dir = write_tables(tmp_path)

    def run_audit():
        results.extend(
            collect_sorted_rows(
                jobs.quality.duplicate_key_audit(
                    spark, data_dir, Settings(task_rows=10)
                )
            )
        )

    assert get_task_counts(spark, run_audit)[:2] == [num_venues, num_venues]
    num_keys = 5 * num_venues
    assert results == [
        ("quote_feed", 2 * num_keys, 0, num_keys, num_keys, num_keys, 2, False),
        ("supply_estimates", *[0] * 6, True),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
