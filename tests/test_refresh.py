"""Tests for the monthly refresh: a worked example, run modes, idempotency, failure handling and reports."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from oleometer import schemas
from oleometer.jobs import ingest, layers
from oleometer.refresh.load import load_all
from oleometer.refresh.run import RunMode, refresh, run_status
from oleometer.settings import Settings
from oleometer.warehouse import RAW_TABLES, Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.faults import simulate_shuffle_file_loss
from tests.support.files import (
    NOON,
    append_table_file,
    month,
    make_price_workbook,
    read_rows,
    write_tables,
)

MAY = date(2026, 5, 1)
WORKED_EXAMPLE_TABLES = {
    "markets": [(1, "Worked example", 1)],
    "raw_prices": [
        (1, date(2025, 10, 1), 1000.0),
        (1, MAY, 1139.94, 1775.26, 1505.0, 1472.53),
    ],
    "raw_closes": [
        (1, date(2015, 1, 2), 1 / 3.5768408518000196, 1 / 12527.772713995859),
        (
            1,
            date(2026, 5, 28),
            1 / 3.9495570935949433,
            1 / 17547.142897581864,
            0.25,
            None,
            92.05000305175781,
        ),
        (1, date(2026, 5, 29), None, 0.0, 0.5),
    ],
    "raw_supply": [(1, 2025, 46700.0, 15100.0)],
    "raw_index": [(1, MAY, 185.0)],
}


def test_worked_example_is_queryable_from_catalog(spark, tmp_path):
    settings = Settings(
        warehouse_dir=str(tmp_path / "warehouse"), catalog_prefix="worked_"
    )
    layers.publish_marts(
        spark, write_tables(tmp_path, **WORKED_EXAMPLE_TABLES), settings
    )

    def get_may_row(table_name):
        return spark.sql(
            f"SELECT * FROM worked_{table_name} WHERE month_date = '{MAY}'"
        ).first()

    summary = get_may_row("mart.mart_summary")
    assert summary.pogo_spread == pytest.approx(467.97498)
    assert (summary.cpo_vs_soy_spread, summary.cpo_vs_sunflower_spread) == (
        -635.32,
        -365.06,
    )
    assert (summary.myr_indexed, summary.idr_indexed) == (
        Decimal("110.4203"),
        Decimal("140.0659"),
    )
    assert (summary.biodiesel_share_pct, summary.biodiesel_allocation_mmt) == (
        Decimal("32.33"),
        Decimal("15.1"),
    )
    assert (summary.pogo_zone, summary.substitution_risk, summary.active_mandate) == (
        "COSTLY",
        "LOW",
        "B40",
    )
    assert summary.overall_signal == "MODERATE TAILWIND"
    assert get_may_row("mart.mart_policy_tracker").pogo_spread == Decimal("467.98")
    assert get_may_row("mart.mart_demand_signal").gasoil_equiv_usd_per_tonne == Decimal(
        "671.97"
    )
    assert get_may_row("mart.mart_substitution").avg_substitute_spread == Decimal(
        "-444.32"
    )
    assert get_may_row("clean.stg_currency").usd_inr == 3


def test_custom_settings_change_signals(spark, tmp_path):
    settings = Settings(
        barrels_per_tonne=12, cycle_rows=2, cycle_limit=0.5, high_risk_spread=-700
    )
    may_df = layers.all_spreads(
        spark, write_tables(tmp_path, **WORKED_EXAMPLE_TABLES), settings
    ).filter(f"month_date = '{MAY}'")
    signal_columns = [
        "pogo_zone",
        "cpo_zscore",
        "price_cycle_position",
        "substitution_risk",
    ]
    assert collect_sorted_rows(may_df, *signal_columns) == [
        ("MARGINAL", 0.7071, "EXPENSIVE", "HIGH")
    ]


def test_decimal_overflow_in_price_fails_job(spark, tmp_path):
    with pytest.raises(PySparkException, match="cpo_price does not fit"):
        layers.stg_prices(
            spark, write_tables(tmp_path, raw_prices=[(1, MAY, 1e8)])
        ).collect()


def test_decimal_overflow_only_in_view_fails_publish(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **WORKED_EXAMPLE_TABLES | {"raw_closes": [(1, MAY, 0.25, 0.25, 1e-9)]}
    )
    settings = Settings(warehouse_dir=str(tmp_path / "out"), catalog_prefix="overflow_")
    with pytest.raises(PySparkException, match="usd_inr does not fit"):
        layers.publish_marts(spark, data_dir, settings)
    report_df = (
        Warehouse(spark, data_dir, settings)
        .read_report("runs")
        .filter("status != 'ok'")
    )
    assert collect_sorted_rows(report_df, "stage", "status", "run_status") == [
        ("publish", "error", "failed")
    ]


@pytest.fixture(scope="module")
def in_halves(spark, tmp_path_factory):
    """Run extract-only, then transform-only; return the warehouse and the original contents of the input files."""
    data_dir = tmp_path_factory.mktemp("halves")
    write_edge_case_tables(data_dir)
    input_snapshot = {file: file.read_bytes() for file in data_dir.iterdir()}
    warehouse = Warehouse(
        spark,
        str(data_dir),
        Settings(warehouse_dir=str(data_dir / "out"), catalog_prefix="halves_"),
    )
    assert list(refresh(warehouse, RunMode.EXTRACT_ONLY).summaries) == ["load_summary"]
    assert not (data_dir / "out" / "clean").exists()
    raw_folders = [warehouse.raw_table(name).data_folders() for name in RAW_TABLES]
    assert not refresh(warehouse, RunMode.TRANSFORM_ONLY).failed
    assert [
        warehouse.raw_table(name).data_folders() for name in RAW_TABLES
    ] == raw_folders
    return warehouse, input_snapshot


def test_full_refresh_after_staged_runs_leaves_tables_and_inputs_unchanged(in_halves):
    warehouse, input_snapshot = in_halves
    derived_tables = [
        warehouse.table("clean", "all_spreads"),
        warehouse.table("mart", "mart_summary"),
    ]
    tables = [*map(warehouse.raw_table, RAW_TABLES), *derived_tables]
    rows_before = [collect_sorted_rows(table.read()) for table in tables]
    revisions = [table.revision() for table in tables]
    assert not refresh(warehouse).failed
    assert [table.revision() for table in tables] == revisions

    full_reload_settings = replace(warehouse.settings, only_new_downloads=False)
    result = refresh(
        Warehouse(warehouse.spark, warehouse.data_dir, full_reload_settings)
    )
    assert not {table.revision() for table in tables} & set(revisions)
    for table, rows in zip(tables, rows_before):
        assert_rows_equal(table.read(), rows)
    assert [
        summary["rows_inserted"] for summary in result.summaries["load_summary"]
    ] == [0] * 4
    assert (
        len(result.summaries["source_tests"]),
        len(result.summaries["mart_tests"]),
    ) == (10, 29)
    assert all(file.read_bytes() == content for file, content in input_snapshot.items())


def test_every_unusable_download_is_reported_with_its_reason(in_halves):
    read_report = in_halves[0].read_report
    workbooks = {
        row.file_id: (row.status, row.problem)
        for row in read_report("unloadable_price_files").collect()
    }
    assert sorted(workbooks) == [11, *range(14, 22)]
    assert workbooks[11] == ("rejected", None)
    assert workbooks[14] == ("empty", "missing headers Soybean oil|Rapeseed oil")
    assert workbooks[16] == ("empty", "no price sheet among Notes|monthly prices")
    assert workbooks[18][1].startswith("unreadable")

    archives = {row.file_id: row for row in read_report("irregular_archives").collect()}
    assert (archives[2].status, archives[2].detail) == ("fallback_member", "z.csv")
    assert (archives[3].status, archives[3].detail) == ("missing_columns", "Value")
    assert (archives[6].status, archives[6].member_names) == ("refused", ["DATA.CSV"])

    index_files = collect_sorted_rows(
        read_report("unloadable_index_files"), "file_id", "status"
    )
    assert index_files == [
        (6, "rejected"),
        *((file_id, "empty") for file_id in range(8, 12)),
    ]
    assert (4,) in collect_sorted_rows(read_report("unserved_markets"), "market_id")
    assert (2, "myr_indexed") in collect_sorted_rows(read_report("venues_without_base"))
    assert (2, 3, "mismatch") in collect_sorted_rows(
        read_report("spot_checks"), "market_id", "check_no", "status"
    )


def test_extract_logs_invalid_period_and_rejected_file_counts(spark, in_halves, caplog):
    with caplog.at_level(logging.INFO, "oleometer"):
        ingest.extract_oil_prices(spark, in_halves[0].data_dir)
    assert "'rows_with_bad_periods': 6" in caplog.text
    assert "refused workbooks: 7" in caplog.text


def test_incremental_load_matches_full_load(spark, in_halves, tmp_path):
    baseline = in_halves[0]
    tables = {
        name: read_rows(Path(baseline.data_dir), name) for name in schemas.TABLE_SCHEMAS
    }
    settings = Settings(warehouse_dir=str(tmp_path / "out"), only_new_downloads=True)
    warehouse = Warehouse(spark, str(tmp_path), settings)

    append_table_file(tmp_path, "markets", tables["markets"][1:])

    def run_load(**table_overrides):
        write_tables(tmp_path, **tables | table_overrides)
        return [
            result.table_name
            for result in load_all(warehouse)
            if result.rows_inserted or result.rows_replaced
        ]

    # Simulate late-arriving data: the first load is missing one workbook and half of the quotes.
    on_time_workbooks = [row for row in tables["price_workbooks"] if row[0] != 12]
    assert run_load(
        price_workbooks=on_time_workbooks, quote_feed=tables["quote_feed"][::2]
    ) == list(RAW_TABLES)
    assert run_load() == ["raw_prices", "raw_closes"]
    assert set(
        collect_sorted_rows(
            warehouse.table("extracted", "price_rows").read(), "file_id"
        )
    ) == {(12,)}
    append_table_file(tmp_path, "markets", tables["markets"][:1])
    assert run_load() == ["raw_supply"]
    assert run_load() == []
    for name in RAW_TABLES:
        assert_rows_equal(
            warehouse.raw_table(name).read(),
            collect_sorted_rows(baseline.raw_table(name).read()),
        )


def test_shuffle_file_loss_does_not_affect_loaded_tables_or_reported_counts(
    spark, in_halves
):
    baseline = in_halves[0]
    warehouse = Warehouse(spark, baseline.data_dir)
    with simulate_shuffle_file_loss(spark):
        refresh(warehouse, RunMode.EXTRACT_ONLY)
    for name in RAW_TABLES:
        assert_rows_equal(
            warehouse.raw_table(name).read(),
            collect_sorted_rows(baseline.raw_table(name).read()),
        )
    actual_df, expected_df = (
        wh.read_report("runs").filter("run_no = 1") for wh in (warehouse, baseline)
    )
    assert collect_sorted_rows(
        actual_df, "stage", "step_name", "row_count"
    ) == collect_sorted_rows(expected_df, "stage", "step_name", "row_count")


def test_source_failure_is_isolated_and_missing_raw_table_is_created(spark, tmp_path):
    write_tables(
        tmp_path / "all",
        price_workbooks=[
            (1, 1, NOON, "a.xlsx", make_price_workbook([["2015M01", 700]]))
        ],
    )
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in ["price_workbooks", "index_files", "supply_archives", "markets"]:
        (data_dir / f"{name}.parquet").write_bytes(
            (tmp_path / "all" / f"{name}.parquet").read_bytes()
        )
    # Simulate a corrupt Parquet file.
    (data_dir / "quote_feed.parquet").write_text("no Parquet in here")

    warehouse = Warehouse(spark, str(data_dir))
    summaries = {
        summary["table_name"]: summary
        for summary in refresh(warehouse, RunMode.EXTRACT_ONLY).summaries[
            "load_summary"
        ]
    }
    assert [name for name, summary in summaries.items() if summary.get("error")] == [
        "raw_closes"
    ]
    assert [
        name for name, summary in summaries.items() if summary["status"] == "loaded"
    ] == ["raw_prices"]
    assert collect_sorted_rows(warehouse.read("raw_prices")) == [
        (1, month(0), 700, None, None, None)
    ]
    assert collect_sorted_rows(warehouse.read("raw_closes")) == []


def test_transform_failure_is_isolated_and_recorded_with_run_status(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, **WORKED_EXAMPLE_TABLES))
    # Simulate a corrupt Parquet file.
    (tmp_path / "raw_supply.parquet").write_text("no Parquet in here")
    assert refresh(warehouse, RunMode.TRANSFORM_ONLY).failed
    assert collect_sorted_rows(
        warehouse.read_report("runs"), "step_name", "row_count", "status", "run_status"
    ) == [
        ("all_spreads", 0, "error", "failed"),
        ("commodity_prices", 2, "ok", "failed"),
        ("currency_rates", 137, "ok", "failed"),
        ("monthly_supply", 0, "error", "failed"),
    ]


def test_run_report_records_row_count_and_duration_per_source(in_halves):
    warehouse = in_halves[0]
    extract_steps = (
        warehouse.read_report("runs")
        .filter("run_no = 1 AND stage = 'extract'")
        .collect()
    )
    assert len(extract_steps) == 4
    for step in extract_steps:
        job = getattr(ingest, f"extract_{step.step_name}")
        assert step.row_count == job(warehouse.spark, warehouse.data_dir).count()
        assert (
            0 < step.step_seconds < step.run_seconds and step.run_status == "succeeded"
        )


def test_unknown_setting_is_reported_by_name(tmp_path: Path):
    (tmp_path / "settings.toml").write_text("barels_per_tonne = 7.3\n")
    with pytest.raises(ValueError, match="barels_per_tonne"):
        Settings.from_toml(str(tmp_path / "settings.toml"))
