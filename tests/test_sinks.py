"""Tests for the sinks: tables, the catalog, CSV exports and the SQL database."""

import csv
from datetime import date
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from oleometer.operators.deduplicate import keep_latest
from oleometer.operators.merge import RejectedBatchError
from oleometer.operators.selection import MissingColumnsError
from oleometer.settings import Settings
from oleometer.sinks import catalog
from oleometer.sinks.exports import export_csv
from oleometer.sinks.table import Table
from oleometer.sinks.versions import VersionedFolder
from oleometer.sources.delimited import read_csv_folder
from oleometer.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.files import month, write_tables
from tests.support.frames import create_df, get_physical_plan

EXISTING_ROWS = [(1, "a", 10), (2, "b", 20)]
LAYOUTS = {
    "in one piece": {},
    "partitioned, small batches": {"partition_by": "k % 2"},
    "partitioned, large batches": {"partition_by": "k % 2", "small_batch_rows": 0},
}


@pytest.fixture(params=LAYOUTS)
def table(request, spark, tmp_path):
    resolve_latest = partial(keep_latest, keys=["k"], version="version")
    target_table = Table(
        spark,
        str(tmp_path / "table"),
        ["k"],
        resolve=resolve_latest,
        **LAYOUTS[request.param]
    )
    assert (
        target_table.upsert_unique(
            create_df(spark, "k int, name string, version int", EXISTING_ROWS)
        ).inserted
        == 2
    )
    return target_table


def test_upsert_overwrites_supplied_columns_with_nulls_and_preserves_others(
    spark, table
):
    snapshot_df = table.read()
    batch_df = create_df(spark, "name string, k bigint", [(None, 2), ("c", 4)])
    result = table.upsert(batch_df)
    assert (result.inserted, result.updated, result.rows) == (1, 1, 2)
    expected_outcomes = [
        (1, "a", 10, "kept"),
        (2, None, 20, "updated"),
        (4, "c", None, "inserted"),
    ]
    assert collect_sorted_rows(table.read_outcomes()) == expected_outcomes
    assert table.read().dtypes == snapshot_df.dtypes
    assert collect_sorted_rows(snapshot_df) == EXISTING_ROWS

    rows_after_upsert = collect_sorted_rows(table.read())
    assert table.upsert(batch_df).updated == 2
    assert collect_sorted_rows(table.read()) == rows_after_upsert


def test_upsert_ignores_stale_versions(spark, table):
    batch_df = create_df(
        spark, "k int, name string, version int", [(1, "x", 15), (2, "y", 15)]
    )
    table.upsert_unique(batch_df, version="version")
    assert collect_sorted_rows(table.read()) == [(1, "x", 15), (2, "b", 20)]


def test_upsert_rejects_invalid_batches_and_skips_key_only_batch(spark, table):
    folders_before = table.data_folders()
    for ddl, rows, error_pattern in [
        ("k int, name string", [(3, "x"), (3, "x")], "1 repeated"),
        ("k int, name string", [(3, "x"), (None, "y")], "1 null"),
        ("k int, colour string", [(3, "x")], "unknown columns.*colour"),
        ("name string", [("x",)], "lacks the key"),
    ]:
        with pytest.raises(RejectedBatchError, match=error_pattern):
            table.upsert(create_df(spark, ddl, rows))
    assert table.upsert(create_df(spark, "k int", [(3,)])).rows == 0
    assert table.data_folders() == folders_before


def test_failed_write_leaves_table_readable_and_can_be_retried(spark, table):
    keys_df = spark.range(0, 8, 1, 8).selectExpr("int(id) AS k")
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.replace(
            keys_df.selectExpr("k", "if(k = 7, raise_error('stopped'), 'x') AS name")
        )
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    table.replace(create_df(spark, "k int, name string", [(7, "x")]))
    assert collect_sorted_rows(table.read()) == [(7, "x")]


def test_appended_batches_are_merged_on_read_and_compaction_preserves_rows(
    spark, table
):
    folders_before = table.data_folders()
    ddl = "version bigint, k bigint, name string"
    table.append(
        "first", create_df(spark, ddl, [(99, 2, "delivered again as the next line")])
    )
    table.append("first", create_df(spark, ddl, [(15, 1, "x"), (15, 2, "y")]))
    table.append("second", create_df(spark, ddl, [(None, 3, "z"), (None, 1, "oldest")]))
    expected = [(1, "x", 15), (2, "b", 20), (3, "z", None)]
    assert (collect_sorted_rows(table.read()), table.data_folders()) == (
        expected,
        folders_before,
    )
    table.compact()
    assert collect_sorted_rows(
        table.read()
    ) == expected and "Exchange" not in get_physical_plan(table.read())


def test_hash_partitioned_upsert_preserves_rows_with_narrower_key_type_or_empty_batch(
    spark, tmp_path
):
    existing_rows = [
        (market, month(i), 700.0) for market in range(12) for i in range(0, 30, 5)
    ]
    settings = Settings(partition_from_rows=0, series_buckets=4)
    table = Warehouse(
        spark, write_tables(tmp_path, raw_prices=existing_rows), settings
    ).raw_table("raw_prices")
    ddl = "market_id int, month_date date, cpo_price double"
    for batch in [[(market, month(0), 2.0)] for market in range(4)] + [[]]:
        result = table.upsert(create_df(spark, ddl, batch))
        assert (result.inserted, result.updated) == (0, len(batch))
    expected = [
        (market, day, 2.0 if market < 4 and day == month(0) else price)
        for market, day, price in existing_rows
    ]
    assert len(table.data_folders()) > 4
    assert (
        collect_sorted_rows(table.read(), "market_id", "month_date", "cpo_price")
        == expected
    )


def test_compaction_does_not_overwrite_unmerged_partition(spark, tmp_path):
    def increment_keys(df):
        return df.selectExpr("id + 1 AS id")

    table = Table(
        spark, str(tmp_path), ["id"], partition_by="id % 2", resolve=increment_keys
    )
    table.replace(spark.range(4))
    folders_before = table.data_folders()
    table.append("batch", spark.range(1))
    with pytest.raises(RuntimeError, match="not merged"):
        table.compact()
    assert table.data_folders() == folders_before


def test_upsert_recomputed_replaces_matched_rows_and_preserves_others(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["k"])
    table.upsert_recomputed(
        create_df(spark, "k int, x int, _note int", [(1, 1, 7), (2, 2, 7)])
    )
    assert (
        table.upsert_recomputed(
            create_df(spark, "k int, x int, _note int", [(2, None, 8), (3, 3, 8)])
        )["row_count"]
        == 2
    )
    assert collect_sorted_rows(table.read(hidden=True)) == [
        (1, 1, 7),
        (2, None, 8),
        (3, 3, 8),
    ]
    assert table.read().columns == ["k", "x"]


def test_table_is_partitioned_above_threshold_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = Table(
        spark, str(tmp_path), ["id"], partition_by="id % 4", partition_from_rows=10
    )
    for row_count, folder_count in [(5, 1), (12, 1), (1, 4)]:
        table.upsert_unique(spark.range(row_count).selectExpr("id", "0 AS x"))
        assert len(table.data_folders()) == folder_count
    folders_before = set(table.data_folders())
    table.upsert_unique(spark.range(6, 7).selectExpr("id", "1 AS x"))
    assert len(folders_before & set(table.data_folders())) == 3
    assert collect_sorted_rows(table.read()) == [(i, int(i == 6)) for i in range(12)]


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.commit(None, writer="first")
    with pytest.raises(FileExistsError):
        folder.commit(None, writer="second")
    assert folder.current()["writer"] == "first"


def test_catalog_table_and_view_reflect_each_rebuild(spark, tmp_path):
    catalog.create_database(spark, "rebuilt", str(tmp_path))
    table = Table(spark, str(tmp_path / "t"))
    for df in [
        spark.range(3),
        spark.range(5, 7),
        spark.range(1).selectExpr("id", "2 AS more"),
    ]:
        table.replace(df)
        catalog.publish_table(table, "rebuilt.t")
        if not spark.catalog.tableExists("rebuilt.v"):
            catalog.publish_view(spark, "rebuilt.v", "rebuilt.t", ["id"])
        assert collect_sorted_rows(spark.table("rebuilt.t")) == collect_sorted_rows(df)
        assert collect_sorted_rows(spark.table("rebuilt.v")) == collect_sorted_rows(
            df, "id"
        )


def test_publish_does_not_overwrite_managed_table(spark, tmp_path):
    catalog.create_database(spark, "taken", str(tmp_path / "database"))
    spark.range(3).write.saveAsTable("taken.t")
    table = Table(spark, str(tmp_path / "t"))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.publish_table(table, "taken.t")
    assert spark.table("taken.t").count() == 3


def test_csv_export_round_trips_exactly_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (date(2015, 1, 1), 0.1 + 0.2, ' a,"b"\\ '),
        (None, None, None),
        (date(2026, 5, 1), -1e-300, ""),
    ]
    df = create_df(spark, "t date, x double, label string", rows).repartition(3)
    export_dir = tmp_path / "export"
    export_csv(df.union(df), str(export_dir))
    export_csv(df, str(export_dir))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        export_csv(
            df.selectExpr("string(raise_error('stopped')) AS label"), str(export_dir)
        )
    assert collect_sorted_rows(
        read_csv_folder(spark, str(export_dir), df.schema)
    ) == collect_sorted_rows(df)
    assert (
        spark.read.csv(str(export_dir), header=True, recursiveFileLookup=True).count()
        == 3
    )
    texts = (file.read_text() for file in export_dir.glob("*.csv"))
    parsed_files = [list(csv.reader(text.splitlines())) for text in texts]
    assert all(lines[0] == df.columns for lines in parsed_files)
    assert any(["", "", ""] in lines for lines in parsed_files)


def test_export_does_not_overwrite_unrelated_folder(spark, tmp_path):
    with pytest.raises(FileExistsError, match="not an export"):
        export_csv(spark.range(1), str(tmp_path))


def test_csv_reader_resolves_columns_by_name_and_reports_missing_columns(
    spark, tmp_path
):
    schema = StructType.fromDDL("price double, t date")
    (tmp_path / "a.csv").write_text(
        "t,remark,price\n2015-01-01,the longer of the two files,1.5\n"
    )
    assert collect_sorted_rows(read_csv_folder(spark, str(tmp_path), schema)) == [
        (1.5, date(2015, 1, 1))
    ]
    with pytest.raises(MissingColumnsError, match="lacks the columns volume"):
        read_csv_folder(
            spark, str(tmp_path), StructType.fromDDL("t date, volume double")
        )
    (tmp_path / "b.csv").write_text("t,remark,cost\n2015-02-01,,2.5\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="price"):
        read_csv_folder(spark, str(tmp_path), schema).collect()
