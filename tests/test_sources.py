"""Tests for file format edge cases not covered by the sample tables, and for landing files from folders."""

import csv
import hashlib
import io
import os
from datetime import UTC, date

import pytest
from pyspark.errors import PySparkException
from oleometer.refresh.land import land_new_files, list_landed_files
from oleometer.sources import folders
from oleometer.sources.archives import read_zipped_csv
from oleometer.sources.delimited import read_csv_lines
from oleometer.sources.responses import read_json_records
from oleometer.sources.workbooks import explode_cells, read_sheets
from tests.support import files
from tests.support.compare import collect_sorted_rows
from tests.support.files import NOON, month
from tests.support.frames import create_df


def read_sheets_from_bytes(spark, *contents):
    return read_sheets(
        create_df(spark, "file_id int, file_bytes binary", enumerate(contents))
    )


def test_workbook_cells_are_parsed_to_visible_values(spark):
    shared_strings_xml = "<si><r><t>Palm</t></r><r><t xml:space='preserve'> oil </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c><v>7</v></c><c r="E2" t="s"><v>1</v></c><c r="F2" s="3"/></row>
        <row><c r="AB3"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>007</v></c><c t="e"><v>#N/A</v></c></row>
        <row r="9"><c t="b"><v>1</v></c><c t="inlineStr"><is><t>a_x000D_b _x005F_x0041_</t></is></c></row>
    """
    cells_df = explode_cells(
        read_sheets_from_bytes(
            spark, files.make_workbook_from_xml({"Only": rows_xml}, shared_strings_xml)
        )
    )
    assert collect_sorted_rows(
        cells_df, "row_no", "column_no", "number_value", "text_value"
    ) == [
        (2, 2, None, "Palm oil "),
        (2, 3, 7, None),
        (3, 28, 2, None),
        (3, 29, None, "007"),
        (9, 2, None, "a\rb _x0041_"),
    ]


def test_malformed_sheet_makes_entire_workbook_unreadable(spark):
    # Deliberately malformed sheet XML.
    malformed_sheets = [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row><c r="ZZZZZZZZ1"><v>1</v></c></row>',
        '<row r="x"/>',
    ]
    valid_sheet = "<row><c><v>1</v></c></row>"
    sheets_df = read_sheets_from_bytes(
        spark,
        *(
            files.make_workbook_from_xml({"Sound": valid_sheet, "Damaged": sheet})
            for sheet in malformed_sheets
        ),
    )
    assert (
        collect_sorted_rows(sheets_df.selectExpr("problem IS NOT NULL", "sheet_no"))
        == [(True, None)] * 4
    )


def test_unclosed_csv_quote_terminates_at_end_of_line(spark):
    files_df = create_df(spark, "file_text string", [('skipped\n"open,1\nnext,2',)])
    assert collect_sorted_rows(read_csv_lines(files_df, 1, ["a", "b"])) == [
        (2, "open,1", None),
        (3, "next", "2"),
    ]


def test_csv_reader_handles_line_with_many_extra_fields(spark):
    files_df = create_df(
        spark, "file_text string", [('"a,""1""",b' + ",x" * 50_000 + "\nc,d",)]
    )
    assert collect_sorted_rows(read_csv_lines(files_df, 0, ["a", "b"])) == [
        (1, 'a,"1"', "b"),
        (2, "c", "d"),
    ]


def test_non_object_json_elements_are_skipped_without_renumbering_records(spark):
    responses_df = create_df(
        spark,
        "id int, text string",
        enumerate(['{"data": [1, {"x": 2}, [{"x": 3}], {}]}', '{"data": [1]}']),
    )
    assert collect_sorted_rows(
        read_json_records(responses_df, "text", "data", "x: int")
    ) == [(0, 2, 2), (0, 4, None), (1, None, None)]


def test_json_response_with_trailing_content_is_invalid(spark):
    # Each suffix deliberately turns a valid response into malformed JSON.
    suffixes = [
        ', "x": 1',
        ', {"data": []}',
        ', {"end_mark": 0}]}',
        "}",
        "]",
        ",",
        " x",
        ', "whole": true}',
    ]
    responses = [
        *('{"data": [{"x": 1}]}' + suffix for suffix in suffixes),
        '\ufeff{"data": [{"x": 2}]} \n',
    ]
    records_df = read_json_records(
        create_df(spark, "no int, text string", enumerate(responses)),
        "text",
        "data",
        "x: int",
    )
    assert collect_sorted_rows(records_df.filter("record_no IS NOT NULL")) == [
        (len(suffixes), 1, 2)
    ]


def write_downloaded_file(base_dir, relative_path, content, seconds=0):
    path = base_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (NOON.replace(tzinfo=UTC).timestamp() + seconds,) * 2)


def test_landing_rerun_adds_only_new_files(spark, tmp_path):
    def write_and_land(*names):
        for name in names:
            write_downloaded_file(
                tmp_path / "in",
                f"reporter_code=1/partner_code=2/flow_code=X/cmd_code=0511/{name}.json",
                name,
            )
        return land_new_files(
            spark, str(tmp_path / "in"), str(tmp_path), "trade_responses"
        )

    assert (write_and_land("b", "c"), write_and_land(), write_and_land("a")) == (
        2,
        0,
        1,
    )
    rows = files.read_rows(tmp_path, "trade_responses")
    assert sorted(row[1:] for row in rows) == [
        (1, 2, "X", "0511", NOON, name) for name in "abc"
    ]
    assert len({row[0] for row in rows}) == 3


def test_landing_preserves_content_and_does_not_deduplicate_identical_files(
    spark, tmp_path
):
    content = "\ufeffDate,Oils \r\n".encode()
    for market in (3, 4):
        write_downloaded_file(tmp_path / "in", f"market_id={market}/index.csv", content)
    land_new_files(spark, str(tmp_path / "in"), str(tmp_path), "index_files")
    expected = [
        ("index.csv", market, len(content), hashlib.sha256(content).hexdigest())
        for market in (3, 4)
    ]
    assert (
        collect_sorted_rows(list_landed_files(spark, str(tmp_path), "index_files"))
        == expected
    )


def test_landing_does_not_build_file_index_on_driver(spark, tmp_path):
    for i in range(600):
        write_downloaded_file(tmp_path / "in", f"market_id={i % 20}/{i}.csv", str(i))
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert [
        land_new_files(spark, str(tmp_path / "in"), str(tmp_path), "index_files")
        for _ in range(2)
    ] == [600, 0]
    assert files_discovered.getCount() - count_before < 100
    landed_rows = {
        (row[1], *row[3:]) for row in files.read_rows(tmp_path, "index_files")
    }
    assert landed_rows == {(i % 20, f"{i}.csv", str(i)) for i in range(600)}


def test_distributed_file_listing_matches_spark_binary_file_reader(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_WALK", 1)
    included_paths = [
        "a.csv",
        "x/y/z/b.csv",
        "x/50% of+ c#.csv",
        "_id=1/d.csv",
        "e.csv/f.csv",
    ]
    for name in [
        *included_paths,
        ".g.csv",
        "_h.csv",
        "_drafts/i.csv",
        ".cache/j.csv",
        "k.txt",
        "l.CSV",
    ]:
        write_downloaded_file(tmp_path, name, name, seconds=0.1239)
    write_downloaded_file(tmp_path, "empty.csv", "")
    native_df = spark.read.load(
        str(tmp_path), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    expected = collect_sorted_rows(
        native_df.selectExpr(
            "path", "unix_millis(modificationTime) AS ms", "length", "content"
        )
    )
    assert len(expected) == len(included_paths)
    assert (
        collect_sorted_rows(
            folders.with_content(folders.list_files(spark, f"file:{tmp_path}", ".csv"))
        )
        == expected
    )


def test_file_modified_after_listing_is_skipped(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_downloaded_file(tmp_path, name, name)
    listing_df = folders.list_files(spark, f"file:{tmp_path}", ".csv")
    write_downloaded_file(tmp_path, "a.csv", "newer", seconds=1)
    assert collect_sorted_rows(folders.with_content(listing_df), "content") == [
        (b"b.csv",)
    ]


def test_files_landed_via_glob_are_skipped_when_landing_parent_folder(spark, tmp_path):
    for market in (1, 2, 3):
        write_downloaded_file(
            tmp_path / "in", f"market_id={market}/index.csv", "Date,Oils"
        )
    source_paths = [tmp_path / "in" / "market_id=[12]", tmp_path / "in"]
    assert [
        land_new_files(spark, str(path), str(tmp_path), "index_files")
        for path in source_paths
    ] == [2, 1]


def test_quote_files_are_parsed_to_typed_rows_and_require_venue_id_in_path(
    spark, tmp_path
):
    write_downloaded_file(
        tmp_path / "in",
        "venue_id=5/quotes.csv",
        "date,ticker,close,lots\r\n2015-01-02,ZS=F,1000.5,12\r\n",
    )
    land_new_files(spark, str(tmp_path / "in"), str(tmp_path), "quote_feed")
    (quote,) = files.read_rows(tmp_path, "quote_feed")
    assert quote[1:] == (5, "ZS=F", date(2015, 1, 2), 1000.5, 12, NOON)
    write_downloaded_file(
        tmp_path / "in", "stray.csv", "date,ticker,close\n2015-01-02,ZS=F,1\n"
    )
    with pytest.raises(PySparkException, match="stray.csv names no venue_id"):
        land_new_files(spark, str(tmp_path / "in"), str(tmp_path), "quote_feed")


@pytest.mark.parametrize(
    "odd_record", ["1", "1,2,3,4", '1,"' + "long\n" * 600_000 + '",3'], ids=len
)
def test_irregular_record_in_large_zipped_csv_does_not_drop_or_duplicate_records(
    spark, odd_record
):
    regular_records = "".join(f'{i},"two\r\nlines",5" pipe\n\n' for i in range(60_000))
    csv_text = f"\na,b,c\n{regular_records}{odd_record}\n{regular_records}"
    archives_df = create_df(
        spark, "file_bytes binary", [(files.make_zip({"x.csv": csv_text}),)]
    )
    records_df = read_zipped_csv(archives_df, "x.csv", {"a": "a", "c": "c"}).filter(
        "record_no IS NOT NULL"
    )
    csv.field_size_limit(len(csv_text))
    expected = csv.DictReader(io.StringIO(csv_text.lstrip(), newline=""))
    assert collect_sorted_rows(records_df, "record_no", "a", "c") == [
        (i, row["a"], row["c"]) for i, row in enumerate(expected, 1)
    ]


def test_quoted_line_break_in_large_zipped_csv_is_preserved_across_block_boundaries(
    spark,
):
    record = '"x\r\ny"\n'
    padded_archives = [
        (files.make_zip({"x.csv": "\n" * offset + "a\n" + record * 160_000}),)
        for offset in range(len(record))
    ]
    records_df = read_zipped_csv(
        create_df(spark, "file_bytes binary", padded_archives), "x.csv", {"a": "a"}
    )
    assert collect_sorted_rows(
        records_df.filter("record_no IS NOT NULL").groupBy("a").count()
    ) == [("x\r\ny", 160_000 * len(record))]
