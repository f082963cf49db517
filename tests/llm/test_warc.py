"""Tests for the WARC format, revisit resolution and round trips. All pages are synthetic."""

import gzip
import zlib

import pytest
from pyspark.errors import PySparkException

from oleometer.llm import queries, sql, warc, warc_files
from tests.llm.corpus import assert_matches_sql, build_edge_case_tables
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, archive int"


def test_query_matches_brute_force(spark, folder):
    assert_matches_sql(
        queries.archive_revisits(spark, str(folder)), sql.ARCHIVE_REVISITS, folder
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "with space %41"
    pages = create_df(
        spark, PAGES_SCHEMA, build_edge_case_tables()["pages"]
    ).repartition(2)
    warc.write_pages(pages, str(folder / "full"), file_bytes=1500)
    warc.deduplicate(spark, str(folder / "full"), str(folder / "once"))
    return folder


def test_all_payloads_are_recoverable_after_deduplicating_twice(spark, archives):
    warc.deduplicate(
        spark, str(archives / "once"), str(archives / "twice"), least_bytes=1
    )
    captures = warc.resolve_revisits(
        warc.read_captures(spark, str(archives / "twice"), payloads=True)
    )
    expected = [
        (page_id, (html or "").encode())
        for page_id, _, html in build_edge_case_tables()["pages"]
    ]
    assert collect_sorted_rows(captures, "page_id", "payload") == sort_rows(expected)
    revisits = captures.filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits, "page_id", "refers_to") == [
        (None, 9),
        (3, 9),
        (5, 9),
        (9, 9),
        (10, 11),
    ]


def test_writes_one_gzip_member_per_record_and_omits_revisit_payloads(archives):
    records = []
    for file in (archives / "once").glob("*.warc.gz"):
        file_records = list(warc_files.read_file(f"file:{file}"))
        remaining = file.read_bytes()
        assert file_records[0].get("WARC-Type") == "warcinfo"
        for record in file_records:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            raw_record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
                b"\r\n\r\n" + record.block + b"\r\n\r\n"
            )
            assert record.get("WARC-Block-Digest") == warc_files.labelled_digest(
                record.block
            )
        records += file_records
    records_by_id = {record.get("WARC-Record-ID"): record for record in records}
    revisits = [record for record in records if record.get("WARC-Type") == "revisit"]
    assert len(records_by_id) == len(records) and len(revisits) == 4
    for revisit in revisits:
        original = records_by_id[revisit.get("WARC-Refers-To")]
        assert revisit.split()[1] == b""
        assert revisit.get("WARC-Payload-Digest") == warc_files.labelled_digest(
            original.split()[1]
        )
        assert revisit.get("WARC-Refers-To-Target-URI") == original.get(
            "WARC-Target-URI"
        )


def test_ignores_orphan_file_from_failed_task(spark, archives):
    first_file = next((archives / "full").glob("*.warc.gz"))
    (archives / "full" / "part-00000-lost.warc.gz").write_bytes(first_file.read_bytes())
    assert warc.read_captures(spark, str(archives / "full")).count() == len(
        build_edge_case_tables()["pages"]
    )


def test_handles_file_with_revisits_spanning_multiple_batches(spark, tmp_path):
    pages = spark.range(0, 7500, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "if(id % 3 = 0, id, -1) || '' AS html"
    )
    warc.write_pages(pages, str(tmp_path / "full"))
    warc.deduplicate(
        spark, str(tmp_path / "full"), str(tmp_path / "once"), least_bytes=1
    )
    captures = warc.resolve_revisits(warc.read_captures(spark, str(tmp_path / "once")))
    expected = [
        (page_id, 7499 if page_id % 3 and page_id < 7499 else None)
        for page_id in range(7500)
    ]
    assert collect_sorted_rows(captures, "page_id", "refers_to") == expected


def make_external_warc_record(record_type, record_id, block, extra_headers=""):
    headers = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\nPage-ID: {record_id}\r\n{extra_headers}"
    return f"{headers}content-length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_preserves_other_record_types_and_dangling_revisits_in_external_archives(
    spark, tmp_path
):
    dangling_headers = (
        f"WARC-Payload-Digest: sha1:{'ab' * 20}\r\nWARC-Refers-To: <urn:elsewhere>\r\n"
    )
    (tmp_path / "in").mkdir()
    request = make_external_warc_record(
        "request",
        1,
        "GET",
        "WARC-Concurrent-To: <urn:2>\r\nWARC-Concurrent-To: <urn:3>\r\n",
    )
    (tmp_path / "in" / "a.warc").write_bytes(
        request + make_external_warc_record("response", 2, "abc")
    )
    second_archive = make_external_warc_record(
        "response", 3, "abc"
    ) + make_external_warc_record("revisit", 4, "", dangling_headers)
    (tmp_path / "in" / "b.warc.gz").write_bytes(gzip.compress(second_archive))
    warc.deduplicate(spark, str(tmp_path / "in"), str(tmp_path / "out"), least_bytes=3)

    captures = warc.resolve_revisits(warc.read_captures(spark, str(tmp_path / "out")))
    new_ids = dict(collect_sorted_rows(captures, "page_id", "record_id"))
    assert all(record_id.startswith("<urn:uuid:") for record_id in new_ids.values())
    expected = [(2, new_ids[3], 3), (3, None, 3), (4, "<urn:elsewhere>", None)]
    assert (
        collect_sorted_rows(captures, "page_id", "refers_to_id", "payload_bytes")
        == expected
    )
    expected_headers = (
        f"WARC-Concurrent-To: {new_ids[2]}\r\nWARC-Concurrent-To: {new_ids[3]}".encode()
    )
    assert any(
        expected_headers in gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )


def test_raises_on_truncated_file_and_existing_output_directory(
    spark, archives, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("response", 1, "abcdefgh")[:-8]
    )
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc_files.read_file(str(tmp_path / "cut.warc")))
    with pytest.raises(PySparkException, match="already exists"):
        warc.write_pages(create_df(spark, PAGES_SCHEMA, []), str(archives / "full"))
