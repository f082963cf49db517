"""Builders for test data folders and raw source files."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from oleometer import schemas
from oleometer.plans.archives import SUPPLY_HEADERS

NOON = datetime(2026, 1, 5, 12)
PRICE_HEADER = [None, "Palm oil", "Soybean oil", "Sunflower oil", "Rapeseed oil"]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.TABLE_SCHEMAS["markets"]["spot_checks"]: pa.list_(
        pa.struct(
            {"month_date": pa.date32(), "measure": pa.string(), "noted": pa.float64()}
        )
    ),
}
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def month(offset: int) -> date:
    """Return the first day of the month `offset` months after January 2015."""
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in schemas.TABLE_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write tables as Parquet files, padding short rows with nulls and leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        if not (folder / f"{name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
    return str(folder)


def append_table_file(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_rows(folder: Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{name}.parquet").to_pylist()
    ]


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build an XLSX file from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="r{i}"/>'
        for name, i in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="{"/xl/" * (i % 2)}worksheets/{i}.xml"/>'
        for i in sheet_ids.values()
    )
    return make_zip(
        {
            "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
            f"<sheets>{sheets_xml}</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}"
            f'<Relationship Id="s" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
            "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
            **{
                f"xl/worksheets/{sheet_ids[name]}.xml": f'<worksheet xmlns="{SHEET_NAMESPACE}">'
                f"<sheetData>{rows_xml}</sheetData></worksheet>"
                for name, rows_xml in sheets.items()
            },
        }
    )


def make_workbook(sheets: Mapping[str, Sequence[Sequence]]) -> bytes:
    """Build an XLSX file from rows of numbers, strings and None. Even rows use shared strings, odd rows inline ones."""
    shared_strings: list[str] = []

    def render_cell(value: object, row_no: int, offset: int) -> str:
        address = (
            (chr(ord("A") + offset // 26 - 1) if offset >= 26 else "")
            + chr(ord("A") + offset % 26)
            + str(row_no)
        )
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        if row_no % 2:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values: Sequence, row_no: int) -> str:
        return f'<row r="{row_no}">{"".join(render_cell(value, row_no, i) for i, value in enumerate(values))}</row>'

    xml_by_sheet = {
        name: "".join(render_row(cells, i) for i, cells in enumerate(rows, 1) if cells)
        for name, rows in sheets.items()
    }
    return make_workbook_from_xml(xml_by_sheet, "".join(shared_strings))


def make_price_workbook(
    rows: Sequence[Sequence],
    header: Sequence = PRICE_HEADER,
    sheet: str = "Monthly Prices",
) -> bytes:
    return make_workbook(
        {
            "Notes": [["Oils & fats"]],
            sheet: [["Prices"], [], [], [], header, [None, "($/mt)"], *rows],
        }
    )


def make_supply_csv(
    records: Iterable[Sequence], header: Sequence[str] = tuple(SUPPLY_HEADERS)
) -> str:
    """Build a supply CSV from (country, commodity, market year, attribute, value) records."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    for record in records:
        fields = zip(
            ["Country_Code", "Commodity_Code", "Market_Year", "Attribute_ID", "Value"],
            record,
        )
        writer.writerow(
            {
                **dict(fields),
                "Commodity_Description": 'Oil, "Palm"\r\ncrude',
                "Month": "01",
            }
        )
    return buffer.getvalue()


def make_index_csv(*lines: str, end: str = "\n") -> str:
    return end.join(
        [
            "Food prices",
            "2015-01,1,1,1,1,1",
            "",
            "Date,Food,Meat,Dairy,Cereals,Oils",
            *lines,
        ]
    )


def make_trade_json(*records: Mapping | None) -> str:
    return json.dumps({"count": len(records), "data": records, "error": ""})
