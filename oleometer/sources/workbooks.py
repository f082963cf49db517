"""Read Excel workbooks (xlsx). Python only extracts cell values; header detection and type conversion run in Spark."""

import io
import posixpath
import re
import zipfile
from functools import partial
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, posexplode, try_element_at

from oleometer.functions.columns import ColumnLike
from oleometer.functions.numbers import finite_or_null, parse_number
from oleometer.sources.decoding import ZIP_ERRORS, Block, decode_files

SHEET_SCHEMA = """
    problem string, sheet_names array<string>, sheet_no int,
    rows array<struct<row_no: int, numbers: array<double>, texts: array<string>>>
"""
# Excel's column limit (column XFD).
MAX_COLUMNS = 16_384
# The xlsx escape sequence for control characters, and for underscores that would otherwise look like an escape.
ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


def read_sheets(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Return one row per sheet of each workbook in `file_bytes`, optionally filtered to the exact name `sheet`.

    Each element of `rows` holds a sheet row's `numbers` and `texts`, indexed by column starting at A. A file with
    no matching sheet yields one row with a null `sheet_no`, with `problem` set if the file is unreadable.
    """
    return decode_files(files, partial(_decode_workbook, wanted=sheet), SHEET_SCHEMA)


def row_texts(row_no: int) -> Column:
    """Return a sheet row's text values by column from `read_sheets` output, or an empty array if the row is missing."""
    return expr(
        f"coalesce(get(rows, int(array_position(rows.row_no, {row_no:d})) - 1).texts, array())"
    )


def parse_cell_number(column_no: ColumnLike) -> Column:
    """Return the numeric value of a cell in a sheet row, including numbers stored as text; otherwise null."""
    number = try_element_at("numbers", column_no)
    text = try_element_at("texts", column_no)
    return coalesce(finite_or_null(number), parse_number(text))


def explode_cells(sheets: DataFrame) -> DataFrame:
    """Explode `read_sheets` output into one row per cell that contains a number or text."""
    rows = sheets.selectExpr(
        "file_id",
        "sheet_no",
        "element_at(sheet_names, sheet_no) AS sheet_name",
        "inline(rows)",
    )
    cells = rows.select("*", posexplode("numbers").alias("offset", "number"))
    return cells.select(
        "file_id",
        "sheet_no",
        "row_no",
        expr("offset + 1 AS column_no"),
        "sheet_name",
        finite_or_null("number").alias("number_value"),
        expr("texts[offset] AS text_value"),
    ).filter("number_value IS NOT NULL OR text_value IS NOT NULL")


def _decode_workbook(content: bytes | None, wanted: str | None) -> list[Block]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            sheet_entries, shared_strings = _read_workbook_metadata(archive)
            sheets = {
                sheet_no: _parse_sheet_rows(
                    ElementTree.fromstring(archive.read(path)), shared_strings
                )
                for sheet_no, (name, path) in enumerate(sheet_entries, 1)
                if wanted in (None, name)
            }
    except (*ZIP_ERRORS, ElementTree.ParseError, LookupError, OverflowError) as error:
        return [{"problem": [f"{type(error).__name__}: {error}"]}]
    workbook = {"sheet_names": [[name for name, _ in sheet_entries]]}
    blocks = [
        {**workbook, "sheet_no": [sheet_no], "rows": [rows]}
        for sheet_no, rows in sheets.items()
    ]
    return (blocks[:1] if wanted else blocks) or [workbook]


def _read_workbook_metadata(
    archive: zipfile.ZipFile,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return each sheet's name and archive path in workbook order, along with the shared strings table."""
    paths_by_id, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = paths_by_id[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.get("Target", ""))
        )[1:]
        if (
            rel.get("Type", "").endswith("/sharedStrings")
            and path in archive.namelist()
        ):
            shared_strings = [
                _visible_text(item)
                for item in ElementTree.fromstring(archive.read(path))
            ]
    sheet_entries = []
    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        sheet_entries.append((attributes["name"], paths_by_id[attributes["id"]]))
    return sheet_entries, shared_strings


def _visible_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    text = "".join(
        child.text or "" for run in runs for child in run if child.tag.endswith("}t")
    )
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_sheet_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> list[tuple]:
    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    cell_tag, value_tag, inline_tag = (namespace + tag for tag in ("c", "v", "is"))
    rows, row_no = [], 0
    for row in sheet.iter(namespace + "row"):
        row_no = int(row.get("r", row_no + 1))
        numbers, texts, column_no = {}, {}, 0
        for cell in row.iter(cell_tag):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                texts[column_no] = "".join(map(_visible_text, cell.iter(inline_tag)))
            elif value and cell_type == "n":
                numbers[column_no] = float(value)
            elif value and cell_type in ("s", "str"):
                texts[column_no] = (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
        columns = range(1, max([0, *numbers, *texts]) + 1)
        if len(columns) > MAX_COLUMNS or not 0 < row_no < 2**31:
            raise ValueError(f"row {row_no} reaches outside the sheet")
        rows.append(
            (
                row_no,
                [numbers.get(col) for col in columns],
                [texts.get(col) or None for col in columns],
            )
        )
    return rows


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (1 for A5, 28 for AB5), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
