"""Brute-force reference implementations of jobs with no SQL equivalent. Each takes a data folder and returns rows."""

import csv
import io
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from pathlib import Path
from xml.dom import minidom

import numpy as np

from oleometer.plans.archives import SUPPLY_HEADERS
from oleometer.schemas import OIL_PRICE_COLUMNS
from tests.support.compare import run_statement
from tests.support.files import PRICE_HEADER, read_rows


def group_by_key(rows: Iterable[tuple], key_length: int) -> dict[tuple, list[tuple]]:
    """Group rows by their first `key_length` fields, keeping the remaining fields as values."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_length]].append(row[key_length:])
    return groups


def _get_sql_rows(name: str, folder: Path) -> list[tuple]:
    return run_statement(name, folder)[1]


def _parse_float(cell: object) -> float | None:
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except (TypeError, ValueError):
        return None


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdigit() and int(text) < 2**31 else None


def _parse_month(cell: object) -> date | None:
    match = re.fullmatch(r"(\d{4})M(\d\d)", cell) if isinstance(cell, str) else None
    return (
        date(int(match[1]), int(match[2]), 1)
        if match and 1 <= int(match[2]) <= 12
        else None
    )


def _parse_sheets(
    content: bytes | None,
) -> dict[str, dict[tuple[int, int], float | str]] | None:
    def read_elements(member: str, tag: str) -> list:
        return minidom.parseString(archive.read(member)).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        rels = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    except (zipfile.BadZipFile, KeyError):
        return None
    members = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in rels
    }
    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")]
        if has_shared
        else []
    )
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements(members[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            raw = get_text(cell, "v")
            value = (
                shared_strings[int(raw)]
                if cell_type == "s"
                else get_text(cell, "t") if cell_type else float(raw)
            )
            if value != "":
                cells[int(row_no), column_no] = value
    return sheets


def _read_workbooks(folder: Path) -> list[tuple]:
    files = read_rows(folder, "price_workbooks")
    return [
        (file_id, market, _parse_sheets(content))
        for file_id, market, *_, content in files
    ]


def _get_header(cells: dict) -> dict[int, float | str]:
    return {
        column_no: value
        for (row_no, column_no), value in sorted(cells.items())
        if row_no == 5
    }


def _find_dated_rows(cells: dict) -> list[tuple[int, date]]:
    periods = (
        (row, _parse_month(value))
        for (row, column), value in cells.items()
        if row > 6 and column == 1
    )
    return [(row, month) for row, month in periods if month]


def scan_workbook_cells(folder: Path) -> list[tuple]:
    return [
        (
            file_id,
            sheet_no,
            *address,
            name,
            *((None, value) if isinstance(value, str) else (value, None)),
        )
        for file_id, _, sheets in _read_workbooks(folder)
        for sheet_no, (name, cells) in enumerate((sheets or {}).items(), 1)
        for address, value in cells.items()
    ]


def workbook_layout_audit(folder: Path) -> list[tuple]:
    rows = []
    for file_id, market, sheets in _read_workbooks(folder):
        if sheets is None:
            rows.append((file_id, market, "unreadable", None, None))
        elif "Monthly Prices" not in sheets:
            rows.append((file_id, market, "no_sheet", "|".join(sheets), None))
        else:
            missing = [
                name
                for name in PRICE_HEADER[1:]
                if name not in _get_header(sheets["Monthly Prices"]).values()
            ]
            rows.append(
                (
                    file_id,
                    market,
                    "missing_headers" if missing else "ok",
                    "|".join(sheets),
                    "|".join(missing),
                )
            )
    return rows


def workbook_keyword_prices(folder: Path) -> list[tuple]:
    rows = []
    for file_id, market, sheets in _read_workbooks(folder):
        cells = (sheets or {}).get("Monthly Prices", {})
        for column_no, name in _get_header(cells).items():
            if column_no > 1 and re.search(
                "palm|soybean|rapeseed|sunflower|canola", str(name).lower()
            ):
                for row_no, month in _find_dated_rows(cells):
                    price = _parse_float(cells.get((row_no, column_no)))
                    rows.append(
                        (file_id, row_no, column_no, market, month, name, price)
                    )
    return rows


def extract_oil_prices(folder: Path) -> list[tuple]:
    rows = []
    for file_id, market, sheets in _read_workbooks(folder):
        cells = (sheets or {}).get("Monthly Prices", {})
        first_column_by_name = {
            name: column_no for column_no, name in reversed(_get_header(cells).items())
        }
        if all(name in first_column_by_name for name in PRICE_HEADER[1:]):
            for row_no, month in _find_dated_rows(cells):
                prices = [
                    _parse_float(cells.get((row_no, first_column_by_name[name])))
                    for name in PRICE_HEADER[1:]
                ]
                if month.year >= 2015 and prices != [None] * 4:
                    rows.append((file_id, row_no, market, month, *prices))
    return rows


def load_oil_prices(folder: Path) -> list[tuple]:
    table = {row[:2]: (*row, None) for row in _get_sql_rows("prices", folder)}
    for (file_id,), batch in sorted(
        group_by_key(extract_oil_prices(folder), 1).items()
    ):
        if len({row[2] for row in batch}) == len(batch):
            table |= {row[1:3]: (*row[1:], file_id) for row in batch}
    return list(table.values())


def scan_supply_archives(folder: Path) -> list[tuple]:
    int_cols = [
        "Commodity_Code",
        "Market_Year",
        "Calendar_Year",
        "Month",
        "Attribute_ID",
        "Unit_ID",
    ]
    parsers = defaultdict(
        lambda: lambda text: text or None,
        dict.fromkeys(int_cols, _parse_int),
        Value=_parse_float,
    )
    rows = []
    for file_id, *_, content in read_rows(folder, "supply_archives"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            members = [name for name in archive.namelist() if name.endswith(".csv")]
            member = min(members, key=lambda name: name != "psd_oilseeds.csv")
            text = archive.read(member).decode("utf-8-sig")
        except (zipfile.BadZipFile, ValueError):
            continue
        for record_no, record in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), 1
        ):
            rows.append(
                (
                    file_id,
                    record_no,
                    member,
                    *(parsers[name](record.get(name)) for name in SUPPLY_HEADERS),
                )
            )
    return rows


def extract_annual_supply(folder: Path) -> list[tuple]:
    amounts_by_key = defaultdict(dict)
    for (
        file_id,
        _,
        _,
        commodity,
        _,
        country,
        _,
        year,
        _,
        _,
        attribute,
        *_,
        amount,
    ) in scan_supply_archives(folder):
        if (
            None not in (commodity, country, year, amount)
            and year >= 2015
            and attribute in (28, 140, 88, 176)
        ):
            amounts_by_key[file_id, country, commodity, year][attribute] = amount
    rows = []
    for key, amounts in amounts_by_key.items():
        share = (
            float(np.round(amounts[140] / amounts[28] * 100, 2))
            if amounts.get(28) and 140 in amounts
            else None
        )
        rows.append((*key, *map(amounts.get, (28, 140, 88, 176)), share))
    return rows


def load_annual_supply(folder: Path) -> list[tuple]:
    table = {row[:2]: (*row, None) for row in _get_sql_rows("supply_years", folder)}
    markets = group_by_key(
        ((row[3], row[4], row[0]) for row in read_rows(folder, "markets")), 2
    )
    for file_id, country, commodity, year, *values in sorted(
        extract_annual_supply(folder), key=lambda row: row[0]
    ):
        table |= {
            (market, year): (market, year, *values, file_id)
            for (market,) in markets[country, commodity]
        }
    return list(table.values())


def run_extract_only(folder: Path) -> list[tuple]:
    loads = {
        "raw_prices": (load_oil_prices(folder), extract_oil_prices(folder)),
        "raw_closes": (_get_sql_rows("load_daily_quotes", folder), []),
        "raw_supply": (load_annual_supply(folder), []),
        "raw_index": (
            _get_sql_rows("load_oil_index", folder),
            _get_sql_rows("extract_oil_index", folder),
        ),
    }
    rows = []
    for name, (loaded, extracted) in loads.items():
        initial_count = len(read_rows(folder, name))
        written = sum(row[-1] is not None for row in loaded)
        rejected = sum(
            len({row[2] for row in batch}) < len(batch)
            for batch in group_by_key(extracted, 1).values()
        )
        inserted = len(loaded) - initial_count
        status = "loaded" if written else "skipped"
        rows.append(
            (
                name,
                initial_count,
                inserted,
                written - inserted,
                len(loaded),
                rejected,
                status,
            )
        )
    return rows


def price_driver_regression(folder: Path) -> list[tuple]:
    rows = []
    for (market,), months in group_by_key(
        _get_sql_rows("gas_oil_months", folder), 1
    ).items():
        points = np.array(
            [
                (palm, gasoil, soy)
                for _, palm, soy, *_, gasoil in months
                if soy is not None
            ]
        )
        if len(points) < 36:
            continue
        if (
            not np.ptp(points, axis=0).all()
            or np.corrcoef(points.T)[1, 2] ** 2 > 0.999999
        ):
            rows.append((market, len(points), None, None, None, None))
        else:
            coefficients, (sse,), *_ = np.linalg.lstsq(
                np.c_[np.ones(len(points)), points[:, 1:]], points[:, 0]
            )
            rows.append(
                (
                    market,
                    len(points),
                    *coefficients,
                    1 - sse / (points[:, 0].var() * len(points)),
                )
            )
    return rows


def price_forecast(folder: Path) -> list[tuple]:
    def apply_exponential_smoothing(
        values: list[float], alpha: float
    ) -> tuple[float, float, float]:
        level, sse = values[0], 0.0
        for value in values[1:]:
            sse += (value - level) ** 2
            level += alpha * (value - level)
        return sse, alpha, level

    rows = []
    for (market,), months in group_by_key(_get_sql_rows("prices", folder), 1).items():
        for column_index, name in enumerate(OIL_PRICE_COLUMNS, 1):
            series = sorted(
                (row[0], row[column_index])
                for row in months
                if row[column_index] is not None
            )
            if len(series) >= 36:
                last_month, values = series[-1][0], [value for _, value in series]
                sse, alpha, level = min(
                    apply_exponential_smoothing(values, tenths / 10)
                    for tenths in range(1, 11)
                )
                next_month = date(
                    last_month.year + last_month.month // 12,
                    last_month.month % 12 + 1,
                    1,
                )
                rows.append(
                    (
                        market,
                        name,
                        next_month,
                        alpha,
                        level,
                        math.sqrt(sse / (len(values) - 1)),
                    )
                )
    return rows


def bad_tick_clipping(folder: Path) -> list[tuple]:
    current_closes = _get_sql_rows("current_closes", folder)
    closes = (
        (venue, ticker, day.year, day, close)
        for venue, ticker, day, close, *_ in current_closes
    )
    rows = []
    for (venue, ticker, _), remaining in group_by_key(closes, 3).items():
        for pass_no in range(1, len(remaining)):
            values = [close for _, close in remaining]
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            outliers = [
                (day, close)
                for day, close in remaining
                if abs(close - mean) > 4 * stddev
            ]
            if not outliers:
                break
            rows += [
                (venue, ticker, day, close, pass_no, (close - mean) / stddev)
                for day, close in outliers
            ]
            remaining = [row for row in remaining if row not in outliers]
    return rows


def compute_routes(edges: Iterable[tuple]) -> list[tuple]:
    """Run Floyd-Warshall on (network, origin, destination, capacity) edges to find minimum hops and widest paths."""
    rows = []
    for (network,), network_edges in group_by_key(edges, 1).items():
        direct = {
            (origin, destination): capacity
            for origin, destination, capacity in network_edges
        }
        best = {pair: (1, capacity) for pair, capacity in direct.items()}
        for via in {node for pair in direct for node in pair}:
            incoming = [
                (origin, route) for (origin, node), route in best.items() if node == via
            ]
            outgoing = [
                (destination, route)
                for (node, destination), route in best.items()
                if node == via
            ]
            for origin, (hops_in, cap_in) in incoming:
                for destination, (hops_out, cap_out) in outgoing:
                    min_hops, max_cap = best.get((origin, destination), (math.inf, 0))
                    best[origin, destination] = min(min_hops, hops_in + hops_out), max(
                        max_cap, min(cap_in, cap_out)
                    )
        rows += [
            (network, *pair, *route, direct.get(pair))
            for pair, route in best.items()
            if pair[0] != pair[1]
        ]
    return rows


def reexport_routes(folder: Path) -> list[tuple]:
    flows = _get_sql_rows("trade_exports", folder)
    return compute_routes(
        (year, seller, buyer, tonnes)
        for seller, buyer, year, _, tonnes, _, reliable in flows
        if reliable
    )
