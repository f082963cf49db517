"""Generate a small dataset covering the edge cases that each table's constraints allow.

All data is synthetic, including the deliberately corrupted files.
"""

import json
import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

from oleometer.plans.archives import SUPPLY_HEADERS, SUPPLY_MEMBER
from oleometer.settings import TICKERS
from tests.support.files import (
    NOON,
    make_index_csv,
    month,
    make_price_workbook,
    make_supply_csv,
    make_trade_json,
    write_tables,
    make_zip,
)

HUGE_ID = 2**62 + 1
MISSING_VALUES = [None, nan, inf, -inf]
PALM_OIL_CODE = 4243000
TYPICAL_CLOSE_PRICES = dict(
    zip(TICKERS.values(), (0.25, 7e-5, 0.013, 0.15, 80.0, 11.0))
)


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    write_tables(
        folder,
        markets=_make_markets(),
        raw_prices=_make_prices(rng),
        raw_closes=_make_closes(rng),
        raw_supply=_make_supply(rng),
        raw_index=_make_index(rng),
        quote_feed=_make_quotes(rng),
        supply_estimates=_make_estimates(rng),
        price_workbooks=_make_workbooks(),
        supply_archives=_make_archives(),
        index_files=_make_index_files(),
        trade_responses=_make_responses(rng),
        area_lists=_make_area_lists(),
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float = 0.08
) -> float | None:
    return (
        rng.choice([*MISSING_VALUES, 0.0, -0.0, -value])
        if rng.random() < probability
        else value
    )


def _make_markets() -> list[tuple]:
    notes = [
        (month(1), "cpo_price", 701.0),
        (month(1), "cpo_price", 701.0),
        (month(1), "cpo_price", 701.5),
        (month(1), "pogo_zone", 1.0),
        (month(1), "CPO_PRICE", 700.0),
        (month(1), "cpo_zscore", 0.0),
        (month(1), "soyoil_price", nan),
        (date(2015, 2, 2), "cpo_price", 700.0),
        (None, None, None),
        None,
    ]
    return [
        (1, ' Padded, "quoted" ', 1, "ID", PALM_OIL_CODE, 1, []),
        (2, None, 1, "ID", PALM_OIL_CODE, 1, notes),
        (3, "No base month", 2, "id", PALM_OIL_CODE, 2, None),
        (4, "No venue", None, None, None, None, None),
        (-5, "Venue without quotes", 99, "MY", PALM_OIL_CODE, 77, None),
        (HUGE_ID, "Ünïcode", HUGE_ID, "MY", None, 3, None),
        (8, "No prices", 1, "MY", PALM_OIL_CODE, 1, notes[:1]),
    ]


def _make_prices(rng: random.Random) -> list[tuple]:
    rows = [
        (9, month(9), 1.005, 2.675, -0.125, 0.0),
        (10, month(3), nan, None, inf, -inf),
    ]
    # The palm oil price is constant for years, with spreads exactly on the label thresholds.
    rows += [
        (
            2,
            month(offset),
            700.0 + (offset > 50) * offset,
            750.0 + 50 * (offset % 2),
            700.1,
            700.1,
        )
        for offset in range(70)
    ]
    for market in (1, 3, 4, -5, 6, HUGE_ID):
        palm_price, discount = 700.0, 60.0
        for offset in range(-2, 125):
            palm_price = max(300.0, palm_price + rng.gauss(0, 30))
            discount = 60 + 0.8 * (discount - 60) + rng.gauss(0, 20)
            other_prices = [
                _maybe_corrupt(rng, round(palm_price + spread, 3), 0.03)
                for spread in (discount, rng.uniform(0, 300), 120.0)
            ]
            if offset != 21 and rng.random() > 0.03:
                rows.append(
                    (
                        market,
                        month(offset),
                        _maybe_corrupt(rng, round(palm_price, 3), 0.01),
                        *other_prices,
                    )
                )
    return rows


def _make_closes(rng: random.Random) -> list[tuple]:
    rows = [
        (5, date(2015, 1, 31), *MISSING_VALUES, None, None),
        (6, date(2015, 1, 2), 4.3, 14000.0, 0.0, 0.15, -3.75, 9.0),
    ]
    for venue, start_offset in ((1, -1), (2, 3), (HUGE_ID, 0)):
        for offset in range(start_offset, 120):
            for day in rng.sample(range(28), 0 if offset % 17 == 16 else 3):
                base_prices = TYPICAL_CLOSE_PRICES.values()
                closes = [
                    _maybe_corrupt(
                        rng, price * rng.uniform(0.8, 1.2), 0.08 * (offset > 0)
                    )
                    for price in base_prices
                ]
                rows.append((venue, month(offset) + timedelta(day), *closes))
    return rows


def _make_supply(rng: random.Random) -> list[tuple]:
    return [
        (
            market,
            year,
            *(
                _maybe_corrupt(rng, quantity * rng.choice([1, 1, 1.25, 1.5005]), 0.2)
                for quantity in (800.0, 101, 500, 60)
            ),
        )
        for market in (1, 2, 3, -5, 8, 9, HUGE_ID)
        for year in range(2013, 2027)
        if rng.random() > 0.15
    ]


def _make_index(rng: random.Random) -> list[tuple]:
    random_rows = [
        (
            market,
            month(offset),
            (
                rng.choice([nan, inf])
                if offset % 31 == 5
                else round(rng.uniform(60, 200), 1)
            ),
        )
        for market in (1, 2, 8, 10, HUGE_ID)
        for offset in range(130)
        if rng.random() > 0.05
    ]
    return [*random_rows, *((3, month(offset), 0.1) for offset in range(40))]


def _make_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    tickers = [
        *TICKERS.values(),
        "bz=f",
        "ZS=F ",
        "",
        'É,"=X',
        "\U0001f334=F",
        "￿=F",
        "FLAT=F",
    ]
    for fetch_index in range(12):
        venue = (1, 7, HUGE_ID)[fetch_index % 3]
        fetched_at = NOON - timedelta(days=rng.randrange(3950, 4050), hours=12)
        start_date = date(2014, 12, 10) + timedelta(rng.randrange(30))
        for ticker in tickers[: 13 if fetch_index < 6 else 4]:
            for day in range(
                0, 75 if fetch_index < 6 else 200, 1 if fetch_index < 6 else 67
            ):
                close = TYPICAL_CLOSE_PRICES.get(ticker, 50) * (
                    1 + rng.randrange(4) / 150
                )
                close = 0.1 if ticker == "FLAT=F" else _maybe_corrupt(rng, close, 0.04)
                close = (
                    {40: 5000.0, 41: 400.0}.get(day, close)
                    if ticker == "BZ=F"
                    else close
                )
                row = (
                    fetch_index * 2**58 - 5,
                    venue,
                    ticker,
                    start_date + timedelta(day),
                    close,
                    day or None,
                    fetched_at,
                )
                rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_estimates(rng: random.Random) -> list[tuple]:
    attribute_ids = [
        4,
        20,
        28,
        28,
        57,
        86,
        88,
        88,
        125,
        140,
        140,
        149,
        161,
        176,
        178,
        None,
    ]
    return [
        (
            line_id,
            rng.choice([PALM_OIL_CODE, PALM_OIL_CODE, 7, None]),
            rng.choice(["Oil, Palm", "OIL, PALM ", "", None]),
            rng.choice(["ID", "ID", "id", "", None]),
            rng.choice(["Napalmia", None]),
            rng.choice([2014, 2015, 2016, 2017, 2018, 2020, None]),
            2025,
            1,
            rng.choice(attribute_ids),
            rng.choice(["Output", None]),
            8,
            "(1000 MT)",
            _maybe_corrupt(rng, float(rng.randrange(1, 6)), 0.2),
        )
        for line_id in rng.sample(range(-(10**15), 10**15), 3000)
    ]


def _make_workbooks() -> list[tuple]:
    reordered_headers = [None, "Canola seed", "Rapeseed oil", "Palm oil", "Palm oil"]
    reordered_headers += [*[None] * 22, "Soybean oil", "Sunflower oil"]
    dirty_rows = [
        ["2014M12", 1, 2, 3, 4],
        ["2018M01", " 1200.5 ", "1e3", "…", "NaN"],
        ["2018M02", "12*", "1,5", "0x10", "1.5d"],
        ["2018M03", None, None, None, -0.0],
        [],
        ["2018M13", 1, 2, 3, 4],
        ["2018M4", 1, 2, 3, 4],
        [" 2018M05", 1, 2, 3, 4],
        ["2018M06\n", 1, 2, 3, 4],
        [201807, 1, 2, 3, 4],
        ["2016M10", 650, "Infinity", "1e999", ""],
        ["Source: none"],
    ]
    files = [
        (10, 1, make_price_workbook(dirty_rows)),
        (
            9,
            1,
            make_price_workbook(
                [["2018M01", 1, 1, 1, 1], ["2030M01", 900, 910, 920, 930]]
            ),
        ),
        (
            11,
            1,
            make_price_workbook(
                [
                    ["2019M01", 5, 5, 5, 5],
                    ["2019M02", 6, 6, 6, 6],
                    ["2019M02", 6, 6, 6, 6],
                ]
            ),
        ),
        (
            12,
            8,
            make_price_workbook(
                [["2020M01", 7, 4, 1, 9, *[None] * 22, 2, 3], ["2020M01"]],
                reordered_headers,
            ),
        ),
        (HUGE_ID, HUGE_ID, make_price_workbook([["2019M06", 2500, 100, 100, 100]])),
        (
            14,
            2,
            make_price_workbook(
                dirty_rows, ["Palm oil", "Palm Oil", "Soybean oil ", "Sunflower oil", 5]
            ),
        ),
        (15, 2, make_price_workbook(dirty_rows, [])),
        (16, 2, make_price_workbook(dirty_rows, sheet="monthly prices")),
        (17, 2, make_price_workbook([])),
        (18, 2, make_price_workbook(dirty_rows)[:-40]),
        (19, 2, make_zip({"readme.txt": "no workbook"})),
        (20, 2, b""),
        (21, 2, None),
    ]
    return [
        (file_id, market, NOON, "prices.xlsx", content)
        for file_id, market, content in files
    ]


def _make_archives() -> list[tuple]:
    dirty_rows = [
        ("ID", f"0{PALM_OIL_CODE}", 2016, "028", "10"),
        ("ID", PALM_OIL_CODE, 2016, 28, "12.5"),
        ("ID", PALM_OIL_CODE, 2016, 28, ""),
        ("ID", PALM_OIL_CODE, 2016, 28, "NaN"),
        ("ID", PALM_OIL_CODE, 2016, 140, " 1 "),
        ("ID", PALM_OIL_CODE, 2030, 28, "0"),
        ("ID", PALM_OIL_CODE, 2030, 140, "3"),
        ("ID", PALM_OIL_CODE, 2014, 28, "1"),
        ("ID", PALM_OIL_CODE, "2017.0", 28, "1"),
        ("ID", PALM_OIL_CODE, 2018, 125, "1"),
        ("ID", 10**12, 2018, 28, "1"),
        ("", PALM_OIL_CODE, 2018, 28, "1"),
        ("NA", PALM_OIL_CODE, 2018, 88, "-1e2"),
        ("MY", PALM_OIL_CODE, 2018, 88, "5"),
    ]
    update_csv = make_supply_csv(
        [("MY", PALM_OIL_CODE, 2018, 176, "6")], list(SUPPLY_HEADERS)[::-1]
    )
    files = [
        (
            1,
            make_zip(
                {
                    "a.csv": update_csv,
                    SUPPLY_MEMBER: make_supply_csv(dirty_rows)
                    + f"\r\n\n{PALM_OIL_CODE},short\n",
                }
            ),
        ),
        (
            2,
            make_zip(
                {
                    "readme.txt": "",
                    "z.csv": "﻿" + update_csv,
                    "a.csv": make_supply_csv(dirty_rows),
                }
            ),
        ),
        (
            3,
            make_zip(
                {SUPPLY_MEMBER: make_supply_csv(dirty_rows).replace("Value", "Amount")}
            ),
        ),
        (
            4,
            make_zip(
                {SUPPLY_MEMBER: make_supply_csv(dirty_rows * 200).encode() + b"\xff"}
            ),
        ),
        (5, make_zip({SUPPLY_MEMBER: ""})),
        (6, make_zip({"DATA.CSV": update_csv})),
        (7, make_zip({SUPPLY_MEMBER: update_csv})[:-9]),
        (8, None),
    ]
    return [(file_id, NOON, "supply.zip", content) for file_id, content in files]


def _make_index_files() -> list[tuple]:
    dirty_lines = [
        "2014-12,1,2,3,4,5",
        '"2015-02",1,"late, see ""note""",3,4," 84.7 ",,,',
        "",
        ",,,,,,beyond",
        "2015-03,1,2",
        '2015-04,1,2,3,4,"84,7"',
        "2015-05,NaN,inf,1e999,1d,1e2",
        "2015-13,1,2,3,4,5",
        "2015-6,1,2,3,4,5",
        '"",,,,,""',
        " ",
        "2031-01,,,,,-.5",
        "# A note \\",
    ]
    files = [
        (5, 1, make_index_csv(*dirty_lines, end="\r\n")),
        (4, 1, make_index_csv("2015-02,,,,,1", "2015-04,,,,,2", "")),
        (6, 1, make_index_csv("2016-01,,,,,1", "2016-02,,,,,2", "2016-02,,,,,2")),
        (7, 77, make_index_csv(*dirty_lines)),
        (
            8,
            2,
            "<html>\n<head></head>\n<body>\n<h1>Busy</h1>\nTry again, later\n</body>",
        ),
        (9, 2, make_index_csv()),
        (10, 2, ""),
        (11, 2, None),
    ]
    return [
        (file_id, market, NOON, "index.csv", text) for file_id, market, text in files
    ]


def _make_responses(rng: random.Random) -> list[tuple]:
    valid_json = make_trade_json({"period": "2020", "qty": 9e12, "fobvalue": 1})
    payloads = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"data": null}',
        make_trade_json(),
        make_trade_json(None),
        valid_json[:-1],
        valid_json[:-14],
    ]
    payloads += [
        valid_json + " trailing",
        valid_json.replace('"', "'"),
        valid_json.replace("data", "Data"),
    ]
    payloads += [make_trade_json(None, {}, {"QTY": 1})]
    payloads += [
        make_trade_json(
            *({"period": "2019", "qty": qty} for qty in (8500, 1722560000, 1722568000))
        )
    ]
    payloads += [
        json.dumps(
            {"data": [{"period": "2019", "qty": 5e8, "extra": {"data": [1]}}] * 2},
            indent=2,
        )
    ]
    rows = [
        (response_id, 1, 2, "X", "1511", NOON, payload)
        for response_id, payload in enumerate(payloads)
    ]
    for response_id in range(100, 400):
        records = [
            {
                "period": rng.choice(
                    [
                        "2019",
                        "2019",
                        "2020",
                        "2020",
                        "2020 ",
                        "20201",
                        "2020\n",
                        "",
                        None,
                    ]
                ),
                "cmdCode": "151110",
                "qty": rng.choice([None, 0, -1, 499999999.9, 5e8, 6e8, 6e8, 7e8, 2e9]),
                "fobvalue": rng.choice([None, 0, 4e8, 5e8]),
                "cifvalue": rng.choice([None, 6e8]),
                "isAggregate": rng.choice([None, True, False]),
            }
            for _ in range(rng.randrange(4))
        ]
        area_codes = rng.randrange(1, 9), rng.randrange(1, 9)
        request = (
            *area_codes,
            rng.choice("XXXMMx"),
            rng.choice(["1511", "1511", "1507"]),
        )
        rows.append((response_id, *request, NOON, make_trade_json(*records)))
    rng.shuffle(rows)
    return rows


def _make_area_lists() -> list[tuple]:
    areas = [
        (1, "VELMORA"),
        (1, "VELMORA"),
        (2, "tessany (former)"),
        (2, "Zed"),
        (2, None),
        (3, None),
    ]
    areas += [(None, "Quorin"), (4, "Ørquorin"), (99, "Quorin")]
    return [
        (
            "reporters",
            json.dumps(
                {
                    "results": [
                        {"reporterCode": code, "reporterDesc": name}
                        for code, name in areas
                    ]
                }
            ),
        ),
        (
            "partners",
            json.dumps(
                {
                    "results": [
                        {"PartnerCode": code, "PartnerDesc": name}
                        for code, name in areas
                    ]
                }
            ),
        ),
        (
            "Partners",
            json.dumps({"results": [{"PartnerCode": 5, "PartnerDesc": "Velmora"}]}),
        ),
    ]
