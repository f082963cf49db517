"""Tests for column functions with boundary values and nulls."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import add_months, lit

from oleometer.functions import dates, numbers, signals, text, units
from oleometer.functions.columns import string_literal
from oleometer.settings import Settings
from tests.support.frames import create_df, session_options


def evaluate(spark, expression, dtype, values):
    """Evaluate an expression over a column `x` containing the given values."""
    return (
        create_df(spark, f"x {dtype}", zip(values))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


CASES = {
    "zone": (
        lambda: signals.pogo_zone("x"),
        "double",
        {
            -0.01: "PROFITABLE",
            0.0: "MARGINAL",
            149.99: "MARGINAL",
            150.0: "COSTLY",
            None: "UNKNOWN",
        },
    ),
    "zone with other settings": (
        lambda: signals.pogo_zone("x", Settings(costly_spread=10), missing="COSTLY"),
        "double",
        {9.0: "MARGINAL", 10.0: "COSTLY", None: "COSTLY"},
    ),
    "cycle position": (
        lambda: signals.cycle_position("x"),
        "double",
        {
            -1.0001: "CHEAP",
            -1.0: "FAIR",
            1.0: "FAIR",
            1.0001: "EXPENSIVE",
            None: "INSUFFICIENT DATA",
        },
    ),
    "rounding comes before the label": (
        lambda: signals.cycle_position(numbers.round_half_even("x", 4)),
        "double",
        {1.00004: "FAIR", 1.00006: "EXPENSIVE"},
    ),
    "substitution risk": (
        lambda: signals.substitution_risk("x"),
        "double",
        {
            -49.99: "HIGH",
            -50.0: "MODERATE",
            -99.99: "MODERATE",
            -100.0: "LOW",
            None: "UNKNOWN",
        },
    ),
    "mandate": (
        lambda: signals.active_mandate("x"),
        "date",
        {
            date(2015, 12, 1): "Pre-B20",
            date(2016, 1, 1): "B20",
            date(2023, 1, 1): "B30",
            date(2023, 2, 1): "B35",
            date(2024, 10, 1): "B40",
        },
    ),
    "finite": (
        lambda: numbers.finite_or_null("x"),
        "double",
        {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308},
    ),
    "number": (
        lambda: numbers.parse_number("x"),
        "string",
        {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0}
        | dict.fromkeys(
            [
                "…",
                "",
                ".",
                "NaN",
                "inf",
                "1e999",
                "1,5",
                "1 5",
                "1.5d",
                "0x1p3",
                "12*",
                "١",
                None,
            ]
        ),
    ),
    "period": (
        lambda: dates.parse_period("x", "M"),
        "string",
        {"1960M01": date(1960, 1, 1), "2026M12": date(2026, 12, 1)}
        | dict.fromkeys(
            [
                "2015M13",
                "2015M00",
                "2015M1",
                "2015m01",
                "2015-01",
                "0000M01",
                "2015M01\n",
                "",
                None,
            ]
        ),
    ),
    "year": (
        lambda: dates.parse_year("x"),
        "string",
        {"0042": 42} | dict.fromkeys(["202", "2020\n", "+202", None]),
    ),
    "period text": (
        lambda: dates.format_period("x"),
        "date",
        {date(2015, 1, 31): "2015-01", None: None},
    ),
    "market year": (
        lambda: dates.market_year_start("x", 10),
        "int",
        {2015: date(2015, 10, 1), None: None},
    ),
    "inverted rate": (
        lambda: numbers.invert_rate("x"),
        "double",
        {0.25: 4.0, 0.0: None, None: None},
    ),
    "share": (
        lambda: signals.biodiesel_share(lit(15100.0), "x"),
        "double",
        {46700.0: 32.33, 0.0: None},
    ),
    "mean of columns": (
        lambda: numbers.mean_of_columns(["x", lit(1.0)]),
        "double",
        {2.0: 1.5, None: None},
    ),
    "million tonnes": (
        lambda: units.thousands_to_millions("x"),
        "decimal(10,2)",
        {
            Decimal("2.50"): Decimal("0.003"),
            Decimal("-2.50"): Decimal("-0.003"),
            Decimal("2.49"): Decimal("0.002"),
        },
    ),
    "keywords": (
        lambda: text.contains_any("x", ["Øl", "a.b"]),
        "string",
        {"PALMØL": True, "a.b": True, "axb": False, None: False},
    ),
    "codes": (
        lambda: text.map_codes("x", {28: "production"}),
        "int",
        {28: "production", 29: None, None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(spark, case):
    build_expression, dtype, expected = CASES[case]
    assert evaluate(spark, build_expression(), dtype, expected) == list(
        expected.values()
    )


def test_overall_signal_prefers_tailwind_when_inputs_conflict(spark):
    expected = [
        ("PROFITABLE", "LOW", "STRONG TAILWIND"),
        ("COSTLY", "HIGH", "STRONG HEADWIND"),
        ("COSTLY", "LOW", "MODERATE TAILWIND"),
        ("PROFITABLE", "HIGH", "MODERATE TAILWIND"),
        ("UNKNOWN", "HIGH", "MODERATE HEADWIND"),
        ("UNKNOWN", "UNKNOWN", "NEUTRAL"),
    ]
    df = create_df(spark, "zone string, risk string, signal string", expected)
    assert (
        df.withColumn("signal", signals.overall_signal("zone", "risk")).collect()
        == expected
    )


def test_month_sequence_handles_dst_gap_at_midnight(spark):
    months = dates.month_sequence("x", add_months("x", 2))
    with session_options(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        assert evaluate(spark, months, "date", [date(2017, 10, 1)]) == [
            [date(2017, m, 1) for m in (10, 11, 12)]
        ]


def generate_values_near_ties(count):
    """Generate doubles at and within 40 ULPs of rounding ties for two decimal places."""
    rng = random.Random(1)
    ties = [
        (rng.randrange(10 ** rng.randrange(1, 10)) + 0.5) / 100 * rng.choice([1, -1])
        for _ in range(count)
    ]
    return [tie + ulps * math.ulp(tie) for tie in ties for ulps in range(-40, 41)]


def test_round_half_even_matches_numpy(spark):
    values = [*generate_values_near_ties(100), -0.001]
    rounded = evaluate(spark, numbers.round_half_even("x", 2), "double", values)
    assert rounded == np.round(values, 2).tolist()
    assert math.copysign(1, rounded[-1]) == 1


def test_fixed_decimal_rounds_to_15_significant_digits_then_half_up(spark):
    values = [
        1.005,
        0.125,
        1e-30,
        99999999.99,
        -99999999.994,
        *generate_values_near_ties(200),
    ]
    expected = [
        Decimal(f"{value:.14e}").quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert expected[:2] == [Decimal("1.01"), Decimal("0.13")]
    assert evaluate(
        spark, numbers.fixed_decimal("x", 10, 2), "double", [*values, None]
    ) == [*expected, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [9999.995, -1e4, 1e300])
def test_fixed_decimal_raises_on_overflow(spark, ansi, value):
    ansi_mode = session_options(spark, {"spark.sql.ansi.enabled": ansi})
    with ansi_mode, pytest.raises(PySparkException, match="x does not fit"):
        evaluate(spark, numbers.fixed_decimal("x", 6, 2), "double", [value])


def test_string_literal_escapes_quotes_and_backslashes(spark):
    value = "it's \\' \\n \"so\""
    assert spark.range(1).selectExpr(string_literal(value)).first()[0] == value
