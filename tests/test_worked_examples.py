"""Test analysis jobs on small inputs against hand-calculated results."""

from datetime import date

from oleometer.jobs import feeds, quality, signals, trade
from oleometer.settings import Settings
from tests.support.compare import assert_rows_equal
from tests.support.files import NOON, month, make_trade_json, write_tables

# With soybean oil at 1000, substitution risk is HIGH, HIGH, LOW and, after a missing month, LOW and HIGH.
PRICES = [
    (1, month(i), price, 1000.0)
    for i, price in [(0, 1000), (1, 1100), (2, 880), (4, 800), (5, 1000)]
]
SUBSTITUTION_RISK_FILTER = "column_name = 'substitution_risk'"


def test_supplier_concentration_excludes_self_trade(spark, tmp_path):
    tonnes_by_route = {(1, 9): 300, (2, 9): 100, (9, 9): 5000, (8, 8): 70}
    responses = [
        (
            i,
            reporter,
            partner,
            "X",
            "1511",
            NOON,
            make_trade_json({"period": "2020", "qty": tonnes * 1000}),
        )
        for i, ((reporter, partner), tonnes) in enumerate(tonnes_by_route.items())
    ]
    result_df = trade.trade_supplier_concentration(
        spark, write_tables(tmp_path, trade_responses=responses)
    )
    assert_rows_equal(result_df, [(9, 2020, 2, 400.0, 1, 75.0, 0.625)])


def test_frozen_quote_detection_uses_revised_closes(spark, tmp_path):
    closes = [70.0, 71.0, 71.0, 71.0, 72.0, 72.0, 72.0]
    quotes = [
        (1, 5, "BZ=F", date(2020, 1, day), close) for day, close in enumerate(closes, 1)
    ]
    data_dir = write_tables(
        tmp_path, quote_feed=[*quotes, (2, 5, "BZ=F", date(2020, 1, 5), 71.0)]
    )
    result_df = feeds.frozen_quotes(spark, data_dir, Settings(frozen_days=3))
    assert_rows_equal(
        result_df, [(5, "BZ=F", date(2020, 1, 2), date(2020, 1, 5), 4, 71.0)]
    )


def test_label_transitions_do_not_span_missing_months(spark, tmp_path):
    result_df = (
        signals.label_transitions(spark, write_tables(tmp_path, raw_prices=PRICES))
        .filter(SUBSTITUTION_RISK_FILTER)
        .drop("column_name")
    )
    assert_rows_equal(
        result_df,
        [
            ("HIGH", "HIGH", 1, 50.0),
            ("HIGH", "LOW", 1, 50.0),
            ("LOW", "HIGH", 1, 100.0),
        ],
    )


def test_backtest_horizon_uses_calendar_months(spark, tmp_path):
    result_df = signals.signal_backtest(
        spark,
        write_tables(tmp_path, raw_prices=PRICES),
        Settings(backtest_months=(1, 4)),
    )
    expected = [
        ("HIGH", 1, 2, -5.0, 50.0),
        ("HIGH", 4, 2, -14.545454545454, 0.0),
        ("LOW", 1, 1, 25.0, 100.0),
    ]
    assert_rows_equal(
        result_df.filter(SUBSTITUTION_RISK_FILTER).drop("column_name"), expected
    )


def test_subsidy_applies_only_when_palm_oil_costs_more_than_gas_oil(spark, tmp_path):
    # Gas oil costs 730, and 10,000 tonnes are blended each month under B20.
    data_dir = write_tables(
        tmp_path,
        markets=[(1, None, 7)],
        raw_prices=[(1, date(2018, 10, 1), 830.0), (1, date(2018, 11, 1), 700.0)],
        raw_closes=[
            (7, date(2018, month_number, 15), None, None, None, None, 100.0)
            for month_number in (10, 11)
        ],
        raw_supply=[(1, 2018, 500.0, 120.0)],
    )
    assert_rows_equal(
        signals.subsidy_burden(spark, data_dir),
        [(1, 2018, 2, 20_000.0, 1_000_000.0, 2_500_000.0)],
    )


def test_freshness_is_relative_to_latest_month_per_source(spark, tmp_path):
    prices = [*PRICES, (2, month(4), 900.0), (3, month(3), 900.0), (3, month(9), None)]
    data_dir = write_tables(
        tmp_path,
        markets=[(1,), (2,), (3,), (4,)],
        raw_prices=prices,
        raw_index=[(1, month(30), 1)],
    )
    result_df = (
        quality.source_freshness(spark, data_dir)
        .filter("source_name = 'prices'")
        .drop("source_name")
    )
    expected = [
        (1, month(5), 0, False),
        (2, month(4), 1, False),
        (3, month(3), 2, True),
        (4, None, None, True),
    ]
    assert_rows_equal(result_df, expected)
