"""Test time-series operators on worked examples and against pandas on generated series."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oleometer.operators import timeseries
from oleometer.operators.joins import join_annual_to_spine
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.files import month
from tests.support.frames import create_df

VALUES = (
    st.none()
    | st.sampled_from([0.1, 0.0])
    | st.integers(-(10**6), 10**6).map(lambda cents: cents / 100)
)
KEYED_SERIES = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(0, 200)), VALUES, min_size=20, max_size=120
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def make_daily_series(spark, series):
    rows = [
        (key, month(0) + timedelta(day), value) for (key, day), value in series.items()
    ]
    pandas_df = pd.DataFrame(rows, columns=["key", "day", "x"]).astype(
        {"day": "datetime64[ns]", "x": float}
    )
    groups = {
        key: group.set_index("day")["x"].sort_index()
        for key, group in pandas_df.groupby("key")
    }
    return create_df(spark, "key int, day date, x double", rows).repartition(3), groups


def pandas_results_to_rows(results):
    return [
        (key, day.date(), *(None if np.isnan(value) else value for value in values))
        for key, result in results.items()
        for day, *values in pd.DataFrame(result).itertuples()
    ]


@few_examples
@given(KEYED_SERIES)
def test_resample_monthly_matches_pandas(spark, series):
    df, groups = make_daily_series(spark, series)
    rules = ["first", "last", "mean", "min", "max"]
    wide_df = df.selectExpr("key", "day", *(f"x AS {rule}" for rule in rules))
    monthly_df = timeseries.resample_monthly(
        wide_df, "day", dict(zip(rules, rules)), by=["key"]
    )
    expected = {key: values.resample("MS").agg(rules) for key, values in groups.items()}
    assert_rows_equal(
        timeseries.insert_missing_months(monthly_df, "month_date", by=["key"]),
        pandas_results_to_rows(expected),
    )


@few_examples
@given(KEYED_SERIES)
def test_forward_fill_matches_pandas(spark, series):
    df, groups = make_daily_series(spark, series)
    expected = {key: values.ffill() for key, values in groups.items()}
    assert_rows_equal(
        timeseries.forward_fill(df, "day", ["x"], by=["key"]),
        pandas_results_to_rows(expected),
    )


@pytest.mark.parametrize("length", [2, 7, 10, 36])
def test_rolling_stats_are_numerically_stable_and_null_when_window_contains_null(
    spark, length
):
    values = 1e6 + np.random.default_rng(length).normal(size=120)
    values[50] = np.nan
    df = create_df(
        spark,
        "t int, x double",
        [(t, None if np.isnan(x) else x) for t, x in enumerate(values)],
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.r_[[np.nan] * (length - 1), values], length
    )
    expected = [
        (t, None, None) if np.isnan(w).any() else (t, w.mean(), w.std(ddof=1))
        for t, w in enumerate(windows)
    ]
    assert_rows_equal(
        timeseries.with_rolling_zscore(df, "t", "x", length).select(
            "t", "rolling_mean", "rolling_std"
        ),
        expected,
    )


def test_zscore_starts_at_36th_row_regardless_of_date_gaps(spark):
    df = create_df(spark, "t date, x double", [(month(i * i), i) for i in range(1, 37)])
    zscore_df = timeseries.with_rolling_zscore(df, "t", "x", 36, places=3)
    assert [zscore for _, zscore in collect_sorted_rows(zscore_df, "t", "zscore")] == [
        None
    ] * 35 + [1.661]


def test_constant_window_has_zero_stddev_and_null_zscore(spark):
    df = create_df(spark, "t int, x double", enumerate([1e9, *[0.1] * 36]))
    zscore_df = timeseries.with_rolling_zscore(df, "t", "x", 36)
    assert collect_sorted_rows(zscore_df.where("t = 36"), "rolling_std", "zscore") == [
        (0, None)
    ]


def test_unknown_resampling_rule_raises_with_rule_name(spark):
    with pytest.raises(ValueError, match="median"):
        timeseries.resample_monthly(
            create_df(spark, "t date, x double", []), "t", {"x": "median"}
        )


def test_rebase_requires_nonzero_base_in_same_series(spark):
    rows = [
        (1, month(0), 4.0),
        (1, month(1), 5.0),
        (2, month(1), 5.0),
        (3, month(0), 0.0),
        (3, month(1), 5.0),
    ]
    rebased_df = timeseries.rebase(
        create_df(spark, "key int, t date, x double", rows),
        "t",
        {"x": "index"},
        month(0),
        ["key"],
    )
    assert [row[-1] for row in collect_sorted_rows(rebased_df)] == [
        100,
        125,
        None,
        None,
        None,
    ]


def test_find_missing_months_returns_only_gaps_within_each_series(spark):
    df = create_df(
        spark,
        "key int, t date",
        [(1, date(2015, 11, 30)), (1, date(2016, 2, 1)), (2, month(0))],
    )
    assert collect_sorted_rows(timeseries.missing_months(df, "t", ["key"])) == [
        (1, month(11)),
        (1, month(12)),
    ]


def test_upsample_monthly_forward_fills_whole_rows_and_ends_at_last_observation(spark):
    df = create_df(
        spark,
        "t date, x int",
        [(month(9 + 12 * i), None if i == 1 else i) for i in range(12)],
    )
    monthly_rows = collect_sorted_rows(timeseries.upsample_monthly(df, "t"))
    assert [t for t, _ in monthly_rows] == [month(9 + i) for i in range(133)]
    assert [x for _, x in monthly_rows[:25]] == [0] * 12 + [None] * 12 + [2]


@pytest.mark.parametrize("by", [[], ["key"]])
def test_annual_join_requires_start_month_in_spine_and_forward_fills_nulls(spark, by):
    spine_df = create_df(
        spark, "key int, t date", [(1, month(i)) for i in range(40) if i != 21]
    ).select(*by, "t")
    annual_df = create_df(
        spark, "key int, year int, x int", [(1, 2015, 5), (1, 2016, 6), (1, 2017, None)]
    )
    filled_df = join_annual_to_spine(
        spine_df, annual_df.select(*by, "year", "x"), "t", "year", 10, by
    )
    assert [row[-2:] for row in collect_sorted_rows(filled_df)] == [
        (None, None)
    ] * 9 + [(2015, 5)] * 23 + [(2017, 5)] * 7
