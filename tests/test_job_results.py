"""Tests comparing job output with independently computed results on sample, edge-case and empty tables."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from oleometer import schemas
from oleometer.jobs import feeds, layers, signals, sql, streams
from oleometer.plans.analysis import LABEL_COLUMNS
from tests.support import brute_force
from tests.support.awkward import write_edge_case_tables
from tests.support.brute_force import group_by_key
from tests.support.compare import (
    assert_matches_statement,
    assert_rows_equal,
    collect_sorted_rows,
    run_statement,
)
from tests.support.files import read_rows, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, samples, tmp_path_factory):
    if request.param == "sample":
        return samples / "sf0.001"
    path = tmp_path_factory.mktemp(request.param)
    write_edge_case_tables(path) if request.param == "awkward" else write_tables(path)
    return path


def copy_with_replaced_tables(folder, target_dir, **replacements):
    write_tables(
        target_dir,
        **{name: read_rows(folder, name) for name in schemas.TABLE_SCHEMAS}
        | replacements
    )
    return target_dir


def test_full_refresh_matches_summary_of_loaded_tables(spark, folder, tmp_path):
    loaded_dir = copy_with_replaced_tables(
        folder,
        tmp_path,
        raw_prices=brute_force.load_oil_prices(folder),
        raw_closes=run_statement("load_daily_quotes", folder)[1],
        raw_supply=brute_force.load_annual_supply(folder),
        raw_index=run_statement("load_oil_index", folder)[1],
    )
    assert_matches_statement(
        layers.run_full_refresh(spark, str(folder)), "mart_summary", loaded_dir
    )


def test_streaming_refresh_matches_summary_of_loaded_prices(spark, folder, tmp_path):
    loaded_dir = copy_with_replaced_tables(
        folder, tmp_path, raw_prices=brute_force.load_oil_prices(folder)
    )
    assert_matches_statement(
        streams.stream_incremental_refresh(spark, str(folder)),
        "mart_summary",
        loaded_dir,
    )


def test_revision_impact_matches_master_table_diff(spark, folder, tmp_path):
    loaded_dir = copy_with_replaced_tables(
        folder, tmp_path, raw_prices=brute_force.load_oil_prices(folder)
    )
    columns, before = run_statement("all_spreads", folder)
    after = {row[:2]: row for row in run_statement("all_spreads", loaded_dir)[1]}
    changes = [
        (*row[:2], name, old, new)
        for row in before
        for name, old, new in zip(columns, row, after[row[:2]])
        if name in LABEL_COLUMNS and old != new
    ]
    assert_rows_equal(signals.revision_impact(spark, str(folder)), changes)


def compute_summary_as_of(folder, run_month, target_dir):
    """Return summary mart rows keyed by market and month, loading only downloads fetched in or before `run_month`."""
    downloads = {
        table: [
            row
            for row in read_rows(folder, table)
            if row[fetched_at_index].date().replace(day=1) <= run_month
        ]
        for table, fetched_at_index in (("price_workbooks", 2), ("quote_feed", 6))
    }
    snapshot_dir = copy_with_replaced_tables(folder, target_dir / "landed", **downloads)
    prices = brute_force.load_oil_prices(snapshot_dir)
    closes = run_statement("load_daily_quotes", snapshot_dir)[1]
    loaded_dir = copy_with_replaced_tables(
        folder, target_dir / "loaded", raw_prices=prices, raw_closes=closes
    )
    columns, rows = run_statement("mart_summary", loaded_dir)
    return {row[:2]: dict(zip(columns, row)) for row in rows}


def test_replayed_runs_match_point_in_time_runs(spark, folder, tmp_path):
    result_df = signals.replay_monthly_runs(spark, str(folder))
    final = compute_summary_as_of(folder, date.max, tmp_path)
    expected = []
    for run_month in {
        row[2].date().replace(day=1) for row in read_rows(folder, "price_workbooks")
    }:
        summary = compute_summary_as_of(folder, run_month, tmp_path)
        for key in dict(sorted(summary)).items():
            values = [summary[key][col] for col in result_df.columns[1:-2]]
            final_signal = final[key]["overall_signal"]
            expected.append(
                (run_month, *values, final_signal, final_signal != values[-1])
            )
    assert_rows_equal(result_df, expected)


def group_closes_by_ticker_year(folder):
    feed = read_rows(folder, "quote_feed")
    valid_rows = (row for row in feed if row[4] is not None and math.isfinite(row[4]))
    return group_by_key(
        (
            (ticker, day.year, close, venue, day)
            for _, venue, ticker, day, close, *_ in valid_rows
        ),
        2,
    )


def test_quartile_rank_error_is_within_one_percent(spark, folder):
    groups = group_closes_by_ticker_year(folder)
    result = collect_sorted_rows(feeds.approx_close_quartiles(spark, str(folder)))
    assert [row[:2] for row in result] == sorted(groups)
    for ticker, year, count, min_close, *quartiles, max_close in result:
        closes = np.array([close for close, *_ in groups[ticker, year]])
        assert (count, min_close, max_close) == (
            len(closes),
            closes.min(),
            closes.max(),
        )
        assert quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in closes
            assert (closes < quartile).mean() <= probability + 0.01
            assert (closes <= quartile).mean() >= probability - 0.01


def test_coverage_estimates_are_within_five_percent(spark, folder):
    groups = group_closes_by_ticker_year(folder)
    result = collect_sorted_rows(feeds.approx_feed_coverage(spark, str(folder)))
    assert [row[:2] for row in result] == sorted(groups)
    for ticker, year, count, venue_count, venue_day_count in result:
        rows = groups[ticker, year]
        assert count == len(rows)
        assert venue_count == pytest.approx(len({row[1] for row in rows}), rel=0.05)
        assert venue_day_count == pytest.approx(
            len({row[1:] for row in rows}), rel=0.05
        )


def test_regime_clustering_converges_and_covers_all_months(spark, folder):
    result_df = signals.spread_regimes(spark, str(folder))
    spreads = [
        row
        for row in run_statement("substitution_spreads", folder)[1]
        if None not in row
    ]
    assert_rows_equal(result_df.select(result_df.columns[:5]), spreads)

    clusters = group_by_key(
        ((row[5], row[6:], row[2:5]) for row in collect_sorted_rows(result_df)), 2
    )
    centroids = sorted(centroid for _, centroid in clusters)
    assert sorted(clusters) == list(enumerate(centroids, 1))
    assert len(centroids) == (4 if spreads else 0)
    for (_, centroid), points in clusters.items():
        assert math.dist(centroid, np.mean(points, axis=0)[0]) <= 1
        for (point,) in points:
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, other) for other in centroids) + 1e-3
            )


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_risk_model_meets_baselines_on_holdout_months(spark, folder):
    spreads = {
        row[:2]: row[2]
        for row in run_statement("substitution_spreads", folder)[1]
        if row[2] is not None
    }
    next_month_keys = {
        key: (key[0], (key[1] + pd.DateOffset(months=1)).date()) for key in spreads
    }
    examples = {
        key: spreads[next_key] > -50
        for key, next_key in next_month_keys.items()
        if next_key in spreads
    }
    train_labels = [
        label for (_, month), label in examples.items() if month < date(2023, 1, 1)
    ]

    result = collect_sorted_rows(signals.substitution_risk_model(spark, str(folder)))
    assert [row[:3] for row in result] == sorted(
        (*key, label) for key, label in examples.items() if key[1].year >= 2023
    )
    if result:
        labels = np.array([row[2] for row in result])
        probabilities = np.array([row[3] for row in result])
        assert ((0 <= probabilities) & (probabilities <= 1)).all()
        baseline_scores = [spreads[row[:2]] for row in result]
        assert (
            area_under_roc(labels, probabilities)
            >= area_under_roc(labels, baseline_scores) - 0.02
        )
        assert np.mean((probabilities - labels) ** 2) < np.mean(
            (np.mean(train_labels) - labels) ** 2
        )
