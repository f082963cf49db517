"""Unit tests for the DataFrame operators, using small example inputs."""

import math
from datetime import timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from oleometer.operators import deduplicate, quality, reshape, selection, statistics
from oleometer.operators.clustering import fit_centroids
from oleometer.operators.correlation import correlate_members
from oleometer.operators.joins import salted_join, skew_safe_lookup_join
from oleometer.operators.merge import OUTCOME, merge
from oleometer.operators.outliers import clip_outliers
from oleometer.operators.routes import find_widest_paths
from oleometer.operators.sequences import (
    apply_to_ordered_groups,
    sort_with_row_number,
    with_lag_and_lead,
)
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.files import month
from tests.support.frames import create_df, session_options

BATCHES = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 9))


def test_select_renamed_reports_all_missing_columns(spark):
    df = create_df(spark, "`Palm oil` int, other int", [(1, 2)])
    assert selection.select_renamed(df, {"Palm oil": "cpo"}).columns == ["cpo"]
    with pytest.raises(selection.MissingColumnsError, match="period, Soybean oil"):
        selection.select_renamed(
            df, {"Palm oil": "cpo", "Soybean oil": "soy"}, keep=["period"]
        )


def test_filter_by_period_bounds_are_inclusive(spark):
    years_df = spark.range(2014, 2019)
    assert collect_sorted_rows(
        selection.filter_by_period(years_df, "id", 2015, 2016)
    ) == [(2015,), (2016,)]
    assert collect_sorted_rows(selection.filter_by_period(years_df, "id", 2018)) == [
        (2018,)
    ]


def test_keep_latest_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "k int, a int, b int, version int",
        [(1, 1, 1, 1), (1, None, 2, 2), (1, None, 2, 2)],
    )
    assert collect_sorted_rows(deduplicate.keep_latest(df, ["k"], "version")) == [
        (1, None, 2, 2)
    ]


def test_selects_top_rows_per_group_including_null_keys(spark):
    df = create_df(
        spark, "k int, x int", [(None, 1), (None, 2), (1, 3), (1, 4), (1, 5)]
    )
    assert collect_sorted_rows(deduplicate.keep_first(df, ["k"], ["x"])) == [
        (None, 1),
        (1, 3),
    ]
    assert collect_sorted_rows(
        deduplicate.top_n_per_group(df, [], [desc("x")], 2, "place")
    ) == [(1, 4, 2), (1, 5, 1)]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(BATCHES, min_size=2, max_size=4), st.randoms())
def test_versioned_merge_is_order_independent_and_idempotent(spark, batches, rng):
    ddl = "k int, x int, version int"
    versioned = [
        [(key, value, version) for key, value in batch.items()]
        for version, batch in enumerate(batches)
    ]
    latest_by_key = {row[0]: row for batch in versioned for row in batch}
    target_df = create_df(spark, ddl, [])
    for batch in [*rng.sample(versioned, len(versioned)), rng.choice(versioned)]:
        target_df = merge(
            target_df, create_df(spark, ddl, batch), ["k"], version="version"
        ).drop(OUTCOME)
    assert_rows_equal(target_df, latest_by_key.values())


def test_pivot_keeps_last_non_null_value_regardless_of_batching(spark):
    def pivot(batch_df):
        return reshape.pivot_latest(
            batch_df, ["k"], "code", "x", "line", {"a": "it's", "b": "b"}
        )

    rows = [
        (1, "it's", 10, 1),
        (1, "it's", 12, 2),
        (1, "it's", None, 3),
        (1, "other", 9, 4),
    ]
    df = create_df(spark, "k int, code string, x int, line int", rows)
    partial_pivots = pivot(df.filter("line > 1")), pivot(df.filter("line = 1"))
    combined_df = reshape.combine_pivots(
        partial_pivots[0].union(partial_pivots[1]), ["k"], ["a", "b"]
    )
    assert (
        collect_sorted_rows(pivot(df))
        == collect_sorted_rows(combined_df)
        == [(1, 12, 2, None, None)]
    )


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    fact_df = create_df(spark, "k int", [(1,), (None,)])
    lookup_df = create_df(spark, "k bigint, x int", [(1, 5), (2**40, 6)])
    assert collect_sorted_rows(skew_safe_lookup_join(fact_df, lookup_df, ["k"])) == [
        (None, None),
        (1, 5),
    ]


def test_salted_join_matches_inner_join(spark):
    fact_df = spark.range(300).selectExpr(
        "id", "nullif(if(id < 200, 0, id % 7), 3) AS k"
    )
    lookup_df = spark.range(15).selectExpr("nullif(id % 5, 4) AS k", "id AS x")
    assert collect_sorted_rows(
        salted_join(fact_df, lookup_df, ["k"], "id", salts=8)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "k"))


def test_quartiles_are_interpolated(spark):
    df = create_df(
        spark,
        "x double, y double",
        [(3, None), (0, None), (None, None), (2, None), (1, None)],
    )
    expected = [
        ("x", 4, 1.5, math.sqrt(5 / 3), 0, 0.75, 1.5, 2.25, 3),
        ("y", 0, *[None] * 7),
    ]
    assert_rows_equal(statistics.describe_columns(df, ["x", "y"]), expected)


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    df = create_df(
        spark,
        "y double, a double, b double",
        [(1, 2, 0.1), (2, 4, 0.1), (3, None, 0.1), (None, 0, 7)],
    )
    assert_rows_equal(
        statistics.correlate(df.repartition(3), "y", ["a", "b"]),
        [("a", 2, 1.0), ("b", 3, None)],
    )


def test_ols_recovers_coefficients_unless_predictors_are_collinear(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS k", "double(id) AS u", "double(if(id % 2 = 0, id * id, 3 * id)) AS v"
    )
    fits_df = statistics.fit_two_predictor_ols(
        df.selectExpr("*", "5 + 2 * u - v AS y"), "y", {"u": "du", "v": "dv"}, by=["k"]
    )
    assert_rows_equal(
        fits_df, [(0, 20, 5.0, 2.0, -1.0, 1.0), (1, 20, None, None, None, None)]
    )


def test_each_quality_check_detects_its_violations(spark):
    rows = [
        (1, 1, "ok"),
        (1, 1, "OK"),
        (1, 1, "OK"),
        (2, 1, "bad"),
        (2, None, None),
        (2, None, "ok"),
    ]
    df = create_df(spark, "k int, t int, label string", rows)
    checks = [
        quality.unique("t", ["k"]),
        quality.not_null("t"),
        quality.accepted_values("label", ["ok"]),
    ]
    results_df = quality.run_checks(
        {"faulty": df, "sound": df.limit(1)}, {"faulty": checks, "sound": checks}
    )
    assert collect_sorted_rows(results_df) == [
        ("faulty", "label", "accepted_values", 2, "warn", False),
        ("faulty", "t", "not_null", 2, "error", False),
        ("faulty", "t", "unique", 1, "error", False),
        ("sound", "label", "accepted_values", 0, "warn", True),
        ("sound", "t", "not_null", 0, "error", True),
        ("sound", "t", "unique", 0, "error", True),
    ]


def test_row_count_check_detects_dropped_and_duplicated_rows(spark):
    tables = {
        "lost": spark.range(0),
        "whole": spark.range(2),
        "repeated": spark.range(3),
    }
    expected = [("lost", 0, 2, False), ("repeated", 3, 2, False), ("whole", 2, 2, True)]
    assert (
        collect_sorted_rows(quality.check_row_counts(tables, spark.range(2)))
        == expected
    )


def test_splitting_large_group_preserves_window_results(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS k", "xxhash64(id) AS t", "nullif(id % 4, 0) AS x"
    )
    boundary_counts = []

    def add_lag_and_lead(subset_df, boundaries):
        boundary_counts.append(len(boundaries))
        return with_lag_and_lead(
            subset_df,
            ["k"],
            "t",
            boundaries,
            previous={"x": "before"},
            following={"x": "after"},
        )

    assert collect_sorted_rows(
        apply_to_ordered_groups(df, ["k"], "t", add_lag_and_lead, small_group_rows=20)
    ) == collect_sorted_rows(add_lag_and_lead(df, []))
    assert boundary_counts == [0, 15, 0]


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = spark.range(1000).selectExpr("id < 700 AS hot", "id")
        sorted_df = sort_with_row_number(df, ["hot", desc("id")], "place")
    assert sorted_df.rdd.getNumPartitions() > 1
    assert [(row.place, row.id) for row in sorted_df.collect()] == list(
        enumerate(range(999, -1, -1), 1)
    )


@pytest.mark.parametrize("series_per_tile", [3, 100])
def test_each_pair_is_correlated_once_regardless_of_tile_size(spark, series_per_tile):
    rng = np.random.default_rng(3)
    series = {
        f"s{i}": {day: 1e6 + rng.normal() for day in range(30) if rng.random() < 0.7}
        for i in range(10)
    }
    series["flat but for a day that no other has"] = dict.fromkeys(range(30), 0.1) | {
        99: 1e9
    }
    series["wild on a day that no other has"] = series["s1"] | {98: 1e12}
    expected = []
    for a, b in combinations(sorted(series), 2):
        overlap = np.array(
            [
                (value, series[b][day])
                for day, value in series[a].items()
                if day in series[b]
            ]
        )
        if len(overlap) >= 14:
            expected.append(
                (
                    1,
                    a,
                    b,
                    len(overlap),
                    np.corrcoef(overlap.T)[0, 1] if np.ptp(overlap, 0).all() else None,
                )
            )
    observations = [
        (1, name, month(0) + timedelta(day), x)
        for name, values_by_day in series.items()
        for day, x in values_by_day.items()
    ]
    observations = create_df(
        spark,
        "g int, name string, t date, x double",
        [*observations, (2, "alone", month(0), 1.0)],
    )
    assert_rows_equal(
        correlate_members(observations, "g", "name", "t", "x", 14, series_per_tile),
        expected,
    )


def test_clipping_detects_outlier_masked_by_larger_outlier(spark):
    df = create_df(
        spark,
        "k int, x double",
        [(1, x) for x in [1, 2] * 30 + [30, 1e6]] + [(2, 0.1)] * 40 + [(3, 5)],
    )
    assert collect_sorted_rows(clip_outliers(df, "x", 4, ["k"]), "x", "round_no") == [
        (30, 2),
        (1e6, 1),
    ]


def test_widest_paths_match_floyd_warshall(spark):
    rng = np.random.default_rng(5)
    edges = [
        (1, a, b, float(rng.integers(1, 9)))
        for a, b in permutations(range(12), 2)
        if rng.random() < 0.2
    ]
    edges += [
        (2, 1, 2, 9.0),
        (2, 2, 3, 8.0),
        (2, 1, 3, 1.0),
        (2, 3, 1, 5.0),
        (3, -7, 7, 1.0),
    ]
    expected = brute_force.compute_routes(edges)
    assert (2, 1, 3, 1, 8.0, 1.0) in expected
    edges_df = create_df(
        spark, "network int, origin int, destination int, width double", edges
    )
    assert_rows_equal(find_widest_paths(edges_df), expected)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_each_become_a_centroid(spark, distinct):
    points = [(-1e6, 0.1), (0.1, 0.1), (0.1, 0.1001), (0.1001, 0.1)][:distinct]
    assert (
        fit_centroids(
            create_df(spark, "x double, y double", points * 3), ["x", "y"], 4, 0.25
        )
        == points
    )


def test_centroids_do_not_depend_on_partitioning(spark):
    points_df = create_df(
        spark,
        "x double, y double",
        np.random.default_rng(2).normal(0, 100, (2000, 2)).round(4).tolist(),
    )
    first, second = (
        fit_centroids(df, ["x", "y"], 4, 0.25)
        for df in (points_df.repartition(7), points_df.coalesce(1))
    )
    assert first == second
