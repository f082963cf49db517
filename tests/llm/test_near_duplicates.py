"""Tests for near-duplicate detection, MinHash keys and connected components."""

import random

import numpy as np
import pytest

from oleometer.llm import crowds, frames, queries, sql
from oleometer.llm.components import connected_components
from oleometer.llm.minhash import Banding, with_sketch
from oleometer.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_matches_sql,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df, get_physical_plan


def make_numbered_tokens(prefix, start, end):
    return " ".join(f"{prefix}_{i}" for i in range(start, end))


def test_query_matches_brute_force(spark, folder):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, str(folder)),
        sql.NEAR_DUPLICATE_GROUPS,
        folder,
    )


def test_skewed_buckets_chains_and_threshold_pairs_match_brute_force(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    base_text = make_numbered_tokens("base", 0, 150)
    texts = [
        *(
            replace_words(
                base_text, *rng.sample(range(150), rng.randint(2, 3)), mark=f"e{n % 7}"
            )
            for n in range(150)
        ),
        *(
            f"{make_numbered_tokens('passage', 0, 100)} {generate_text(n, rng.randint(4, 40))}"
            for n in range(100)
        ),
        *(make_numbered_tokens("chain", 8 * n, 8 * n + 120) for n in range(30)),
        *(
            make_numbered_tokens(f"pair{n}", 0, n_words)
            for n in range(40)
            for n_words in (104, 88 + n % 2)
        ),
        *(make_numbered_tokens("long", 300 * n, 300 * n + 5000) for n in range(6)),
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(crowds, "BLOCK_SETS", 40)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert_matches_sql(
        queries.near_duplicate_groups(spark, str(folder)),
        sql.NEAR_DUPLICATE_GROUPS,
        folder,
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text("base", 100)
    other_text = generate_text("other", 50)
    expected = [
        (2, base_text),
        (7, other_text),
        (None, "no id"),
        (8, None),
        (8, None),
        (9, " "),
        (2, "same id"),
    ]
    duplicates = [
        (5, replace_words(base_text, 40)),
        (None, base_text),
        (3, base_text.upper()),
        (7, other_text),
        (None, "no id"),
    ]
    docs = create_df(
        spark,
        f"{TEXT_SCHEMA}, text_key int, winner int, node int",
        [(*row, 1, 2, 3) for row in duplicates + expected],
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result) == sort_rows((*row, 1, 2, 3) for row in expected)


def test_plan_has_single_join_when_rows_are_distinct(spark):
    base_text = generate_text("base", 100)
    result = drop_near_duplicates(
        create_df(spark, TEXT_SCHEMA, [(1, base_text), (2, base_text), (3, "alone")])
    )
    assert get_physical_plan(result).count("Join") == 1
    assert collect_sorted_rows(result, "doc_id") == [(1,), (3,)]


def test_collision_rate_matches_banding_probability(spark):
    banding = Banding(size=4, width=3)
    docs = create_df(
        spark,
        TEXT_SCHEMA,
        [
            (n, make_numbered_tokens(n, 0, n_words))
            for n in range(1500)
            for n_words in (54, 34)
        ],
    )
    half_keys = np.array(
        [
            keys
            for _, keys in collect_sorted_rows(
                with_sketch(docs.coalesce(1), 5, banding), "doc_id", "halves"
            )
        ]
    )
    matches = (half_keys[::2] == half_keys[1::2]).reshape(-1, 2, banding.size)
    assert matches.any(axis=2).all(axis=1).mean() == pytest.approx(
        banding.collision_probability(0.6), abs=0.04
    )
    assert SimilarityConfig(0.85).banding.collision_probability(0.85) >= 1 - 1e-4


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 120)),
        (900, 900),
        (500, 100),
    ]
    expected = [
        *((node, 0) for node in range(40)),
        *((node, 100) for node in (*range(100, 120), 500)),
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )
