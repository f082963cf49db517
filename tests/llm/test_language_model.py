"""Tests for the log-bilinear language model and document scoring."""

import random
from dataclasses import replace

import numpy as np
import pytest

from oleometer.llm import language_model, queries, sql
from oleometer.llm.language_model import TrainingConfig
from oleometer.llm.log_bilinear import LogBilinear
from oleometer.runtime import materialize
from tests.llm.corpus import TEXT_SCHEMA, assert_matches_sql, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_df


@pytest.mark.parametrize("size", [2, 9, 11, 50])
def test_probabilities_sum_to_one_and_initially_match_unigrams(size):
    rng = np.random.default_rng(size)
    unigrams = rng.dirichlet(np.ones(size))
    network = LogBilinear(unigrams, history=2, dimensions=5, seed=0)
    contexts = np.tile([1, 0], (size, 1))
    tokens = np.arange(size)
    assert np.exp(network.log_probs(contexts, tokens)) == pytest.approx(
        unigrams, rel=1e-5
    )
    network.weights = rng.normal(size=len(network.weights)).astype(np.float32)
    assert np.exp(network.log_probs(contexts, tokens)).sum() == pytest.approx(
        1, rel=1e-5
    )


def test_noise_contrastive_estimation_recovers_markov_transition_matrix():
    rng, size = np.random.default_rng(0), 7
    transitions = 0.7 * np.roll(np.eye(size), 1, axis=1) + 0.3 / size
    network = LogBilinear(np.full(size, 1 / size), history=1, dimensions=8, seed=0)
    for _ in range(500):
        contexts = rng.integers(size, size=500)
        targets = np.where(
            rng.random(500) < 0.7, (contexts + 1) % size, rng.integers(size, size=500)
        )
        network.weights -= 0.001 * network.gradient(contexts[:, None], targets, rng)
    contexts, targets = np.divmod(np.arange(size * size), size)
    assert np.exp(network.log_probs(contexts[:, None], targets)) == pytest.approx(
        transitions.ravel(), abs=0.05
    )


def test_counts_and_base_scores_match_brute_force(spark, folder, sample):
    result = materialize(queries.language_model_scores(spark, str(folder)), "scores")
    assert_matches_sql(result, sql.UNIGRAM_SCORES, folder)
    assert all(-np.inf < score < 0 for (score,) in collect_sorted_rows(result, "score"))
    if folder == sample:
        base_score, score = np.sum(
            collect_sorted_rows(result.filter("held_out"), "base_score", "score"),
            axis=0,
        )
        assert score > base_score


def test_learns_word_order_regardless_of_partitioning_and_head_vocabulary_size(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join([*words[i % 20 :], f"rare{i % 150}"]) for i in range(400)]
    docs = create_df(
        spark, f"{TEXT_SCHEMA}, word int, count int, shard int", enumerate(texts)
    )
    eval_texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, 30)),
        "rare7 unseen",
        "rare7 unseen",
        None,
    ]
    small_config = TrainingConfig(
        network_words=30, phases=2, shard_tokens=3000, step_tokens=64
    )

    def train_and_score(train_df, config):
        model = language_model.train(train_df, config)
        return np.array(
            collect_sorted_rows(
                language_model.score(
                    create_df(spark, TEXT_SCHEMA, enumerate(eval_texts)).coalesce(1),
                    model,
                )
            )
        )

    scores = train_and_score(docs.coalesce(1), small_config)
    assert train_and_score(
        docs.repartition(3), replace(small_config, head_words=30)
    ) == pytest.approx(scores, rel=1e-5)
    assert (
        scores[0, 3] == pytest.approx(scores[1, 3])
        and scores[0, 4] > scores[0, 3] + 15 > scores[1, 4] + 15
    )
    assert scores[2:, 1:3].tolist() == [[3, 2], [3, 2], [1, 1]]


def test_tree_averaging_of_model_replicas_matches_flat_averaging(spark, monkeypatch):
    docs = create_df(
        spark, TEXT_SCHEMA, [(i, generate_text(i, 5 + i)) for i in range(80)]
    ).coalesce(1)
    config = TrainingConfig(
        network_words=30, phases=1, shard_tokens=600, step_tokens=64
    )
    expected_weights = language_model.train(docs, config).network.weights
    monkeypatch.setattr(language_model, "COPIES_PER_AVERAGE", 2)
    assert language_model.train(docs, config).network.weights == pytest.approx(
        expected_weights, abs=1e-6
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train(create_df(spark, TEXT_SCHEMA, []))
    assert collect_sorted_rows(
        language_model.score(create_df(spark, TEXT_SCHEMA, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
