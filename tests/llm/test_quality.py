"""Tests for the positive-unlabelled quality classifier."""

import numpy as np
import pytest

from oleometer.llm import quality, queries
from tests.llm.corpus import (
    TEXT_SCHEMA,
    is_in_fold,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support.compare import assert_rows_equal, sort_rows, collect_sorted_rows
from tests.support.frames import create_df


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    folder = samples / "sf0.01"
    labels = {doc_id: label for doc_id, label, _ in read_table_rows(folder, "labels")}
    result = collect_sorted_rows(queries.quality_scores(spark, str(folder)))
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in result
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9

    flipped_labels = [
        (doc_id, 1 - label if is_in_fold(doc_id, 3, 1) else label)
        for doc_id, label in labels.items()
    ]
    texts_only = [row[:2] for row in reversed(read_table_rows(folder, "documents"))]
    write_corpus(tmp_path, documents=texts_only, labels=flipped_labels)
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), result)


def test_scores_every_row(spark, folder):
    result = collect_sorted_rows(queries.quality_scores(spark, str(folder)))
    assert [row[:1] for row in result] == sort_rows(
        row[:1] for row in read_table_rows(folder, "documents")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in result
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_classes_of_synthetic_mixture(prior):
    rng = np.random.default_rng(0)
    positives, unlabelled = rng.normal(0, 0.15, (2, 3000, 8)).astype(np.float32)
    is_positive = np.arange(3000) < prior * 3000
    unlabelled[~is_positive, 0] += 0.9
    estimate = quality.estimate_prior(positives, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            (
                quality.minimise_risk(positives, unlabelled, estimate).probabilities(
                    unlabelled
                )
                >= 0.5
            )
            == is_positive
        )
        >= 0.97
    )


def test_learns_positive_class_from_trusted_texts(spark):
    # Both classes of text are synthetic.
    rows = [
        (i, generate_text(i, 60, "ka lo mi" if i % 2 else "zu ve ra"), "mine")
        for i in range(600)
    ]
    docs = create_df(spark, f"{TEXT_SCHEMA}, predicted string", rows).coalesce(1)
    model = quality.fit(docs.filter("doc_id % 4 = 1"), docs, sample_rows=200)
    assert collect_sorted_rows(quality.drop_low_quality(docs, model)) == rows[1::2]


def test_accepts_all_documents_without_positive_examples(spark):
    docs = create_df(spark, TEXT_SCHEMA, [(1, "some text"), (2, None)])
    assert (
        collect_sorted_rows(
            quality.classify(docs, quality.fit(docs.limit(0), docs)),
            "score",
            "predicted",
        )
        == [(0.5, 1)] * 2
    )


def test_downsamples_positive_labels_above_limit(spark):
    docs = spark.range(4000).toDF("doc_id")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    assert queries.labelled_good(docs, labels).count() == 2000
    sampled_rows = collect_sorted_rows(
        queries.labelled_good(docs, labels, most_labels=200)
    )
    assert 150 < len(sampled_rows) < 250 and all(
        doc_id % 2 for (doc_id,) in sampled_rows
    )
