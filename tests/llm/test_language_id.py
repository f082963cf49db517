"""Tests for language identification. The two syllable-based languages are synthetic."""

import numpy as np
import pytest

from oleometer.llm import language_id, queries
from tests.llm.corpus import is_in_fold, generate_text, read_table_rows
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df

SYLLABLES = {"ka": "ka lo mi ne su", "zh": "жи ву до ра це"}


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(sample, "documents")
    }
    held_out = [
        row
        for row in collect_sorted_rows(queries.document_languages(spark, str(sample)))
        if row[1]
    ]
    assert [row[0] for row in held_out] == [
        doc_id for doc_id in labels if is_in_fold(doc_id, 4, 2)
    ]
    assert np.mean([labels[doc_id] == lang for doc_id, _, lang, _ in held_out]) >= 0.97


def test_only_texts_without_letters_are_undetermined(spark, awkward, empty):
    result = collect_sorted_rows(queries.document_languages(spark, str(awkward)))
    expected = [
        (row[0], not any(map(str.isalpha, row[1] or "")))
        for row in read_table_rows(awkward, "documents")
    ]
    assert sort_rows(
        (doc_id, lang == "und") for doc_id, _, lang, _ in result
    ) == sort_rows(expected)
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1
        for _, _, lang, score in result
    )
    assert collect_sorted_rows(queries.document_languages(spark, str(empty))) == []


@pytest.fixture(scope="module")
def profiles(spark, vocabulary):
    rows = [
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    return language_id.fit(
        create_df(spark, "lang string, text string", rows),
        vocabulary,
        texts_per_language=20,
    )


def test_profiles_are_normalized_and_prediction_uses_full_text(spark, profiles):
    assert np.exp(profiles.log_probs).sum(axis=1) == pytest.approx([1, 1])
    text = f"{generate_text('start', 2000, SYLLABLES['ka'])} {generate_text('rest', 9000, SYLLABLES['zh'])}".upper()
    docs = create_df(
        spark, "text string, lang string, score string", [(text, "ka", "stale")]
    )
    assert collect_sorted_rows(
        language_id.identify_language(docs, profiles), "lang_pred", "score"
    ) == [("zh", 1.0)]


def test_drop_unidentified_preserves_remaining_rows(spark, profiles, vocabulary):
    rows = [("kalo mine", "mine", 1), ("42", "mine", 2), (None, None, None)]
    docs = create_df(spark, "text string, score string, row int", rows)
    assert (
        collect_sorted_rows(language_id.drop_unidentified(docs, profiles)) == rows[:1]
    )
    empty_profiles = language_id.fit(
        docs.selectExpr("text", "NULL AS lang"), vocabulary
    )
    assert (
        collect_sorted_rows(language_id.drop_unidentified(docs, empty_profiles))
        == rows[:1]
    )
    assert (
        collect_sorted_rows(
            language_id.identify_language(docs, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
