"""Tests for licence scanning, using synthetic texts."""

import pytest

from oleometer.llm import queries, sql
from oleometer.llm.licence_templates import NOTICES, Template
from oleometer.llm.licences import build_rare_word_postings, scan_licences
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_matches_sql,
    replace_words,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_df, get_physical_plan

MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")


def test_family_names_match_brute_force(spark, folder):
    result = queries.licence_scan(spark, str(folder))
    assert_matches_sql(result, sql.LICENCE_FAMILY_NAMES, folder)
    for base_labels, labels, score in collect_sorted_rows(
        result, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    cases = {
        f"{generate_text(1, 7)} {MIT_NOTICE} {generate_text(2, 50)} {MIT_NOTICE}": [
            (7, "mit", 1.0),
            (86, "mit", 1.0),
        ],
        replace_words(MIT_NOTICE, 9, 10, 12): [(0, "mit", 26 / 29)],
        MIT_NOTICE.replace("any person", "any natural or legal person"): [
            (0, "mit", 1.0)
        ],
        MIT_NOTICE.removeprefix("Permission "): [(0, "mit", 28 / 29)],
        MIT_NOTICE.replace("is hereby granted", "is not hereby granted"): [],
        replace_words(MIT_NOTICE, 8, 9, 10, 12, 16, 17): [],
        " ".join(reversed(MIT_NOTICE.split()))
        + " is hereby granted free of charge without restriction": [],
    }
    scanned = scan_licences(create_df(spark, TEXT_SCHEMA, enumerate(cases))).collect()
    assert {
        row.text: [(m.start, m.label, m.coverage) for m in row.licences]
        for row in scanned
    } == cases


def test_distinguishes_similar_notices(spark):
    scanned = scan_licences(
        create_df(
            spark, "label string, text string", [(t.label, t.text) for t in NOTICES]
        )
    )
    for row in scanned.collect():
        labels = {match.label for match in row.licences if match.kind == "notice"}
        assert labels == (
            {"cc-by", "cc-by-nc"} if row.label == "cc-by-nc" else {row.label}
        )


def test_template_is_indexed_by_rarest_words_only():
    frequencies = {"the": 90, "quick": 3, "brown": 2, "fox": 1, "is": 80}
    postings = build_rare_word_postings(
        [Template("fox", "The quick brown fox is", (), coverage=0.8)], frequencies
    )
    assert postings == {"quick": [(0, 1)], "brown": [(0, 2)], "fox": [(0, 3)]}


def test_handles_custom_templates_overlapping_matches_and_column_name_collisions(spark):
    docs = create_df(
        spark,
        "text string, scan int, word int, licences int",
        [("La la LA é", 1, 2, 3)],
    )
    scanned = scan_licences(
        docs, [Template.phrase("song", "la la"), Template.phrase("letter", "é")]
    )
    row = scanned.first()
    assert (row.scan, row.word, row.n_words) == (1, 2, 4)
    assert [(match.start, match.label) for match in row.licences] == [
        (0, "song"),
        (1, "song"),
        (3, "letter"),
    ]
    assert not any(
        operator in get_physical_plan(scanned)
        for operator in ("Exchange", "Python", "Arrow")
    )
    with pytest.raises(ValueError, match="needs a word"):
        scan_licences(docs, [Template.phrase("none", "!")])
