"""Tests for the subword lattice, sampled encoding and decoding."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from oleometer.llm import pieces, queries
from oleometer.llm.lattice import DEFAULT_MODEL, Lattice
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_table_rows,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(tokenizer, text):
    """Yield every segmentation of the text, using the lattice's fallback IDs for out-of-vocabulary characters."""
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        piece_id = tokenizer.piece_to_id(text[:end].replace(" ", "▁"))
        if piece_id or end == 1:
            piece_id = piece_id or len(tokenizer) - 1 + len(text[0].encode())
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(tokenizer, text[end:])
            )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(" theinga\né\U000e0041", max_size=8), max_size=4))
def test_lattice_marginals_and_expected_counts_match_brute_force(
    vocabulary, library, texts
):
    lattice = Lattice(vocabulary, pa.array(texts, pa.string()))
    log_probs = vocabulary.log_probs
    marginals, counts = [], np.zeros(len(log_probs))
    for frequency, text in enumerate(texts, 1):
        probs = {
            segmentation: math.exp(log_probs[list(segmentation)].sum())
            for segmentation in enumerate_segmentations(library, text)
        }
        marginals.append(math.log(sum(probs.values())))
        for segmentation, prob in probs.items():
            np.add.at(
                counts, list(segmentation), frequency * prob / sum(probs.values())
            )
    assert lattice.log_marginals(log_probs) == pytest.approx(marginals)
    assert np.allclose(
        lattice.expected_counts(log_probs, np.arange(1, len(texts) + 1)), counts
    )


def test_segmentations_are_sampled_in_proportion_to_weight(spark, vocabulary, library):
    docs = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS doc_id", "'then' AS text"
    )
    sample_counts = Counter(
        tuple(ids)
        for (ids,) in collect_sorted_rows(
            pieces.encode(docs, vocabulary, sharpness=0.1), "piece_ids"
        )
    )
    weights = {
        segmentation: math.exp(0.1 * vocabulary.log_probs[list(segmentation)].sum())
        for segmentation in enumerate_segmentations(library, " then")
    }
    assert sample_counts.keys() == weights.keys()
    for segmentation, weight in weights.items():
        assert sample_counts[segmentation] / 20_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


def test_query_output_decodes_losslessly_with_sentencepiece(spark, folder, library):
    result = collect_sorted_rows(queries.sampled_pieces(spark, str(folder)))
    decoded = [
        (doc_id, None if ids is None else library.decode(ids))
        for doc_id, ids, _, _ in result
    ]
    assert sort_rows(decoded) == sort_rows(
        row[:2] for row in read_table_rows(folder, "documents")
    )
    assert all(
        lossless and count == len(ids or []) for _, ids, count, lossless in result
    )


def test_round_trip_preserves_edge_case_texts_and_extra_columns(spark, vocabulary):
    long_texts = [
        "漢字" * 50_000,
        "a" * 500_000,
        " " * 10_000,
        generate_text(0, 400_000),
    ]
    rows = [(None, text, "mine", "stale") for text in EDGE_CASE_TEXTS + long_texts]
    encoded = pieces.encode(
        create_df(
            spark, f"{TEXT_SCHEMA}, computed string, N_PIECES string", rows
        ).coalesce(1),
        vocabulary,
    )
    decoded = pieces.decode(encoded.drop("text"), vocabulary)
    assert decoded.columns == [
        "doc_id",
        "computed",
        "n_pieces",
        "piece_ids",
        "lossless",
        "text",
    ]
    assert collect_sorted_rows(decoded, "doc_id", "text", "computed") == sort_rows(
        row[:3] for row in rows
    )


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = create_df(
        spark,
        TEXT_SCHEMA,
        [(doc_id, generate_text(doc_id % 2, 300)) for doc_id in (0, 1, 2, 3, 3)],
    )
    baseline = collect_sorted_rows(
        pieces.encode(docs.coalesce(1), vocabulary), "doc_id", "piece_ids"
    )
    assert (
        collect_sorted_rows(
            pieces.encode(docs.repartition(3), vocabulary), "doc_id", "piece_ids"
        )
        == baseline
    )
    assert len({tuple(ids) for _, ids in baseline}) == 4
    assert (
        collect_sorted_rows(
            pieces.encode(docs.coalesce(1), vocabulary, seed=1), "doc_id", "piece_ids"
        )
        != baseline
    )


def test_decode_skips_control_and_invalid_ids_and_replaces_malformed_utf8(
    spark, vocabulary, library
):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    encoded = create_df(
        spark,
        "piece_ids array<int>",
        [([1, word_id, None, -1, 99_999, lead_byte_id, 2],)],
    )
    assert collect_sorted_rows(pieces.decode(encoded, vocabulary), "text") == [
        ("the�",)
    ]
