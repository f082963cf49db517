"""Tests for the corpus pipeline and its individual stages."""

import corpus_pipeline
from oleometer.llm import queries
from oleometer.runtime import materialize
from tests.llm.corpus import replace_words, read_table_rows, write_corpus
from tests.support.compare import collect_sorted_rows


def test_each_stage_drops_expected_injected_documents_and_keeps_clean_ones(
    spark, samples, tmp_path
):
    tables = {
        name: read_table_rows(samples / "sf0.01", name)
        for name in ("documents", "labels", "benchmark")
    }
    positive_ids = {doc_id for doc_id, label, _ in tables["labels"] if label}
    long_texts = [
        row[1]
        for row in tables["documents"]
        if row[0] in positive_ids and row[2] == "en" and row[4] > 2000
    ]
    first_text, second_text = (
        " ".join(reversed(text.split())) for text in long_texts[:2]
    )
    # Synthetic documents covering duplicates and benchmark contamination.
    injected_docs = {
        -1: first_text.upper().replace(" ", "!! "),
        -2: replace_words(first_text, 70),
        -3: first_text,
        -4: first_text,
        -5: f"{second_text} {tables['benchmark'][0][1]}",
    }
    tables["documents"] += [
        (doc_id, text, "en") for doc_id, text in injected_docs.items()
    ]
    folder = str(write_corpus(tmp_path, **tables))

    docs = input_docs = queries.read(spark, folder, "documents").selectExpr(
        "*", "1 AS score", "2 AS text_key"
    )
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        ids_before, docs = set(collect_sorted_rows(docs, "doc_id")), materialize(
            stage(spark, docs, folder), name
        )
        dropped_by_stage[name] = {
            doc_id
            for (doc_id,) in ids_before - set(collect_sorted_rows(docs, "doc_id"))
        }
    assert [ids & injected_docs.keys() for ids in dropped_by_stage.values()] == [
        {-1},
        set(),
        {-2, -3},
        {-5},
        set(),
    ]
    assert (
        not (dropped_by_stage["quality"] | dropped_by_stage["language"]) & positive_ids
    )
    assert set(collect_sorted_rows(docs, "lossless")) == {(True,)}


def test_handles_edge_case_and_empty_tables(spark, awkward, empty):
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, str(awkward)), "doc_id", "n_pieces", "lossless"
    )
    assert (
        result
        and len(set(result)) == len(result)
        and all(count and lossless for _, count, lossless in result)
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(empty))) == []


def test_cli_writes_final_stage_output(spark, empty, tmp_path):
    corpus_pipeline.main(["--data", str(empty), "--output", str(tmp_path / "tokens")])
    assert spark.read.parquet(str(tmp_path / "tokens")).columns[-3:] == [
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
