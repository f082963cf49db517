"""Tests for detecting and removing benchmark contamination in documents."""

from oleometer.llm import frames, queries, sql
from oleometer.llm.decontamination import (
    ContainmentRule,
    find_candidate_pairs,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_matches_sql,
    generate_text,
    write_corpus,
)
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.frames import create_df, session_options

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_brute_force(spark, folder):
    assert_matches_sql(
        queries.benchmark_leaks(spark, str(folder)), sql.BENCHMARK_LEAKS, folder
    )


def test_detects_items_at_exact_threshold_across_sizes_without_broadcast(
    spark, monkeypatch
):
    items, docs, expected = [], [], []
    for item_id, num_shingles in enumerate([5, 10, 15, 20, 40, 100, 400] * 3):
        words = [f"item{item_id}word{i}" for i in range(num_shingles + 4)]
        items.append((item_id, " ".join(words)))
        for num_filler_words in (0, 60, 2500):
            for overlap in (num_shingles * 4 // 5, num_shingles * 4 // 5 - 1):
                excerpt = ",\n".join(words[: overlap + 4]).upper()
                docs.append(
                    (
                        len(docs),
                        f"{generate_text(len(docs), num_filler_words)} ({excerpt})",
                    )
                )
                expected.append(
                    (
                        docs[-1][0],
                        *(
                            ([item_id], 0.8)
                            if overlap * 5 == num_shingles * 4
                            else ([], 0.0)
                        ),
                    )
                )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged = flag_contamination(
            create_df(spark, TEXT_SCHEMA, docs), create_df(spark, ITEMS_SCHEMA, items)
        )
        assert (
            collect_sorted_rows(flagged, "doc_id", "item_ids", "containment")
            == expected
        )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    item_text = generate_text("item", 24)
    clean_rows = [
        (1, None, 1, 2),
        (1, "fine", 1, 2),
        (1, "fine", 1, 2),
        (None, "", 1, 2),
    ]
    contaminated_row = (1, " ".join(item_text.split()[:14]), 1, 2)
    docs = create_df(
        spark,
        f"{TEXT_SCHEMA}, text_key int, item_id int",
        [*clean_rows, contaminated_row, contaminated_row],
    )
    result = drop_contaminated(
        docs,
        create_df(spark, ITEMS_SCHEMA, [(1, item_text)]),
        ContainmentRule(threshold=0.5),
    )
    assert (result.columns, collect_sorted_rows(result)) == (
        docs.columns,
        sort_rows(clean_rows),
    )
    assert drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [])).count() == 6


def test_common_phrase_does_not_generate_candidate_pairs(spark):
    prefix = generate_text("opening", 40)
    items = [(i, f"{prefix} {generate_text(i, 30, 'zu ve ra')}") for i in range(50)]
    texts = [(i, f"{generate_text(i, 20)} {prefix}") for i in range(50)] + [
        (50, items[7][1])
    ]
    texts = create_df(spark, "text_key int, text string", texts)
    items = create_df(spark, "item_key int, text string", items)
    assert set(
        collect_sorted_rows(find_candidate_pairs(texts, items, ContainmentRule()))
    ) == {(50, 7)}


def test_detects_items_made_mostly_or_entirely_of_common_phrases(spark, tmp_path):
    prefix = generate_text("opening", 44)
    suffixes = [
        [f"item{item_id}word{i}" for i in range(item_id)] for item_id in range(30)
    ]
    items = [
        (item_id, " ".join([prefix, *suffix]))
        for item_id, suffix in enumerate(suffixes)
    ]
    docs = [
        (doc_id, " ".join([generate_text(doc_id, 300), prefix, *suffix[:8]]))
        for doc_id, suffix in enumerate(suffixes)
    ]
    folder = write_corpus(tmp_path, documents=docs, benchmark=items)
    result = queries.benchmark_leaks(spark, str(folder))
    assert_matches_sql(result, sql.BENCHMARK_LEAKS, folder)
    assert collect_sorted_rows(result.filter("doc_id IN (20, 21)"), "item_ids") == [
        ([*range(11)],),
        ([*range(11), 20],),
    ]
