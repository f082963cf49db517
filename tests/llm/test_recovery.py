"""Tests that operators with a shuffle return exact results despite repeated shuffle file loss."""

import pytest

from oleometer.llm import queries, sql
from oleometer.runtime import materialize
from tests.llm.corpus import assert_matches_sql
from tests.support.faults import simulate_shuffle_file_loss

SQL_BY_QUERY = {
    queries.archive_revisits: sql.ARCHIVE_REVISITS,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.benchmark_leaks: sql.BENCHMARK_LEAKS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_shuffle_file_loss_does_not_change_results(spark, awkward, query):
    with simulate_shuffle_file_loss(spark):
        result = materialize(query(spark, str(awkward)), "result")
    assert_matches_sql(result, SQL_BY_QUERY[query], awkward)
