"""Tests that text queries with a SQL equivalent match DuckDB on the sample tables."""

import pytest

from rotorlens.llm import queries, queries_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
    queries.archived_pages: queries_sql.ARCHIVED_PAYLOADS,
    queries.repeated_word_removal: queries_sql.UNREPEATED_WORDS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
