"""Tests that compare jobs with their equivalent SQL queries in DuckDB."""

from collections import Counter

import duckdb
import pytest

from gableworks.llm import jobs, jobs_sql
from tests.llm.corpora import row_multiset


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.deduplicate_lines, jobs_sql.LINE_DEDUP_SQL),
        (jobs.deduplicate_substrings, jobs_sql.SUBSTRING_DEDUP_SQL),
        (jobs.deduplicate_texts, jobs_sql.EXACT_DEDUP_SQL),
    ],
    ids=["lines", "substrings", "texts"],
)
def test_job_matches_equivalent_sql(spark, corpus_dir, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    result = job(spark, corpus_dir)
    expected = connection.sql(statement)
    assert result.columns == expected.columns
    assert row_multiset(result, "*") == Counter(expected.fetchall())
