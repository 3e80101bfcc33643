"""Test the corpus jobs against their DuckDB reference SQL."""

import pytest

from scenelake.llm import queries, queries_sql
from scenelake.llm.corpus import SCHEMAS
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.shared_line_removal: queries_sql.SHARED_LINE_REMOVAL,
    queries.quality_verdicts: queries_sql.QUALITY_BASE_COUNTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    expected = run_sql(corpus_dir, REFERENCE_SQL[job], SCHEMAS)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, corpus_dir).select(expected.column_names), expected)
