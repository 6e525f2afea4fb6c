"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from creatorlens.plans import queries as Q
from creatorlens.plans.oracle import oracle_queries
from frames import assert_same, data_dir, duck

SQL = oracle_queries()
JOBS = ["prepare_public", "public_scorecard", "score_public", "prepare_connected", "connected_scorecard",
        "score_connected"]


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_dirty_tables(spark, name):
    root = data_dir("odd")
    assert_same(getattr(Q, name)(spark, root), duck(root), SQL[name])


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql_on_smallest_sample(spark, name):
    root = data_dir("sf0.001")
    assert_same(getattr(Q, name)(spark, root), duck(root), SQL[name])
