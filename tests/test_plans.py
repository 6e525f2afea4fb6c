"""Plan shape: no Python evaluation, filters reach the scan, no single-partition exchange in the jobs."""

import pytest

from creatorlens.plans import queries as Q
from frames import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["prepare_public", "public_scorecard", "prepare_connected", "connected_scorecard",
                                  "activity_score_public", "pivot_follow_flows"])
def test_no_python_and_no_single_partition(spark, name):
    text = plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_snapshot_filters_reach_the_scan(spark):
    text = plan_text(Q.prepare_public(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(week), EqualTo(year,2025), EqualTo(week,1)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(Q.post_efficiency(spark, data_dir("sf0.001")))
    posts_scans = [line for line in text.splitlines() if "posts.parquet" in line and "ReadSchema" in line]
    assert posts_scans and all("media_cn" in line or "reg_dt" not in line for line in posts_scans)


def test_connected_metrics_read_no_captions(spark):
    scans = [line for line in plan_text(Q.connected_scorecard(spark, data_dir("sf0.001"))).splitlines()
             if "post_insights.parquet" in line]
    assert scans and not any("media_cn" in line for line in scans)
    assert "media_cn" in Q.prepare_connected(spark, data_dir("sf0.001")).columns


def test_posts_are_dealt_by_more_than_the_account(spark):
    """With shuffle joins only, repeats are dropped on (account, post, caption) before the account join."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(Q.prepare_public(spark, data_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(lines) if "posts.parquet" in line)
    above = next(line for line in reversed(lines[:scan]) if "Exchange hashpartitioning" in line)
    assert "media_id" in above and "media_cn" in above
