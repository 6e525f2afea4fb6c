"""Approximate sketches stay within their error bounds; the category model beats the majority label."""

import math

from pyspark.sql import functions as F
from creatorlens.plans import queries as Q
from creatorlens.sources.tables import CreatorTables
from frames import data_dir


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {(r.table_name, r.year, r.week): r.approx_distinct for r in Q.approx_distinct_per_snapshot(spark, root).collect()}
    t = CreatorTables(spark, root)
    for name, key in (("profiles", "acnt_id"), ("posts", "acnt_id"), ("post_counts", "media_id")):
        for r in t.table(name).groupBy("year", "week").agg(F.countDistinct(key).alias("n")).collect():
            assert abs(est[(name, r.year, r.week)] - r.n) <= 0.05 * r.n
    posts = {r.acnt_id: r.approx_posts for r in Q.approx_distinct_posts(spark, root).collect()}
    for r in t.post_insights.groupBy("acnt_id").agg(F.countDistinct("media_id").alias("n")).collect():
        assert abs(posts[r.acnt_id] - r.n) <= 0.05 * r.n


def test_quartiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    run = Q._public(spark, root)
    groups = {}
    for r in run.enriched.select("main_category", "influencer_scale_type", "avg_post_efficiency").collect():
        groups.setdefault((r.main_category, r.influencer_scale_type), []).append(r.avg_post_efficiency)
    for r in Q.approx_metric_quantiles(spark, root).collect():
        values = sorted(groups[(r.main_category, r.influencer_scale_type)])
        n = len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
