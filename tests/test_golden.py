"""Hand-worked cases for the building blocks, on small rows built here (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creatorlens.functions.columns import canonical_interest, clean_handle, primary_interest, round_half_even, size_tier
from creatorlens.operators import metrics as M
from creatorlens.operators.members import latest_seller_stats, member_lookup
from creatorlens.operators.scaling import scale_within_groups
from creatorlens.plans.common import eligible_and_filled


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_size_tiers(spark):
    rows = [(999,), (1000,), (10000,), (10001,), (100000,), (100001,), (500000,), (500001,), (None,)]
    df = spark.createDataFrame(rows, "f long").select(size_tier("f").alias("t"), size_tier("f", "wide").alias("w"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == ["nano", "micro", "micro", "mid", "mid", "macro", "macro", "mega", None]
    assert [g[1] for g in got] == ["nano", "nano", "micro", "micro", "mid", "mid", "mid", "macro", None]


def test_round_half_even_on_binary_value(spark):
    vals = [0.125, 2.675, 0.375, 1.005, 12.345, -0.125, 99.99999, 0.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(v, 2) for v in vals] + [None]


def test_eligibility_and_fill(spark):
    rows = [("a", 1, 10), ("a", 1, None),                 # mean likes 1: dropped
            ("b", 1, 1), ("b", 2, None),                  # mean 1.5: kept
            ("c", None, 1), ("c", None, 2),               # all likes hidden: dropped
            ("d", 10, None), ("d", None, None), ("d", 15, 3)]
    df = spark.createDataFrame(rows, "acnt_id string, like_cnt long, cmnt_cnt long")
    acc = spark.createDataFrame([(k,) for k in "abcd"], "acnt_id string")
    out = eligible_and_filled(df, acc, ("like_cnt", "cmnt_cnt"))
    got = sorted((r.acnt_id, r.like_cnt, r.cmnt_cnt) for r in out.collect())
    assert got == [("b", 1, 1), ("b", 2, 1), ("d", 10, 3), ("d", 13, 3), ("d", 15, 3)]


def test_activity_gaps_are_floored_whole_days(spark):
    rows = [("a", ts("2024-01-01 23:00")), ("a", ts("2024-01-02 01:00")), ("a", ts("2024-01-05 01:00")),
            ("b", ts("2024-01-01 10:00")), ("b", ts("2024-01-01 11:00")),
            ("c", ts("2024-01-01 10:00")), ("c", None),
            ("d", ts("2024-03-01 12:00")), ("d", ts("2024-03-01 12:00")), ("d", ts("2024-03-03 11:59:59"))]
    df = spark.createDataFrame(rows, "acnt_id string, reg_dt timestamp_ntz")
    got = {r.acnt_id: (r.avg_upload_interval, r.activity_score) for r in M.posting_activity(df).collect()}
    assert got["a"][0] == 1.5 and got["a"][1] == pytest.approx(66.666667, abs=1e-6)
    assert got["b"] == (0.1, 1000.0)
    assert "c" not in got
    assert got["d"][0] == 0.5


def test_activity_matches_pairwise_gaps_on_random_times(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for acc in range(20):
        base = ts("2024-06-01 00:00")
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"a{acc}", base + dt.timedelta(seconds=rnd.randint(0, 40 * 86400))))
    df = spark.createDataFrame(rows, "acnt_id string, reg_dt timestamp_ntz")
    got = {r.acnt_id: r.avg_upload_interval for r in M.posting_activity(df).collect()}
    by = {}
    for a, t in rows:
        by.setdefault(a, []).append(t)
    for a, times in by.items():
        times.sort()
        if len(times) < 2:
            assert a not in got
            continue
        gaps = [int((t2 - t1).total_seconds() // 86400) for t1, t2 in zip(times, times[1:])]
        mean = sum(gaps) / len(gaps)
        assert got[a] == pytest.approx(0.1 if mean == 0 else mean)


def test_calendar_activity(spark):
    rows = [("a", ts("2024-01-01 23:00")), ("a", ts("2024-01-02 01:00")), ("a", ts("2024-01-05 01:00")),
            ("b", ts("2024-01-01 10:00")), ("b", ts("2024-01-01 11:00"))]
    df = spark.createDataFrame(rows, "acnt_id string, reg_dt timestamp_ntz")
    got = {r.acnt_id: (r.avg_calendar_interval, r.activity_score_calendar) for r in M.activity_calendar_days(df).collect()}
    assert got == {"a": (2.0, 50.0), "b": (0.0, None)}


def test_growth_and_retention(spark):
    pair = spark.createDataFrame([("a", 1000, 1100), ("b", 1000, 950), ("c", 800, 1), ("d", 1000, None), ("e", 0, 5)],
                                 "acnt_id string, fol_prev long, fol_cur long")
    g = {r.acnt_id: r.follow_growth_rate for r in M.follower_growth(pair).collect()}
    assert g == {"a": 10.0, "b": -5.0, "c": pytest.approx(-99.875), "d": None, "e": None}
    r = {x.acnt_id: x.follower_retention_rate for x in M.follower_retention(pair).collect()}
    assert r == {"a": 100.0, "b": 95.0, "c": 0.12, "d": None, "e": None}


def test_follow_flow_pivot_and_net_flow(spark):
    day = dt.date(2025, 1, 2)
    flows = spark.createDataFrame([
        ("a", "h", day, "FOLLOWER", 1), ("a", "h", day, "FOLLOWER", 2),
        ("b", "k", day, "FOLLOWER", 30), ("b", "k", day, "NON_FOLLOWER", 10),
        ("c", "m", day, None, 5), ("d", "n", day, "FOLLOWER", None), ("e", "p", day, "OTHER", 4)],
        "acnt_id string, acnt_nm string, base_ymd date, follow_type_nm string, follow_unfollow_cnt long")
    piv = M.pivot_follow_flows(flows)
    got = {r.acnt_id: (r.new_follower, r.unfollowed) for r in piv.collect()}
    assert got == {"a": (1.5, 0.0), "b": (30.0, 10.0), "e": (0.0, 0.0)}  # another flow type keeps its row
    fol = spark.createDataFrame([("a", 0), ("b", 1000)], "acnt_id string, follower_cnt long")
    net = {r.acnt_id: (r.unfollow_rate, r.net_gain, r.follower_retention_rate)
           for r in M.follower_net_flow(piv, fol).collect()}
    assert net == {"a": (None, 1.5, None), "b": (1.0, 20.0, 2.0)}


def test_efficiency_and_popularity(spark):
    posts = spark.createDataFrame([("a", 40, 10, 0, 0, 100, 1000), ("a", 20, 10, 0, 0, 100, 1000)],
                                  "acnt_id string, like_cnt long, cmnt_cnt long, save_cnt long, share_cnt long, "
                                  "views_cnt long, follower_cnt long")
    assert M.post_efficiency(posts, M.E2).first().avg_post_efficiency == 4.0
    pop = spark.createDataFrame([("a", 10, 0, 0, 0, 100), ("a", 30, 0, 0, 0, 100), ("a", 5, 0, 0, 0, 0)],
                                "acnt_id string, like_cnt long, cmnt_cnt long, save_cnt long, share_cnt long, views_cnt long")
    assert M.post_popularity(pop, "skip").first().avg_post_popularity == 20.0
    assert M.post_popularity(pop, "one").first().avg_post_popularity == 180.0


def test_ad_efficiency_needs_orders_and_sales(spark):
    stats = spark.createDataFrame([
        (1, 10, "u1", "h1", ts("2024-01-01 00:00"), "s", 5, 20, 100.0),
        (2, 11, "u2", "h2", ts("2024-01-01 00:00"), "s", 5, 20, 0.0)],
        "stat_uid long, member_uid long, user_id string, add1 string, regdate timestamp_ntz, storeid string, "
        "total_visit long, total_order long, match_total_price double")
    labels = spark.createDataFrame([("1", "h1"), ("2", "h2")], "acnt_id string, acnt_nm string")
    eff = spark.createDataFrame([("1", 4.0), ("2", 4.0)], "acnt_id string, avg_post_efficiency double")
    got = [(r.acnt_id, r.ad_efficiency) for r in M.ad_efficiency(stats, labels, eff).collect()]
    assert got == [("1", 5.0)]


def test_latest_seller_stats_keeps_ties(spark):
    # Made-up shop statistics: two rows tie on the latest date, one has no date, one belongs to no member.
    stats = spark.createDataFrame([
        (1, 7, "u", ts("2024-01-02 00:00"), "s", 1, 1, 1.0), (2, 7, "u", ts("2024-01-02 00:00"), "s", 1, 2, 1.0),
        (3, 7, "u", ts("2024-01-01 00:00"), "s", 1, 3, 1.0), (4, 7, "u", None, "s", 1, 4, 1.0),
        (5, 99, "x", ts("2024-01-05 00:00"), "s", 1, 5, 1.0)],
        "uid long, member_uid long, user_id string, regdate timestamp_ntz, storeid string, total_visit long, "
        "total_order long, match_total_price double")
    members = spark.createDataFrame([(7, "u", None, "h", "n")],
                                    "uid long, user_id string, ig_user_id string, add1 string, add1_connected string")
    profiles = spark.createDataFrame([("h",), ("h",)], "acnt_nm string")
    got = sorted(r.stat_uid for r in latest_seller_stats(stats, members, profiles).collect())
    assert got == [1, 2]


def test_peer_scaling(spark):
    df = spark.createDataFrame([("g", "a", 10.0), ("g", "b", 20.0), ("g", "c", 50.0), ("h", "d", 7.0),
                                ("h", "e", 7.0), ("i", "f", 9.0), (None, "x", 1.0), ("g", "y", None)],
                               "grp string, id string, m double")
    got = {r.id: r.m for r in scale_within_groups(df, ["m"], ["grp"]).collect()}
    assert got == {"a": 1.0, "b": 2.0, "c": 5.0, "d": 3.0, "e": 3.0, "f": 3.0}
    rev = {r.id: r.m for r in scale_within_groups(df, ["m"], ["grp"], reverse=["m"]).collect()}
    assert rev == {"a": 4.0, "b": 3.0, "c": 0.0, "d": 3.0, "e": 3.0, "f": 3.0}


def test_handles_and_interests(spark):
    # Made-up member entries for the test.
    add1 = ["https://instagram.com/abc/", "instagram.com/abc?x=1", " abc ", None, "https://www.instagram.com/",
            "　abc\t", "@Abc"]
    got = [r[0] for r in spark.createDataFrame([(a,) for a in add1], "a string")
           .select(clean_handle(F.col("a"))).collect()]
    assert got == ["abc", "abc?x=1", "abc", None, "https://www.instagram.com/", "abc", "@Abc"]
    ic = ["FOOD@BEAUTY", "SPORTS", " ", None, "beauty", "  FOOD  "]
    df = spark.createDataFrame([(v,) for v in ic], "c string").select(
        canonical_interest(F.col("c")).alias("i"), primary_interest(canonical_interest(F.col("c"))).alias("p"))
    assert [tuple(r) for r in df.collect()] == [("푸드@뷰티", "푸드"), ("스포츠S", "스포츠S"), ("뷰티", "뷰티"),
                                                ("뷰티", "뷰티"), ("beauty", "beauty"), ("  푸드  ", "  푸드  ")]


def test_member_lookup_defaults(spark):
    # Made-up members: two share a handle, one has a padded handle.
    members = spark.createDataFrame([(5, "u5", None, "h", "y"), (3, "u3", None, "h", None), (9, "u9", None, " g", "n")],
                                    "uid long, user_id string, ig_user_id string, add1 string, add1_connected string")
    handles = spark.createDataFrame([("h",), ("g",), ("h",)], "acnt_nm string")
    got = {r.acnt_nm: (r.member_uid, r.user_id, r.is_connected) for r in member_lookup(handles, members).collect()}
    assert got == {"h": (3, "u3", None), "g": (0, "None", "n")}
