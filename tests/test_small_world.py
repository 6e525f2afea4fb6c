"""Both scoring jobs and the campaign report, worked out by hand on four made-up creators.

Ann and Bob are seen by the weekly crawl, Kim and Lee are connected. In each pair one is ahead in some metrics.
"""

import datetime as dt
from decimal import Decimal

import pytest

from creatorlens.plans import queries as Q
from creatorlens.schemas import RAW_SCHEMAS


def day(text):
    return dt.datetime.fromisoformat(f"{text} 09:00")


ROWS = {
    "profiles": [dict(acnt_id=i, acnt_nm=n, acnt_conn_yn=c, follower_cnt=f, follow_cnt=1, media_cnt=m, base_ymd=d, year=y, week=w)
                 for i, n, c, f, m in (("1", "ann", "N", 2000, 50), ("2", "bob", "N", 4000, 10), ("3", "kim", "Y", 800, 9))
                 for d, y, w in ((dt.date(2024, 12, 23), 2024, 52), (dt.date(2024, 12, 30), 2025, 1))],
    "profile_series": [dict(acnt_id=i, base_ymd=r.date(), follower_cnt=f, follow_cnt=1, media_cnt=9, reg_date=r, year=y, week=w)
                       for i, f, r, y, w in (
                           ("1", 2000, day("2024-12-23"), 2024, 52), ("1", 2100, day("2024-12-30"), 2025, 1),
                           ("2", 4000, day("2024-12-23"), 2024, 52), ("2", 3800, day("2024-12-30"), 2025, 1),
                           ("3", 800, day("2025-01-01"), 2025, 1), ("3", 1000, day("2025-01-02"), 2025, 1),
                           ("4", 900, day("2025-01-01"), 2025, 1), ("4", 990, day("2025-01-02"), 2025, 1))],
    "posts": [dict(acnt_id=i, media_id=m, media_cn="hi", reg_dt=day(t), year=y, week=w)
              for i, m, t, y, w in (("1", "11", "2025-01-01", 2025, 1), ("1", "12", "2025-01-03", 2025, 1),
                                    ("2", "21", "2024-12-30", 2025, 1), ("2", "22", "2025-01-03", 2025, 1),
                                    ("1", "10", "2024-12-20", 2024, 52))],
    "post_counts": [dict(media_id=m, base_ymd=dt.date(2025, 1, 1), like_cnt=n, cmnt_cnt=c, year=y, week=w)
                    for m, n, c, y, w in ((11, 10, 2, 2025, 1), (12, None, None, 2025, 1), (21, 20, 0, 2025, 1),
                                          (22, 40, 0, 2025, 1), (10, 1, 1, 2024, 52))],
    "profile_insights": [dict(acnt_id=i, acnt_nm=n, base_ymd=r.date(), reg_date=r) for i, n in (("3", "kim"), ("4", "lee"))
                         for r in (day("2025-01-01"), day("2025-01-02"))],
    "post_insights": [dict(acnt_id=i, acnt_nm=n, media_id=m, media_cn="hi", reg_dt=day(t), like_cnt=k, cmnt_cnt=0, share_cnt=0,
                           save_cnt=0, views_cnt=v, reach_cnt=1, reg_date=r)
                      for i, n, m, t, k, v in (("3", "kim", "31", "2024-12-29", 10, 100), ("3", "kim", "32", "2024-12-31", 30, 100),
                                               ("4", "lee", "41", "2024-12-27", 50, 400), ("4", "lee", "42", "2024-12-31", 50, 0))
                      for r in (day("2025-01-01"), day("2025-01-02"))],
    "follow_flows": [dict(acnt_id=i, acnt_nm=n, base_ymd=dt.date(2025, 1, 1), follow_type_nm=k, follow_unfollow_cnt=c, reg_date=r)
                     for i, n, k, c in (("3", "kim", "FOLLOWER", 30), ("3", "kim", "NON_FOLLOWER", 10),
                                        ("4", "lee", "NON_FOLLOWER", 99)) for r in (day("2025-01-01"), day("2025-01-02"))],
    "members": [dict(uid=1, user_id="ua", ig_user_id=None, add1="https://www.instagram.com/ann/", add1_connected="n"),
                dict(uid=2, user_id="ub", ig_user_id="", add1="bob", add1_connected="n"),
                dict(uid=3, user_id="uk", ig_user_id="3", add1="kim", add1_connected="y"),
                dict(uid=4, user_id="ul", ig_user_id="4", add1=None, add1_connected="y")],
    "sellers": [dict(user_id="ua", interestcategory="FOOD@BEAUTY")],
    "seller_stats": [dict(uid=9, member_uid=u, user_id="u", regdate=day("2025-01-01"), storeid="s", total_visit=1, total_order=n,
                          match_total_price=Decimal(7)) for u, n in ((2, 3), (3, 5))],
    "category_labels": [dict(acnt_id=i, acnt_nm=n, main_category=c, top_3_category=None, is_connected="n")
                        for i, n, c in ((1, "ann", "BEAUTY"), (2, "bob", "BEAUTY"), (3, "kim", "FOOD"), (4, "lee", "FOOD"))],
    "campaigns": [dict(acnt_nm=n, sell_type="own", total_revenue=None, total_order_cnt=c) for n, c in (("ann", 6), ("ann", 4), ("bob", 3))],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("world"))
    for name, rows in ROWS.items():
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def found(df, key="acnt_id", skip=()):
    return {r[key]: {c: pytest.approx(v) if isinstance(v, float) else v for c, v in r.asDict().items() if c != key and c not in skip}
            for r in df.collect()}


def metrics(activity, growth, retention, efficiency, **more):
    return dict(activity_score=activity, follow_growth_rate=growth, follower_retention_rate=retention,
                avg_post_efficiency=efficiency, **more)


def test_public_job(spark, root):
    posts = {r.media_id: (r.like_cnt, r.cmnt_cnt, r.follower_cnt) for r in Q.prepare_public(spark, root).collect()}
    assert posts == {"11": (10, 2, 2000), "12": (10, 2, 2000), "21": (20, 0, 4000), "22": (40, 0, 4000)}
    tier = dict(influencer_scale_type="micro")
    # Two days between posts against four; 12 likes and comments a post on 2,000 followers against 30 on 4,000.
    assert found(Q.public_scorecard(spark, root)) == {
        "1": dict(acnt_nm="ann", **tier, **metrics(50.0, 5.0, 100.0, 0.6)),
        "2": dict(acnt_nm="bob", **tier, **metrics(25.0, -5.0, 95.0, 0.75))}
    peers = dict(**tier, main_category="BEAUTY", top_3_category=None, is_connected="n")
    assert found(Q.score_public(spark, root)) == {
        "1": dict(acnt_nm="ann", main_interest_category="푸드", member_uid=0, user_id="None", **peers, **metrics(5.0, 5.0, 5.0, 1.0)),
        "2": dict(acnt_nm="bob", main_interest_category="뷰티", member_uid=2, user_id="ub", **peers, **metrics(1.0, 1.0, 1.0, 5.0))}
    with_ads = found(Q.score_public_with_ads(spark, root))
    assert set(with_ads) == {"2"} and with_ads["2"]["ad_efficiency"] == 4.0  # 3 orders over an efficiency of 0.75


def test_connected_job(spark, root):
    posts = {r.media_id: (r.acnt_nm, r.like_cnt, r.follower_cnt) for r in Q.prepare_connected(spark, root).collect()}
    assert posts == {"31": ("kim", 10, 800), "32": ("kim", 30, 800), "41": ("lee", 50, 900), "42": ("lee", 50, 900)}
    tier = dict(influencer_scale_type="nano")
    # Net gains of 20 on 1,000 followers and -99 on 990; a post without views does not count for popularity.
    assert found(Q.connected_scorecard(spark, root)) == {
        "3": dict(acnt_nm="kim", **tier, **metrics(50.0, 25.0, 2.0, 2.5, avg_post_popularity=20.0, ad_efficiency=2.0)),
        "4": dict(acnt_nm="lee", **tier, **metrics(25.0, 10.0, -10.0, 50 / 9, avg_post_popularity=12.5, ad_efficiency=0.0))}
    scores = found(Q.score_connected(spark, root))
    best, worst = metrics(5.0, 5.0, 5.0, 1.0, avg_post_popularity=5.0, ad_efficiency=5.0), metrics(
        1.0, 1.0, 1.0, 5.0, avg_post_popularity=1.0, ad_efficiency=1.0)
    assert {c: scores["3"][c] for c in best} == best and {c: scores["4"][c] for c in worst} == worst
    assert [scores[i]["member_uid"] for i in "34"] == [3, 0] and scores["4"]["main_category"] == "FOOD"


def test_campaigns(spark, root):
    value = lambda df, column: {r.acnt_nm: pytest.approx(r[column]) for r in df.collect()}
    assert value(Q.campaign_efficiency(spark, root), "campaign_efficiency") == {"ann": 10 / 0.6, "bob": 3 / 0.75}
    assert value(Q.campaign_efficiency_per_post(spark, root), "campaign_efficiency_per_post") == {
        "ann": 10 / (12 / 25) * 25 * 100, "bob": 3 / (30 / 25) * 25 * 100}
    # Likes and comments of 25 posts, scaled to all posts ever, for a hundred followers: 2.4 and 0.6.
    assert value(Q.campaign_efficiency_by_engagement(spark, root), "efficiency_by_engagement") == {"ann": 10 / 2.4, "bob": 3 / 0.6}
    card = {r.acnt_nm: pytest.approx(tuple(r)[2:]) for r in Q.campaign_scorecard(spark, root).collect()}
    assert card == {"ann": (5.0, 5.0, 5.0, 5.0, 0.0, 5.0), "bob": (0.0, 0.0, 0.0, 0.0, 5.0, 0.0)}
    assert [r.acnt_nm for r in Q.campaign_leaderboard(spark, root).orderBy("position").collect()] == ["ann", "bob"]


def test_funnels_and_reports(spark, root):
    stages = lambda df: [r.accounts for r in df.orderBy("stage_no").collect()]
    assert stages(Q.account_funnel(spark, root)) == [2] * 6
    assert stages(Q.connected_account_funnel(spark, root)) == [2] * 5
    hidden = Q.hidden_likes_report(spark, root).first()
    assert (hidden.accounts, hidden.accounts_all_hidden, hidden.posts, hidden.posts_hidden, hidden.hidden_share) == (2, 0, 4, 1, 0.25)
    tiers = Q.tier_engagement_profile(spark, root).first()
    assert (tiers.posts, tiers.avg_like_cnt, tiers.avg_share_cnt, tiers.avg_views_cnt) == (4, 35.0, 0.0, 150.0)
    assert {r.acnt_id: (r.like_sum, r.cmnt_sum) for r in Q.account_totals(spark, root).collect()} == {"1": (20, 4), "2": (60, 0)}
    assert {r.acnt_id: r.median_like_cnt for r in Q.account_median_likes(spark, root).collect()} == {"1": 10.0, "2": 30.0}
    assert found(Q.follower_engagement(spark, root), skip=("acnt_nm",)) == {
        "1": {"follower_total_engagement": 2.4}, "2": {"follower_total_engagement": 0.6}}
