"""Follower jumps, daily gains, like forecasts, posting streaks and credited orders on small made-up tables."""

import datetime as dt
import random
from statistics import median

import pytest

from creatorlens.operators.gains import account_daily_gains, forecast_post_likes
from creatorlens.operators.jumps import follower_jumps
from creatorlens.operators.posting import attribute_orders, member_accounts, post_times, posting_streaks
from creatorlens.schemas import RAW_SCHEMAS

DAY = dt.date(2025, 1, 1)


def at(day, hour=0.0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day - 1, hours=hour)


def test_jumps_stand_out_in_their_tier(spark):
    rows = []
    for i, change in enumerate([0, 1, 2, 3, 50]):
        rows += [(f"a{i}", DAY, 100), (f"a{i}", DAY + dt.timedelta(days=1), 100 + change)]
    rows += [("b", DAY, 2000), ("b", DAY + dt.timedelta(days=2), None), ("b", DAY + dt.timedelta(days=4), 2400), ("c", DAY, 0)]
    got = {r.acnt_id: r for r in follower_jumps(
        spark.createDataFrame(rows, "acnt_id string, base_ymd date, follower_cnt long")).collect()}
    assert [got[f"a{i}"].deviation for i in range(5)] == [-2, -1, 0, 1, 48]
    assert (got["b"].days, got["b"].daily_change, got["b"].deviation, got["b"].influencer_scale_type) == (4, 5.0, None, "micro")
    assert "c" not in got


def insights(spark, rows):
    """``rows``: account, post, posting time, load time, likes."""
    names = RAW_SCHEMAS["post_insights"].fieldNames()
    full = [{"acnt_id": a, "acnt_nm": a, "media_id": m, "reg_dt": t, "reg_date": r, "like_cnt": n} for a, m, t, r, n in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], RAW_SCHEMAS["post_insights"])


def test_gains_since_the_last_known_value(spark):
    rows = [("a", "old", at(-90), at(1, 3), 10), ("a", "old", at(-90), at(2, 3), 14), ("a", "old", at(-90), at(3, 3), 13)]
    rows += [rows[0], ("a", "old", None, at(2, 9), 12)]  # a repeated row and a second load of a day
    rows += [("b", "new", None, at(2, 3), None), ("b", "new", at(1, 5), at(3, 3), 7), ("b", "new", at(1, 5), at(5, 3), 9),
             ("b", "undated", None, at(5, 3), 100)]
    got = {(r.acnt_id, r.load_date.day): (r.posts, r.like_gain, r.cmnt_gain) for r in
           account_daily_gains(insights(spark, rows)).collect()}
    assert got == {("a", 1): (1, None, None), ("a", 2): (1, 4, None), ("a", 3): (1, -1, None),
                   ("b", 2): (1, None, None), ("b", 3): (1, 7, None), ("b", 5): (2, 2, None)}


def test_forecast_learns_growth_from_earlier_loads_only(spark):
    likes = lambda age: round(1000 * (1 - 0.5 ** max(age, 0)))
    rows = [(f"a{p % 7}", f"p{p}", at(p % 8 - 3, p % 11), at(load, 12), likes((at(load, 12) - at(p % 8 - 3, p % 11)) / dt.timedelta(1)))
            for p in range(160) for load in range(0, 8) if at(load, 12) > at(p % 8 - 3, p % 11)]
    as_of = dt.date(2025, 1, 4)
    known, report = forecast_post_likes(insights(spark, rows), as_of, DAY)
    known = {r.media_id: r for r in known.collect()}
    truth = {r[1]: r[4] for r in rows if r[3].date() == dt.date(2025, 1, 7)}
    error = sum(abs(r.predicted_like_cnt - truth[m]) for m, r in known.items())
    assert len(known) > 60 and error < sum(abs(r.like_cnt - truth[m]) for m, r in known.items()) / 4
    assert report["posts"] > 50 and report["error"] < report["error_without_growth"] / 2  # learnt from one pair of loads
    changed = [(*r[:4], r[4] if r[3].date() <= as_of else 0) for r in rows]
    again = {r.media_id: r for r in forecast_post_likes(insights(spark, changed), as_of, DAY)[0].collect()}
    assert again == known
    nothing, report = forecast_post_likes(insights(spark, rows[:0]), as_of, DAY)
    assert nothing.count() == 0 and report["posts"] == 0


POSTS = "acnt_id string, media_id string, reg_dt timestamp_ntz"


def test_streaks_and_pauses(spark):
    late = at(4) + dt.timedelta(microseconds=1)
    rows = [("a", "1", at(1, 12)), ("a", "2", at(4, 12)), ("a", "3", at(8, 12)), ("a", "3", at(9)), ("a", "4", None),
            ("b", "1", at(1)), ("b", "2", late)]
    times = post_times(spark.createDataFrame(rows[:3], POSTS), spark.createDataFrame(rows[3:], POSTS))
    got = sorted(tuple(r) for r in posting_streaks(times).collect())
    assert got == [("a", at(1, 12), at(4, 12), 2, 4), ("a", at(8, 12), at(8, 12), 1, None),
                   ("b", at(1), at(1), 1, 3), ("b", late, late, 1, None)]


def test_streaks_equal_a_plain_loop(spark):
    rng = random.Random(5)
    times = {a: sorted(at(rng.uniform(1, 400)) for _ in range(n)) for a, n in (("busy", 6000), ("calm", 90), ("rare", 3))}
    rows = [(a, str(i), t) for a, ts in times.items() for i, t in enumerate(ts)]
    want = []
    for a, ts in times.items():
        runs = [[ts[0]]]
        for t in ts[1:]:
            runs[-1].append(t) if t - runs[-1][-1] <= dt.timedelta(days=3) else runs.append([t])
        want += [(a, r[0], r[-1], len(r), (n[0] - r[-1]).days if n else None) for r, n in zip(runs, runs[1:] + [None])]
    got = posting_streaks(post_times(spark.createDataFrame(rows, POSTS).repartition(4))).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_orders_go_to_the_posts_before_them(spark):
    stats = spark.createDataFrame([
        (1, 1, at(10, 12), 10), (2, 1, at(10, 12), 0), (3, 2, at(10, 12), 5), (4, 1, at(40), 3), (5, 1, None, 2), (6, 99, at(10), 1)],
        "uid long, member_uid long, regdate timestamp_ntz, total_order long")
    members = spark.createDataFrame([(1, "u1", "", "www.instagram.com/ann/", "n"), (2, "u2", "8", "ann", "y")],
                                    "uid long, user_id string, ig_user_id string, add1 string, add1_connected string")
    profiles = spark.createDataFrame([("7", "ann"), ("70", "ann"), ("8", "bob")], "acnt_id string, acnt_nm string")
    posts = post_times(spark.createDataFrame([
        ("7", "new", at(10, 11)), ("7", "week", at(4, 0)), ("7", "gone", at(3, 12)), ("7", "later", at(10, 13)),
        ("8", "now", at(10, 12))], POSTS))
    got, report = attribute_orders(stats, member_accounts(members, profiles), posts)
    assert {tuple(r) for r in got.collect()} == {("7", "new", 2, 8.75), ("7", "week", 2, 1.25), ("8", "now", 1, 5.0)}
    assert report == {"orders": 21, "uncredited": 6}


@pytest.mark.parametrize("days", [1, 7])
def test_credited_orders_add_up(spark, days):
    rng = random.Random(days)
    posts = spark.createDataFrame([("a", str(i), at(rng.uniform(1, 60))) for i in range(300)], POSTS)
    stats = spark.createDataFrame([(i, 1, at(rng.uniform(1, 60)), i) for i in range(50)],
                                  "uid long, member_uid long, regdate timestamp_ntz, total_order long")
    accounts = spark.createDataFrame([(1, "a")], "uid long, acnt_id string")
    got, report = attribute_orders(stats, accounts, post_times(posts), days)
    assert sum(r.credited_orders for r in got.collect()) == pytest.approx(report["orders"] - report["uncredited"])
