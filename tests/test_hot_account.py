"""An account holding a third of all posts: exact results, and no per-post window."""

import datetime as dt
import random

import pytest

from creatorlens.operators import metrics as M
from creatorlens.plans.common import post_summary


def _rows():
    rnd = random.Random(11)
    base = dt.datetime(2024, 9, 1)
    rows = []
    for i in range(40):
        for _ in range(rnd.randint(5, 60)):
            rows.append((f"acct{i}", base + dt.timedelta(seconds=rnd.randint(0, 90 * 86400)),
                         rnd.choice([None, rnd.randint(0, 500)]), rnd.randint(0, 50)))
    hot = len(rows) // 2
    for _ in range(hot):  # the hot account posts every few minutes and ends up with a third of all rows
        rows.append(("hot", base + dt.timedelta(seconds=rnd.randint(0, 90 * 86400)), rnd.randint(0, 500), None))
    return rows


def test_hot_account_activity_and_sums_are_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "acnt_id string, reg_dt timestamp_ntz, like_cnt long, cmnt_cnt long").repartition(8)
    summary = post_summary(df, ("like_cnt", "cmnt_cnt"))
    got = {r.acnt_id: r for r in summary.collect()}
    act = {r.acnt_id: r.avg_upload_interval for r in M.activity_from_summary(summary).collect()}
    by = {}
    for a, t, like, cmnt in rows:
        by.setdefault(a, []).append((t, like, cmnt))
    assert len(by["hot"]) * 3 >= len(rows) - 3
    for a, items in by.items():
        times = sorted(t for t, _, _ in items)
        gaps = [int((t2 - t1).total_seconds() // 86400) for t1, t2 in zip(times, times[1:])]
        mean = sum(gaps) / len(gaps)
        assert act[a] == pytest.approx(0.1 if mean == 0 else mean)
        likes = [x for _, x, _ in items if x is not None]
        assert got[a].rows == len(items) and got[a].n_like_cnt == len(likes) and (got[a].sum_like_cnt or 0) == sum(likes)


def test_window_reads_the_daily_aggregate(spark):
    df = spark.createDataFrame(_rows(), "acnt_id string, reg_dt timestamp_ntz, like_cnt long, cmnt_cnt long")
    text = M.activity_from_summary(post_summary(df, ("like_cnt",)))._jdf.queryExecution().executedPlan().toString()
    below = text[text.index("Window ["):]
    first_agg = next(line for line in below.splitlines() if "HashAggregate(keys=[" in line)
    assert "day" in first_agg and "acnt_id" in first_agg
    assert text.count("Window [") == 1
