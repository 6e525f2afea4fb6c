"""Account analysis, explained score changes and suspect labels on small made-up tables."""

import datetime as dt
import random
from types import SimpleNamespace

from creatorlens.operators.analysis import account_analysis
from creatorlens.operators.label_audit import suspect_labels
from creatorlens.plans.explain import explain_score_changes
from creatorlens.schemas import PUBLIC_METRICS


def test_analysis_of_an_account(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    rows = [("a", "1", "#One #two_2! #ONE", at(9), 5, 1, 0, 0), ("a", "1", "#one more", None, 7, 1, 0, 0),
            ("a", "2", "#two_2 # alone #é", at(20), 4, 2, 2, 0), ("a", "3", None, at(20), 100, None, 0, 0),
            ("a", "4", "#three", None, 9, 0, 0, 0), ("b", "5", None, None, None, 1, 1, 1)]
    insights = spark.createDataFrame(rows, "acnt_id string, media_id string, media_cn string, reg_dt timestamp_ntz, like_cnt long, "
                                           "cmnt_cnt long, share_cnt long, save_cnt long")
    series = spark.createDataFrame([("a", dt.date(2025, 1, d), n) for d, n in ((1, None), (2, 50), (3, 70), (4, None))],
                                   "acnt_id string, base_ymd date, follower_cnt long")
    got = {r.acnt_id: tuple(r)[1:] for r in account_analysis(insights, series).collect()}
    assert got == {"a": (70, 20, 4, 25 / 3, 9, ["4", "1", "2"], ["two_2", "one", "three", "é"]),
                   "b": (None, None, 1, None, None, [], [])}


def test_a_score_can_fall_through_peers_alone(spark):
    def run(*values):
        rows = [(str(i), "BEAUTY", "nano", *[float(v)] * 4) for i, v in enumerate(values)]
        return SimpleNamespace(enriched=spark.createDataFrame(
            rows, "acnt_id string, main_category string, influencer_scale_type string, " + ", ".join(f"{m} double" for m in PUBLIC_METRICS)))
    got = {(r.acnt_id, r.metric): tuple(r)[2:] for r in explain_score_changes(run(10, 0, 5), run(10, 0, 10, 20)).collect()}
    assert len(got) == 12
    for m in PUBLIC_METRICS:
        assert got["0", m] == (10, 10, 5, 3, 0, -2) and got["1", m] == (0, 0, 1, 1, 0, 0)
        assert got["2", m] == (5, 10, 3, 3, 2, -2)


def test_wrong_labels_are_suspected(spark):
    rng = random.Random(4)
    topics = {c: [f"{c}{i}" for i in range(20)] for c in ("art", "food", "pets")}
    true = {str(100 + i): rng.choice(sorted(topics)) for i in range(90)}
    posts = [(a, str(p), " ".join(rng.choices(topics[c], k=5) + ["the"])) for a, c in true.items() for p in range(4)]
    posts += [("900", "1", " \n"), ("901", "1", "!!"), ("902", "1", "art1")]
    labels = {a: "food" if a == "107" else c for a, c in true.items()} | {"900": "art", "901": "art", "903": "art"}
    true["107"], posts = "art", [p for p in posts if p[0] != "107"] + [("107", "1", "art1 art2 art3")]
    rows = [(a, "x", c, None, "n") for a, c in labels.items()]
    rows += [rows[0], ("902", "x", "art", None, "n"), ("902", "x", "food", None, "n")]  # a repeated row and two labels
    got, report = suspect_labels(
        spark.createDataFrame(rows, "acnt_id string, acnt_nm string, main_category string, top_3_category string, is_connected string"),
        spark.createDataFrame(posts, "acnt_id string, media_id string, media_cn string"))
    got = {r.acnt_id: r for r in got.collect()}
    assert set(got) == set(true) | {"901"}
    assert [a for a in true if got[a].suspect] == ["107"] and got["107"].suggested_category == "art"
    assert report["planted_found"] == 1.0
