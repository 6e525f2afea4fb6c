"""Scores brought up to date with late counts equal those of a complete run; feeds in several copies count once."""

import datetime as dt

from pyspark.sql import functions as F

from creatorlens.plans.common import PEER_GROUP
from creatorlens.plans.jobs import run_public_job
from creatorlens.plans.queries import score_all_feeds
from creatorlens.plans.rescoring import PeerScoreTable, Rescoring, counts_known, score_changes
from creatorlens.schemas import PUBLIC_FEEDS
from creatorlens.sources.tables import CreatorTables
from frames import data_dir, normalized, spark_rows

AS_OF, FIRST = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2)


def folders(table):
    """Where the current rows of each peer group are stored."""
    return {tuple(r) for r in table.groups().collect()}


def test_an_update_equals_a_complete_run_and_leaves_other_groups_alone(spark, scratch_dir):
    tables = CreatorTables(spark, data_dir("sf0.1"))
    table, whole = (PeerScoreTable(spark, f"{scratch_dir}/{n}") for n in ("scores", "whole"))
    job = Rescoring(tables, AS_OF, table)
    job.publish(before=FIRST)
    first, stored = table.read(), folders(table)
    report = job.update(since=FIRST)
    Rescoring(tables, AS_OF, whole).publish()
    assert normalized(spark_rows(table.read()), 9) == normalized(spark_rows(whole.read()), 9)
    changed = {r[1:3] for r in score_changes(first, table.read()).filter("change <> 'same'").select(
        "change", *PEER_GROUP).distinct().collect()}
    now = folders(table)
    assert {f[:2] for f in now - stored} >= changed and len({f[:2] for f in now - stored}) == report["groups"]
    assert len(now & stored) > 5  # groups without late counts stay where they were
    assert job.update(since=FIRST)["groups"] == 0 and folders(table) == now
    assert normalized(spark_rows(table.read(1)), 9) == normalized(spark_rows(first), 9)


def test_counts_known_at_a_time(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    rows = [("1", dt.date(2025, 1, 1), 5, 1, at(1, 23)), ("1", dt.date(2025, 1, 1), 9, 0, at(3, 1)),
            ("1", dt.date(2024, 12, 29), 99, 9, at(4, 1)), ("2", dt.date(2025, 1, 1), None, 1, at(1, 5)),
            ("2", dt.date(2025, 1, 1), 3, None, at(1, 5)), ("3", dt.date(2025, 1, 6), 3, 3, at(6, 5))]
    loads = spark.createDataFrame(rows, "media_id string, base_ymd date, like_cnt long, cmnt_cnt long, reg_date timestamp_ntz")
    known = lambda before: {tuple(r) for r in counts_known(loads, dt.date(2024, 12, 30), dt.date(2025, 1, 5), before).collect()}
    assert known(FIRST) == {("1", 5, 1), ("2", 3, None)}
    assert known(None) == {("1", 9, 0), ("2", 3, None)}


def test_overlapping_copies_count_once(spark, scratch_dir):
    root = data_dir("odd")
    tables = CreatorTables(spark, root)
    feeds = {name: tables.table(name) for name in PUBLIC_FEEDS}
    part = {name: df.filter(F.rand(3) < 0.6).select(*reversed(df.columns)) for name, df in feeds.items()}
    plain = normalized(spark_rows(run_public_job(spark, root, AS_OF, scratch_dir + "/s", job="plain", members_only=False)[0]))
    assert len(plain) > run_public_job(spark, root, AS_OF, scratch_dir + "/s")[0].count()
    for copies in ({"in_house": feeds, "external": part}, {"external": part, "in_house": feeds}):
        assert normalized(spark_rows(score_all_feeds(spark, root, copies))) == plain
