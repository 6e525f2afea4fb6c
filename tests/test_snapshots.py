"""Choosing weekly and daily snapshots, and stopping early when one is missing."""

import datetime as dt

import pytest

from creatorlens.plans.connected import ConnectedRun
from creatorlens.plans.public import PublicRun
from creatorlens.sources.snapshots import (SnapshotMissing, candidate_weeks, choose_weeks, snapshot_days,
                                           weekly_snapshot_pair)
from creatorlens.sources.tables import CreatorTables
from frames import data_dir


def test_candidate_weeks_cross_the_year():
    assert candidate_weeks(dt.date(2024, 12, 30), 2) == [(2024, 52), (2025, 1)]
    assert candidate_weeks(dt.date(2025, 1, 7), 4) == [(2024, 51), (2024, 52), (2025, 1), (2025, 2)]
    assert snapshot_days(dt.date(2025, 1, 8)) == (dt.date(2025, 1, 1), dt.date(2025, 1, 2))


def test_week_one_follows_week_fifty_two(spark):
    t = CreatorTables(spark, data_dir("sf0.001"))
    chosen = choose_weeks({"profiles": t.profiles}, dt.date(2025, 1, 2))
    assert chosen["profiles"] == ((2024, 52), (2025, 1))


def test_week_without_rows_is_skipped(spark):
    rows = [(2024, 50), (2024, 52), (2025, 1)]
    df = spark.createDataFrame(rows, "year int, week int")
    got = weekly_snapshot_pair({"t": df}, dt.date(2025, 1, 7), weeks_back=4).collect()
    assert [(r.prev_year, r.prev_week, r.cur_year, r.cur_week) for r in got] == [(2024, 52, 2025, 1)]


def test_missing_week_stops_the_public_job(spark):
    # post_counts has no rows for the week of 2024-12-16 (ISO 2024-51), so a pair ending there is incomplete.
    with pytest.raises(SnapshotMissing):
        PublicRun.for_date(CreatorTables(spark, data_dir("sf0.001")), dt.date(2024, 12, 17))


def test_missing_day_stops_the_connected_job(spark):
    with pytest.raises(SnapshotMissing):
        ConnectedRun.for_date(CreatorTables(spark, data_dir("sf0.001")), dt.date(2025, 3, 1))


def test_completeness_flags_the_missing_week(spark):
    from creatorlens.plans import queries as Q
    rows = {(r.table_name, r.period): (r.row_count, r.present)
            for r in Q.snapshot_completeness(spark, data_dir("sf0.001")).collect()}
    assert rows[("post_counts", "2024-W51")] == (0, False)
    assert rows[("profiles", "2025-W01")][1] is True
    assert len(rows) == 4 * 4 + 3 * 8
