"""Score table reruns, CSV exports and feed landing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creatorlens.plans.jobs import run_connected_job, run_public_job
from creatorlens.schemas import PUBLIC_SCORE_COLUMNS, RAW_SCHEMAS
from creatorlens.sinks import export_csv, publish_scores, read_csv_export, read_scores
from creatorlens.sources.ingest import ingest_connected_snapshots, ingest_public_snapshots, land, read_quarantine
from frames import data_dir, normalized, spark_rows


def test_rerun_replaces_its_partition_only(spark, scratch_dir):
    root, table = data_dir("sf0.001"), os.path.join(scratch_dir, "scores")
    pub, report = run_public_job(spark, root, dt.date(2025, 1, 2), table)
    first = normalized(spark_rows(pub))
    con, _ = run_connected_job(spark, root, dt.date(2025, 1, 8), table)
    n_con = con.count()
    again, _ = run_public_job(spark, root, dt.date(2025, 1, 2), table)
    assert normalized(spark_rows(again)) == first
    all_rows = read_scores(spark, table)
    assert all_rows.count() == len(first) + n_con
    assert all_rows.groupBy("job", "acnt_id").count().filter(F.col("count") > 1).count() == 0
    assert report.funnel["after_labels"] == len(first)
    assert {m["metric"] for m in report.metric_audit} == {"activity_score", "follow_growth_rate",
                                                          "follower_retention_rate", "avg_post_efficiency"}


def test_scores_lie_in_range_and_are_unique(spark, scratch_dir):
    pub, _ = run_public_job(spark, data_dir("odd"), dt.date(2025, 1, 2), os.path.join(scratch_dir, "s"))
    assert pub.count() == pub.select("acnt_id").distinct().count() > 0
    for m in ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency"):
        lo, hi = pub.agg(F.min(m), F.max(m)).first()
        assert 1.0 <= lo <= hi <= 5.0


def test_csv_export_round_trip(spark, scratch_dir):
    # Made-up rows with a comma, a quote and a line break in text fields.
    rows = [("1", "a,b", "mid", "  뷰티  ", "FOOD", 'x "y"', 1.0000000000000002, 2.5, 3.0, 4.0, 7, "u\nv", "n"),
            ("2", None, "nano", "패션", "PET", None, 1.0, 5.0, 3.0, 1.0, 0, "None", "n")]
    schema = ("acnt_id string, acnt_nm string, influencer_scale_type string, main_interest_category string, "
              "main_category string, top_3_category string, activity_score double, follow_growth_rate double, "
              "follower_retention_rate double, avg_post_efficiency double, member_uid bigint, user_id string, "
              "is_connected string")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, df.schema).select(*PUBLIC_SCORE_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = next(open(os.path.join(path, f), encoding="utf-8").readline() for f in sorted(os.listdir(path))
                  if f.endswith(".csv"))
    assert header.strip() == ",".join(PUBLIC_SCORE_COLUMNS)


def test_landing_counts_and_partition_rerun(spark, scratch_dir):
    out = os.path.join(scratch_dir, "landing")
    counts = ingest_public_snapshots(spark, data_dir("odd"), out)
    rows = counts.collect()
    assert rows and all(r.rows_read == r.rows_written + r.rows_quarantined for r in rows)
    total = {r.table_name: 0 for r in rows}
    for r in rows:
        total[r.table_name] += r.rows_read
    for name, n in total.items():
        assert n == spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").count()
    before = spark.read.parquet(f"{out}/store/profiles").count()
    ingest_public_snapshots(spark, data_dir("odd"), out, tables=("profiles",))
    assert spark.read.parquet(f"{out}/store/profiles").count() == before
    stored = spark.read.parquet(f"{out}/store/posts")
    assert dict(stored.dtypes)["media_id"] == "string"
    assert stored.filter(~F.col("media_id").rlike("^[0-9]+$")).count() == 0


def test_connected_landing_counts(spark, scratch_dir):
    counts = ingest_connected_snapshots(spark, data_dir("sf0.001"), os.path.join(scratch_dir, "landing"))
    rows = counts.collect()
    assert rows and all(r.rows_read == r.rows_written + r.rows_quarantined for r in rows)
    assert {r.table_name for r in rows} == {"profile_series", "profile_insights", "post_insights", "follow_flows"}


def test_quarantine_reasons(spark, scratch_dir):
    # Made-up corrupt feed rows for the test.
    rows = [("123", "a", "N", 5, 1, 1, dt.date(2025, 1, 1), 2025, 1),
            ("12x", "b", "N", 5, 1, 1, dt.date(2025, 1, 1), 2025, 1),
            (None, "c", "N", 5, 1, 1, dt.date(2025, 1, 1), 2025, 1),
            ("456", "d", "N", -1, 1, 1, dt.date(2025, 1, 1), 2025, 1)]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["profiles"])
    out = os.path.join(scratch_dir, "q")
    res = land(spark, raw, "profiles", out, ("year", "week")).first()
    assert (res.rows_read, res.rows_written, res.rows_quarantined) == (4, 1, 3)
    reasons = sorted(r.reason for r in read_quarantine(spark, out, "profiles").collect())
    assert reasons == ["acnt_id not digits", "negative follower_cnt", "null acnt_id"]
    land(spark, raw.filter("acnt_id = '123'"), "profiles", out, ("year", "week"))
    assert read_quarantine(spark, out, "profiles").count() == 0  # the corrected rerun clears it
    assert spark.read.parquet(f"{out}/store/profiles").count() == 1
    land(spark, raw.filter("acnt_id = '12x'"), "profiles", out, ("year", "week"))  # nothing valid is left of the week
    assert spark.read.parquet(f"{out}/store/profiles").count() == 0
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine/profiles").collect()] == ["acnt_id not digits"]


def test_null_partitions_and_line_breaks_in_ids(spark, scratch_dir):
    # Made-up corrupt feed rows for the test.
    rows = [("123", "a", "N", 5, 1, 1, dt.date(2025, 1, 1), None, 1), ("1\n", "b", "N", 5, 1, 1, dt.date(2025, 1, 1), 2025, 1)]
    out = os.path.join(scratch_dir, "q")
    got = land(spark, spark.createDataFrame(rows, RAW_SCHEMAS["profiles"]), "profiles", out, ("year", "week")).collect()
    assert [(r.rows_read, r.rows_written, r.rows_quarantined) for r in got] == [(1, 0, 1)] * 2
    late = [("1", "a", dt.date(2025, 1, 1), None)]
    got = land(spark, spark.createDataFrame(late, RAW_SCHEMAS["profile_insights"]), "profile_insights", out,
               ("load_date",), {"load_date": F.to_date("reg_date")}).first()
    assert (got.load_date, got.rows_written, got.rows_quarantined) == (None, 1, 0)


def test_empty_and_failed_reruns(spark, scratch_dir):
    table, day = os.path.join(scratch_dir, "scores"), dt.date(2025, 1, 2)
    scores = spark.createDataFrame([("1", 2.0)], "acnt_id string, activity_score double")
    publish_scores(scores, table, day, "public")
    first = read_scores(spark, table)
    with pytest.raises(Exception, match="broken"):
        publish_scores(scores.withColumn("acnt_nm", F.raise_error(F.lit("broken")).cast("string")), table, day, "public")
    assert read_scores(spark, table).count() == 1
    publish_scores(scores.limit(0), table, day, "public")
    assert read_scores(spark, table).count() == 0
    assert first.collect()[0].acnt_id == "1"  # an earlier result stays readable


def test_score_history_follows_published_runs(spark):
    from creatorlens.plans import queries as Q
    root = data_dir("sf0.01")
    hist = Q.score_history(spark, root)
    rows = hist.collect()
    assert rows
    latest = {(r.acnt_id, r.metric): r for r in rows if r.as_of == Q.HISTORY_RUNS[-1]}
    first = {(r.acnt_id, r.metric): r.score for r in rows if r.as_of == Q.HISTORY_RUNS[0]}
    for key, r in latest.items():
        assert r.previous_score == first.get(key)
        if r.previous_score is not None:
            assert r.change == pytest.approx(r.score - r.previous_score)
    assert all(r.previous_score is None for r in rows if r.as_of == Q.HISTORY_RUNS[0])
    cur = Q.score_public(spark, root)
    assert {r.acnt_id for r in rows if r.as_of == Q.HISTORY_RUNS[0]} == {r.acnt_id for r in cur.collect()}
