"""Streaming upkeep ends equal to the batch answer, across batches and a restart."""

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from creatorlens.operators.metrics import pivot_follow_flows
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.sources.tables import read_table
from creatorlens.streaming import jobs as ST
from creatorlens.streaming.changelog import create_log, update_current, write_batch
from frames import data_dir, normalized, spark_rows


def _split_by_day(table: str, src_root: str, dest: str, column: str = "reg_date"):
    """Write the table as one file per load day (the order the days arrive in is shuffled)."""
    os.makedirs(dest, exist_ok=True)
    t = pq.read_table(f"{src_root}/{table}.parquet")
    days = sorted(set(pc.strftime(t[column], format="%Y-%m-%d").to_pylist()))
    order = days[1::2] + days[0::2]
    files = []
    for i, d in enumerate(order):
        part = t.filter(pc.equal(pc.strftime(t[column], format="%Y-%m-%d"), d))
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return files


def _run_in_two_goes(spark, scratch_dir, table, start, current, compact=None):
    staged = os.path.join(scratch_dir, "all")
    files = _split_by_day(table, data_dir("sf0.01"), staged)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    ST.run_to_end(start(spark, incoming, log, ckpt, max_files_per_trigger=2))
    if compact is not None:
        assert compact(spark, log) is not None
    for f in files[half:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    ST.run_to_end(start(spark, incoming, log, ckpt, max_files_per_trigger=2))
    return current(spark, log)


def test_follow_flows_stream_equals_batch_pivot(spark, scratch_dir):
    got = _run_in_two_goes(spark, scratch_dir, "follow_flows", ST.start_follow_flows_daily, ST.current_follow_flows,
                           ST.compact_follow_flows)
    want = pivot_follow_flows(read_table(spark, data_dir("sf0.01"), "follow_flows"))
    assert normalized(spark_rows(got)) == normalized(spark_rows(want.select(*got.columns)))


def test_profile_series_upsert_one_row_per_day(spark, scratch_dir):
    got = _run_in_two_goes(spark, scratch_dir, "profile_series", ST.start_profile_series_upsert,
                           ST.current_profile_series, ST.compact_profile_series)
    src = read_table(spark, data_dir("sf0.01"), "profile_series")
    assert got.count() == src.select("acnt_id", "base_ymd").distinct().count()
    assert got.groupBy("acnt_id", "base_ymd").count().filter("count > 1").count() == 0


def test_post_insights_latest_restart(spark, scratch_dir):
    got = _run_in_two_goes(spark, scratch_dir, "post_insights", ST.start_post_insights_latest, ST.current_post_insights,
                           ST.compact_post_insights)
    src = read_table(spark, data_dir("sf0.01"), "post_insights")
    assert got.select("media_id").distinct().count() == src.select("media_id").distinct().count()
    top = src.groupBy("media_id").agg({"reg_date": "max"}).withColumnRenamed("max(reg_date)", "top")
    assert got.join(top, "media_id").filter("reg_date <> top").count() == 0


def test_series_upsert_equals_batch_answer_without_compaction(spark, scratch_dir):
    from frames import duck
    from creatorlens.plans.oracle import oracle_queries
    got = _run_in_two_goes(spark, scratch_dir, "profile_series", ST.start_profile_series_upsert,
                           ST.current_profile_series)
    want = duck(data_dir("sf0.01")).sql(oracle_queries()["stream_profile_series_upsert"]).fetchall()
    assert normalized(spark_rows(got)) == normalized([tuple(r) for r in want])


def test_tables_are_plain_parquet_after_each_batch_and_compaction_repeats(spark, scratch_dir):
    # Made-up flow rows; the second batch brings a late row for the first day.
    day, later = dt.date(2025, 1, 1), dt.datetime(2025, 1, 3)
    batches = [[("1", "a", day, "FOLLOWER", 10, later), ("2", "b", day, "FOLLOWER", 3, later)],
               [("1", "a", day, "FOLLOWER", 20, later), ("1", "a", day, "NON_FOLLOWER", 4, later)]]
    incoming, log = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "log")
    want = [{("1", 10.0, 0.0), ("2", 3.0, 0.0)}, {("1", 15.0, 4.0), ("2", 3.0, 0.0)}]
    for rows, expected in zip(batches, want):
        spark.createDataFrame(rows, RAW_SCHEMAS["follow_flows"]).write.mode("append").parquet(incoming)
        ST.run_to_end(ST.start_follow_flows_daily(spark, incoming, log, os.path.join(scratch_dir, "ckpt")))
        stored = spark.read.parquet(f"{log}_current").filter("acnt_id IS NOT NULL")
        assert {(r.acnt_id, r.new_follower, r.unfollowed) for r in stored.collect()} == expected
        assert ST.compact_follow_flows(spark, log) == ST.compact_follow_flows(spark, log)


def test_a_batch_reads_only_its_own_rows_and_the_parts_it_touches(spark, scratch_dir):
    # Made-up flow rows of many accounts, then one batch for a single account.
    day, later = dt.date(2025, 1, 1), dt.datetime(2025, 1, 3)
    log, schema = os.path.join(scratch_dir, "log"), ST.FLOW_LOG_SCHEMA
    create_log(spark, log, schema, ST.FLOW_SCHEMA)

    def batch(number, rows):
        write_batch(ST._batch_flows(spark.createDataFrame(rows, RAW_SCHEMAS["follow_flows"])), log, number)
        update_current(spark, log, schema, number, "acnt_id", ST._mean_flows, ST.FLOW_SCHEMA)
        files = spark.read.parquet(f"{log}_current").select("bucket", "_metadata.file_path").distinct().collect()
        return {r.bucket: r.file_path for r in files}, {r.acnt_id: r.new_follower for r in ST.current_follow_flows(spark, log).collect()}

    parts, first = batch(0, [(str(i), "x", day, "FOLLOWER", 10, later) for i in range(40)])
    assert len(parts) > 2 and set(first.values()) == {10.0}
    for name in ("batch_id=0", "batch_id=-1"):  # earlier batches are no longer needed
        os.rename(f"{log}/{name}", os.path.join(scratch_dir, name))
    late = [("7", "x", day, "FOLLOWER", 20, later)]
    after, second = batch(1, late)
    assert second == first | {"7": 15.0} and sum(after[b] != parts[b] for b in parts) == 1
    assert batch(1, late) == (after, second)  # a replay changes nothing


def test_a_missing_log_raises(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        ST.compact_follow_flows(spark, os.path.join(scratch_dir, "nothing"))
