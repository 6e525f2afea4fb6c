"""Forgetting creators: a small store of made-up rows, what stays of it, repeated and failed runs."""

import glob
import os

import pytest

from creatorlens.plans import erasure
from creatorlens.plans.erasure import OWNED_BY, current_version, forget_creators
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.session import cut_lineage, scratch_folder, work_dir

# Account 7 was renamed from ann to ann_kr; members 1 and 2 typed one name each. Account 8 is someone else's.
ROWS = {
    "profiles": [{"acnt_id": "7", "acnt_nm": "ann", "year": 2025, "week": 1}, {"acnt_id": "8", "acnt_nm": "bob", "year": 2025, "week": 1},
                 {"acnt_id": "8", "acnt_nm": "bob", "year": 2025, "week": 1}],
    "profile_series": [{"acnt_id": "7", "year": 2025, "week": 2}, {"acnt_id": "77", "year": 2025, "week": 2}],
    "posts": [{"acnt_id": "7", "media_id": "70", "year": 2025, "week": 1}, {"acnt_id": "8", "media_id": "80", "year": 2025, "week": 1}],
    "post_counts": [{"media_id": 70, "year": 2025, "week": 1}, {"media_id": 80, "year": 2025, "week": 1}, {"media_id": 71, "year": 2025, "week": 1}],
    "count_loads": [{"media_id": 71}, {"media_id": 81}],
    "profile_insights": [{"acnt_id": "7", "acnt_nm": "ann_kr"}],
    "post_insights": [{"acnt_id": "7", "acnt_nm": "ann_kr", "media_id": "71"}, {"acnt_id": None, "acnt_nm": None, "media_id": "72"}],
    "follow_flows": [{"acnt_id": "8", "acnt_nm": "bob"}],
    "members": [{"uid": 1, "user_id": "u1", "add1": "ann"}, {"uid": 2, "user_id": "u2", "add1": "instagram.com/ann_kr/"},
                {"uid": 3, "user_id": "u3", "add1": "bob"}, {"uid": 4, "user_id": "u4"}],
    "sellers": [{"user_id": "u2"}, {"user_id": "u3"}, {"user_id": "U2"}],
    "seller_stats": [{"uid": 1, "member_uid": 3, "user_id": "u1"}, {"uid": 2, "member_uid": 2, "user_id": "other"},
                     {"uid": 3, "member_uid": 3, "user_id": "u3"}],
    "category_labels": [{"acnt_id": 7, "acnt_nm": "ann"}, {"acnt_id": 8, "acnt_nm": "bob"}],
    "campaigns": [{"acnt_nm": "ann"}, {"acnt_nm": "Ann"}, {"acnt_nm": None}],
}
ERASED = {"profiles": 1, "profile_series": 1, "posts": 1, "post_counts": 2, "count_loads": 1, "profile_insights": 1, "post_insights": 1,
          "follow_flows": 0, "members": 2, "sellers": 1, "seller_stats": 2, "category_labels": 1, "campaigns": 1}


@pytest.fixture()
def root(spark, scratch_dir):
    for name, rows in ROWS.items():
        schema = RAW_SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        if name == "campaigns":
            df = df.selectExpr("*", "'kept' AS note")
        df.coalesce(1).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    return f"{scratch_dir}/in"


def asked(spark, *uids):
    return spark.createDataFrame([(u,) for u in uids], "uid long")


def counts(report):
    return {r.table_name: (r.rows_before, r.rows_erased, r.rows_kept) for r in report.collect()}


def test_a_request_covers_everything_of_the_creator(spark, root, scratch_dir):
    store = f"{scratch_dir}/store"
    assert set(OWNED_BY) == set(ROWS) and current_version(spark, store) is None
    got = counts(forget_creators(spark, root, asked(spark, 1, 1, None, 999), store))
    assert got == {t: (len(ROWS[t]), n, len(ROWS[t]) - n) for t, n in ERASED.items()}
    left = current_version(spark, store)
    read = lambda name: spark.read.parquet(f"{left}/{name}.parquet")
    assert sorted((r.acnt_nm or "", r.note) for r in read("campaigns").collect()) == [("", "kept"), ("Ann", "kept")]
    assert [r.acnt_id for r in read("profiles").collect()] == ["8", "8"]
    assert [r.user_id for r in read("seller_stats").collect()] == ["u3"]
    assert dict(read("post_counts").dtypes) == dict(spark.read.parquet(f"{root}/post_counts.parquet").dtypes)
    again = counts(forget_creators(spark, left, asked(spark, 1), store))
    assert again == {t: (len(ROWS[t]) - n, 0, len(ROWS[t]) - n) for t, n in ERASED.items()}
    assert current_version(spark, store) != left


def test_a_member_without_links_and_no_request(spark, root, scratch_dir):
    got = counts(forget_creators(spark, root, asked(spark, 4), f"{scratch_dir}/one"))
    assert {t: c[1] for t, c in got.items() if c[1]} == {"members": 1}
    assert not any(c[1] for c in counts(forget_creators(spark, root, asked(spark), f"{scratch_dir}/none")).values())


def test_a_failed_run_publishes_nothing_and_leaves_no_stage_tables(spark, root, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"
    forget_creators(spark, root, asked(spark, 4), store)
    before = current_version(spark, store)
    monkeypatch.setitem(erasure.OWNED_BY, "missing_table", (("acnt_id", "account"),))
    with pytest.raises(Exception, match="missing_table"):
        forget_creators(spark, root, asked(spark, 1), store)
    assert current_version(spark, store) == before
    assert not glob.glob(os.path.join(work_dir(spark), "erasure-*"))


def test_stage_tables_of_a_block_are_deleted_with_it(spark):
    with scratch_folder(spark, "block") as folder:
        stored = cut_lineage(spark.range(3))
        assert stored.count() == 3 and all(folder in f for f in stored.inputFiles())
    assert not os.path.exists(folder) and "block-" not in cut_lineage(spark.range(3)).inputFiles()[0]
