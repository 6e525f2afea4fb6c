"""Erasing creators who ask to be forgotten from every stored table.

A run writes all tables without these creators below a new folder and then enters
that folder in the store's list of versions. Readers take the newest version
listed, so they see either all tables as they were or all of them erased. The job's
own stage tables are deleted at its end. The tables it read, and earlier versions,
still hold the creators: their owner deletes them once the new version is in use.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.plans.queries import creator_identities
from creatorlens.schemas import RAW_SCHEMAS
from creatorlens.session import cut_lineage, path_exists, scratch_folder
from creatorlens.sources.tables import table_path

VERSION_SCHEMA = "version string, published_at timestamp"

#: The columns by which rows of a table belong to a creator, with the kind of record they name.
OWNED_BY = {name: (("acnt_id", "account"),) for name, schema in RAW_SCHEMAS.items() if "acnt_id" in schema.names} | {
    "post_counts": (("media_id", "post"),),
    "count_loads": (("media_id", "post"),),
    "campaigns": (("acnt_nm", "handle"),),
    "members": (("uid", "member"),),
    "sellers": (("user_id", "user"),),
    "seller_stats": (("user_id", "user"), ("member_uid", "member")),
}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with all columns it is stored with, declared or not."""
    return spark.read.parquet(table_path(root, name))


def _owned(rows: DataFrame, column: str, kind: str, covered: DataFrame, how: str) -> DataFrame:
    """Rows whose ``column`` names a covered record (left_semi) or does not (left_anti)."""
    ids = covered.filter(F.col("kind") == kind).select(F.col("id").alias("_covered"))
    return rows.join(ids, rows[column].cast("string") == ids["_covered"], how)


def covered_records(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Everything the members in ``requests`` (uid) own, as (kind, id): accounts, handles, members, user ids and posts."""
    asked = requests.select(F.lit("member").alias("kind"), F.col("uid").cast("string").alias("id")).dropna().distinct()
    known = cut_lineage(creator_identities(spark, root).withColumnsRenamed({"record_type": "kind", "record_id": "id"}),
                        "identities")
    creators = known.join(asked, ["kind", "id"], "left_semi").select("creator_id").distinct()
    records = cut_lineage(known.join(creators, "creator_id", "left_semi").select("kind", "id").unionByName(asked).distinct(),
                          "covered_records")
    users = _owned(_stored(spark, root, "members"), "uid", "member", records, "left_semi").select("user_id")
    posts = [_owned(_stored(spark, root, name), "acnt_id", "account", records, "left_semi").select(
        F.col("media_id").cast("string").alias("id")) for name in ("posts", "post_insights")]
    return cut_lineage(records
                       .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct())
                       .unionByName(posts[0].unionByName(posts[1]).distinct().select(F.lit("post").alias("kind"), "id"))
                       .dropna(), "covered")


def forget_creators(spark: SparkSession, root: str, requests: DataFrame, store: str) -> DataFrame:
    """Write every table below ``root`` without the creators of the members in ``requests`` (uid), as a version of ``store``.

    A request covers the member and all accounts, handles and members of the same creator, and with them their posts'
    counts, campaigns and shop statistics. All other rows are kept as they are, repeats and extra columns included.
    Returns table_name, rows_before, rows_erased and rows_kept. Requests of unknown members erase nothing.
    """
    version = uuid.uuid4().hex
    target = f"{store.rstrip('/')}/{version}"
    with scratch_folder(spark, "erasure"):
        covered = covered_records(spark, root, requests)
        for name, owners in OWNED_BY.items():
            rows = _stored(spark, root, name)
            kept = reduce(lambda df, owner: _owned(df, *owner, covered, "left_anti"), owners, rows)
            weekly = [c for c in ("year", "week") if c in rows.columns]
            kept.write.partitionBy(*weekly).parquet(table_path(target, name))
    entry = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(f"{store.rstrip('/')}_versions")
    # Both counts come from the files' footers.
    count = lambda at, name, sign: _stored(spark, at, name).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("table_name"), F.lit(sign).alias("side"), "n")
    counts = reduce(DataFrame.unionByName, [count(at, name, side) for name in OWNED_BY
                                            for at, side in ((root, "before"), (target, "kept"))])
    side = lambda which: F.sum(F.when(F.col("side") == which, F.col("n")).otherwise(0))
    return cut_lineage(counts.groupBy("table_name").agg(
        side("before").alias("rows_before"), (side("before") - side("kept")).alias("rows_erased"),
        side("kept").alias("rows_kept")), "erasure_report")


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the newest complete version of ``store``, to read tables from; None before the first one."""
    versions = f"{store.rstrip('/')}_versions"
    if not path_exists(spark, versions):
        return None
    newest = spark.read.schema(VERSION_SCHEMA).parquet(versions).agg(F.max_by("version", "published_at")).first()[0]
    return f"{store.rstrip('/')}/{newest}"
