"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and sorted
by the digest. A new batch is reduced to one candidate per text, compared with
the index by a sort-merge anti-join that reads the index without shuffling it,
and what is new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.frames import lower_ascii, text_or_empty
from creatorlens.operators.graph import join_groups
from creatorlens.session import cut_lineage, fresh_dir

INDEX_SCHEMA = "digest STRING, keep_id BIGINT"


def text_digest(column: str = "text") -> Column:
    """SHA-256 (hex) of the text with A-Z lower-cased; null counts as the empty text."""
    return F.sha2(lower_ascii(text_or_empty(column)), 256)


class DigestIndex:
    """A digest index stored below ``path``; opening an existing folder continues it.

    The number of buckets stays the same for the life of an index and is kept beside it, in ``<path>_buckets``.
    ``buckets`` sets it for a new index; it defaults to the session's number of shuffle partitions, so that
    a batch is dealt out as any other shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        kept = f"{path.rstrip('/')}_buckets"
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("ignore").parquet(kept)
        self.buckets = spark.read.parquet(kept).first()["buckets"]
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def admit(self, digests: DataFrame) -> DataFrame:
        """Add the new texts of a batch (doc_id, digest); return its texts with the document that stands for each.

        Of equal texts in a batch the largest doc_id stays; a text already in the
        index keeps the document recorded there. Returns digest, keep_id and
        group_size (rows of the batch with that text). An empty batch adds nothing.
        """
        groups = cut_lineage(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                           F.count(F.lit(1)).alias("group_size")), "digest_groups")
        fresh = groups.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append")
         .format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        return groups.select("digest", "group_size").join(self.rows().hint("merge"), "digest")


def deduplicate(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) whether it stays.

    Returns doc_id, keep_id (the row that stays), group_size, kept and
    text_sha256. Other columns of ``docs`` are ignored. A row whose doc_id is null is
    reduced like any other and stays only if no equal text has an id. If a doc_id repeats
    with the same text, each of its rows is reported. ``index_path`` names a
    lasting index to compare with and extend; without it the batch is compared with itself.
    """
    spark = docs.sparkSession
    digests = cut_lineage(docs.select("doc_id", text_digest().alias("digest")), "digests")
    decided = cut_lineage(DigestIndex(spark, index_path or fresh_dir(spark, "digest_index")).admit(digests), "decided")
    return join_groups(digests, decided, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def distinct_documents(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """``docs`` with one row per distinct text (all columns unchanged)."""
    kept = deduplicate(docs, index_path).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
