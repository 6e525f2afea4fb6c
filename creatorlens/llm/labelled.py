"""Labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all fitting: every fifth by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of each value (0, 1) of ``label``, never held-out ones, in a fixed order.

    The bound is on what the classifier is fitted with; rows are chosen by a hash
    of their id, so the choice depends neither on partitions nor on order.
    """
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out()).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"), F.xxhash64("doc_id").alias("_at"))
    chosen = [known.filter(F.col("_label") == v).orderBy("_at", "_id").limit(per_class) for v in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_class ids
    texts = docs.select("doc_id", text_or_empty().alias("_text"))
    rows = texts.join(few, texts["doc_id"] == few["_id"]).select("_at", "_id", "_text", "_label")
    return [(r[2], r[3]) for r in sorted(rows.collect())]
