"""Prepares the ``documents`` table for training, stage by stage.

Each stage is a function of (spark, docs, root) that returns a DataFrame; it is
written as Parquet in the shared folder and read again as the next stage's
input. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.llm import exact_dedup, mixing, pieces, simhash, toxicity
from creatorlens.llm.frames import read_documents, with_file_position
from creatorlens.llm.queries import read_labels, tokenizer_path
from creatorlens.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.without_toxic(docs, read_labels(spark, root))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts the document with the largest id stays."""
    return exact_dedup.distinct_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return simhash.one_per_group(docs, SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents are repeated or left out until the sources meet their weights, and put in training order."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every text gets its piece ids and its training_position, by which the result is sorted."""
    ordered = (with_file_position(docs, "training_position").repartitionByRange("training_position")
               .sortWithinPartitions("training_position"))
    return pieces.encode(ordered, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
