"""The corpus operators applied to the whole ``documents`` table of a folder.

Each function takes (spark, root) and returns a DataFrame with one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import (conversations, exact_dedup, filter_audit, fingerprints, mixing, packing,
                             passages, personal_data, pieces, quality, simhash, token_files, toxicity)
from creatorlens.llm.frames import read_documents, text_or_empty
from creatorlens.session import fresh_dir


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """The ``labels`` table below ``root`` (doc_id, quality, toxic)."""
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sketch, that of an edited version, and its likeness to that and to the next document."""
    return fingerprints.fingerprint_with_next(read_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and when."""
    return mixing.plan_mix(read_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "points")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays among equal texts, ignoring the case of A-Z."""
    return exact_dedup.deduplicate(read_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in each document; counts and digest cover the checked base spans."""
    found = personal_data.find_personal_data(read_documents(spark, root))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
                        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.concat("base", "added")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_documents(spark, root), read_labels(spark, root))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learnt from the labelled ones."""
    return quality.score_quality(read_documents(spark, root), read_labels(spark, root))


def token_layout(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files; where each lies in them and a checksum of its ids, read back."""
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_documents(spark, root), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the long passages of earlier ones."""
    return passages.remove_repeats(read_documents(spark, root))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of each document, and whether decoding them gives back its text."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = read_documents(spark, root).select("doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    coded = pieces.encode(docs, model).select("doc_id", "text_sha256", "piece_ids")
    decoded = F.sha2("decoded", 256)
    return pieces.decode(coded, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                                              decoded.alias("decoded_sha256"),
                                              (decoded == F.col("text_sha256")).alias("restored"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is linked with by near-equal fingerprints."""
    found = simhash.near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``rows``, and a digest of its repaired rows."""
    repair = conversations.repair_conversations(rows)
    line = F.struct("position", F.concat_ws(":", "role", "text").alias("line"))
    digests = repair.repaired().groupBy(F.struct("conv_id").alias("conversation")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(line))["line"], "\n"), 256).alias("repaired_sha256"))
    report = repair.report().withColumn("conversation", F.struct("conv_id"))
    return report.join(digests, "conversation", "left").drop("conversation").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each language, alone and after each other, in all orders."""
    return filter_audit.audit_filters(read_documents(spark, root), read_labels(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of at most 4,096 tokens."""
    cut = packing.cut_documents(read_documents(spark, root), tokenizer_path("word_bpe_49k.json"))
    pieces_ = cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces_).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
