"""Threshold-scaled document fingerprints.

A text's sketch keeps every hash of its five-word shingles that lies below a
fixed fraction of the hash range. As the threshold does not depend on the text,
the union of two sketches is the sketch of both texts together, and the overlap
of two sketches estimates resemblance and containment even between a note and
a book. The smallest hashes are kept in any case, so that short texts are comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import lower_ascii, next_in_order, text_or_empty

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST = 32  # so many of the smallest hashes are kept even above the threshold
_RANGE = 2 ** 63


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of ``text``; runs of ASCII white space separate words."""
    words = F.filter(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: str, shingle: int = SHINGLE_WORDS) -> Column:
    """The hashes of a text's shingles, repeats included, given its word hashes (column ``words``).

    A shingle's hash combines the hashes of its words and is reduced to 63 bits.
    A text with fewer words than a shingle has one shingle of all its words.
    """
    w = F.col(words)
    return F.when(F.size(w) >= shingle, F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (shingle - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, shingle)]).bitwiseAND(F.lit(_RANGE - 1)))
    ).otherwise(F.array(F.xxhash64(F.array_join(w.cast("array<string>"), " ")).bitwiseAND(F.lit(_RANGE - 1))))


def add_sketch(df: DataFrame, text: str, name: str, shingle: int = SHINGLE_WORDS,
               fraction: float = FRACTION) -> DataFrame:
    """Add the sketch of column ``text`` as ``name``, its hashes ascending."""
    below = int(_RANGE * fraction)
    ascending = lambda hashes: F.sort_array(F.array_distinct(hashes))
    return (df.withColumn("_words", word_hashes(F.col(text)))
            .withColumn("_hashes", shingle_hashes("_words", shingle))
            .withColumn("_below", ascending(F.filter("_hashes", lambda h: h < below)))
            .withColumn(name, F.when(F.size("_below") >= LEAST, F.col("_below")).otherwise(
                F.slice(ascending(F.col("_hashes")), 1, LEAST)))
            .drop("_words", "_hashes", "_below"))


def _complete_to(sketch: Column, fraction: float) -> Column:
    """The largest value up to which ``sketch`` has all hashes of its text; a short text's sketch has every one."""
    return F.when(F.size(sketch) < LEAST, F.lit(_RANGE - 1)).otherwise(
        F.greatest(F.lit(int(_RANGE * fraction) - 1), F.element_at(sketch, -1)))


def _shared(a: Column, b: Column, fraction: float) -> tuple[Column, Column, Column]:
    """The hashes of both sketches up to the largest value for which both are complete."""
    complete = F.least(_complete_to(a, fraction), _complete_to(b, fraction))
    cut = lambda s: F.filter(s, lambda h: h <= complete)
    return cut(a), cut(b), F.size(F.array_intersect(cut(a), cut(b)))


def resemblance(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the shingles of either text that both have (0 to 1)."""
    x, y, both = _shared(a, b, fraction)
    return both / (F.size(x) + F.size(y) - both)


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the shingles of the text behind ``a`` that the text behind ``b`` has (0 to 1)."""
    x, _, both = _shared(a, b, fraction)
    return F.when(F.size(x) > 0, both / F.size(x)).otherwise(0.0)


def merge_sketches(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts taken together."""
    return F.filter(F.sort_array(F.array_union(a, b)), lambda h, i: (h < int(_RANGE * fraction)) | (i < LEAST))


def sketch_text(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, ascending, joined by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (unique doc_id, text), and a version whose second half is replaced.

    The last half of the code points gives way to as many from the start of the
    next document by doc_id (all of a shorter one); the last document is
    followed by the first. Texts are joined to their neighbour by one shuffle on doc_id
    and one of the half texts that move. Null texts count as empty; the likeness
    of two empty texts is 1. Other columns are ignored; an empty table gives an empty result.
    """
    text = docs.select("doc_id", text_or_empty().alias("_text"))
    half = lambda c: F.floor(F.length(c) / 2).cast("int")
    # Both uses below need the same columns, so that Spark shuffles the texts and their sketches once.
    own = add_sketch(text, "_text", "_sketch").repartition("doc_id")
    wanted = (next_in_order(docs, "doc_id").join(text.select("doc_id", half(F.col("_text")).alias("_half")), "doc_id")
              .select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("_taker"), "_half"))
    # What each document hands to the one before it: the start of its text and its sketch.
    given = own.join(wanted, "doc_id").select(F.col("_taker").alias("doc_id"),
                                              F.expr("substring(_text, 1, _half)").alias("_start"),
                                              F.col("_sketch").alias("_next_sketch"))
    edited = own.join(given, "doc_id").withColumn("_edited", F.concat(
        F.substring("_text", F.lit(1), F.length("_text") - half(F.col("_text"))), "_start"))
    return add_sketch(edited, "_edited", "_edited_sketch").select(
        "doc_id", F.length("_text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        sketch_text(F.col("_sketch")).alias("fingerprint"), sketch_text(F.col("_edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("_sketch"), F.col("_edited_sketch")).alias("near_edited"),
        resemblance(F.col("_sketch"), F.col("_next_sketch")).alias("near_next"))
