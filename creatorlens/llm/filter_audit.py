"""What text filters remove in the presence of each other, in every order in which they can run.

A document that fails several filters is removed by whichever comes first. Every document is therefore reduced to
the set of filters it fails; the documents of each set are counted once, and all orders are worked out
from these counts alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import WORD, text_or_empty
from creatorlens.session import cut_lineage


def too_short(text: Column) -> Column:
    """Fewer than 100 words."""
    return F.regexp_count(text, F.lit(WORD)) < 100


def repetitive(text: Column) -> Column:
    """Fewer than 80 different words in 100."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return 100 * F.size(F.array_distinct(words)) < 80 * F.size(words)


def shouting(text: Column) -> Column:
    """More than 10 capitals A-Z in 100 characters."""
    return 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)


def has_symbols(text: Column) -> Column:
    """Any character that is common in markup and code."""
    return text.rlike("[#$%&*|]")


TEXT_FILTERS = {"A": too_short, "B": repetitive, "C": shouting, "D": has_symbols}
REPEATS = "E"  # the filter against texts that came earlier


def repeats_of_earlier(docs: DataFrame) -> DataFrame:
    """The doc_id of every document whose exact text a document with a smaller doc_id has too.

    Only documents whose hash occurs twice take part with their texts. They are held against the first document
    of each text, so a text with very many copies makes no pairs among them.
    """
    hashed = docs.select("doc_id", text_or_empty().alias("text")).withColumn("hash", F.xxhash64("text"))
    # Stored first, so that Spark can split the documents of a very frequent hash in the join.
    twice = cut_lineage(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "twice")
    copies = cut_lineage(hashed.join(twice, "hash", "left_semi"), "copies")
    first = cut_lineage(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id")), "firsts")
    later, earlier = copies.alias("later"), first.alias("earlier")
    same = (F.col("later.hash") == F.col("earlier.hash")) & (F.col("later.text") == F.col("earlier.text"))
    return later.join(earlier, same & (F.col("earlier.doc_id") < F.col("later.doc_id")), "left_semi").select("doc_id")


def failed_filters(docs: DataFrame, filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS) -> DataFrame:
    """Per document and filter set one row (doc_id, part, fails), whose bits in ``fails`` are yet to be united.

    Bit i stands for the i-th filter; the last one is ``REPEATS``. ``part`` is the language, empty if
    unknown, and null in the rows of repeated texts.
    """
    text = text_or_empty()
    bits = sum((F.when(f(text), 1 << i).otherwise(0) for i, f in enumerate(filters.values())), F.lit(0))
    own = docs.select("doc_id", F.coalesce(F.col("lang"), F.lit("")).alias("part"), bits.cast("int").alias("fails"))
    again = repeats_of_earlier(docs).select("doc_id", F.lit(None).cast("string").alias("part"),
                                            F.lit(1 << len(filters)).alias("fails"))
    return own.unionByName(again)


def audit_filters(docs: DataFrame, labels: DataFrame,
                  filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS) -> DataFrame:
    """For each language, order of the filters and step in it what that step removes.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are ignored. A null text
    counts as empty. Documents that share a doc_id, or have none, count as one that fails what any of them fails.
    Columns, all numbers of documents: kept after the step; removed by it; redundant, which fail its
    filter but went before; unique_fails, which fail no other filter; good_lost and toxic_lost, removed ones
    labelled so; shapley, what the filter removes in all orders together. An empty table gives no rows.
    """
    letters = "".join(filters) + REPEATS
    marks = labels.select("doc_id", *[F.when(F.col(c) == 1, 1).otherwise(0).alias(n)
                                      for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = failed_filters(docs, filters).unionByName(marks, allowMissingColumns=True)
    each = rows.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("fails").alias("fails"),
                                      F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    sets = each.filter("part IS NOT NULL").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(letters)])
    steps = (sets.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))))
    set_of = lambda text: sum((F.when(F.contains(text, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(letters)),
                              F.lit(0))
    steps = steps.withColumns({"own": set_of(F.substr("filter_order", "step", F.lit(1))),
                               "before": set_of(F.substr("filter_order", F.lit(1), F.col("step") - 1))})
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    hit, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    count = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")
    # In all orders together each of the k filters that a document fails removes it equally often.
    share = F.col("n") * F.floor(F.lit(factorial(len(letters))) / F.greatest(F.bit_count(fails), F.lit(1)))
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~hit & ~gone).alias("kept"), count(hit & ~gone).alias("removed"), count(hit & gone).alias("redundant"),
        count(fails == own).alias("unique_fails"), count(hit & ~gone, "good").alias("good_lost"),
        count(hit & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(hit, share).otherwise(0)).cast("long").alias("shapley"))
