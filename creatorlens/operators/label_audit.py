"""Finding category labels that contradict what an account posts.

Every labelled account is judged by a naive Bayes model of all the others. No model is fitted per account: the counts of all
accounts are taken once, and each account's own words are taken off those of its label's category.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import is_blank
from creatorlens.operators.category_model import caption_documents, token_counts
from creatorlens.session import cut_lineage

log = logging.getLogger("creatorlens.label_audit")

ALPHA = 1.0  # added to every count of a word in a category


def single_labels(category_labels: DataFrame) -> DataFrame:
    """(acnt_id, main_category) of accounts labelled once; the same label row may come repeatedly."""
    rows = category_labels.distinct().groupBy("acnt_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("main_category").alias("main_category"))
    return rows.filter("rows = 1 AND main_category IS NOT NULL").drop("rows")


def suggest_categories(words: DataFrame, labels: DataFrame) -> DataFrame:
    """The category whose other accounts use an account's words most: acnt_id, main_category, suggested_category.

    ``words`` has (acnt_id, token, n), ``labels`` (acnt_id, main_category). An account without words gets the category with
    most other accounts; ties go to the first name; the only labelled account gets null.
    """
    sizes = words.groupBy("acnt_id").agg(F.sum("n").alias("total"))
    accounts = cut_lineage(labels.join(sizes, "acnt_id", "left").fillna(0, ["total"]), "labelled")
    known = words.join(labels, "acnt_id")
    classes = {r[0]: (r[1], r[2]) for r in accounts.groupBy("main_category").agg(F.count(F.lit(1)), F.sum("total")).collect()}
    names = sorted(classes)  # a few dozen categories
    vocabulary = known.agg(F.count_distinct("token")).first()[0]

    mine = lambda c: (F.col("main_category") == c).cast("int")
    used = known.groupBy("token").agg(*[F.sum(F.when(F.col("main_category") == c, F.col("n")).otherwise(0)).alias(f"c{i}")
                                        for i, c in enumerate(names)])
    fit = lambda i, c: F.sum(F.col("n") * F.log1p((F.col(f"c{i}") - mine(c) * F.col("n")) / ALPHA)).alias(f"s{i}")
    sums = known.join(used, "token").groupBy("acnt_id").agg(*[fit(i, c) for i, c in enumerate(names)]) if names else None

    def score(i: int, c: str) -> Column:
        others, total = F.lit(classes[c][0]) - mine(c), F.lit(classes[c][1]) - mine(c) * F.col("total")
        value = F.log(others) + F.coalesce(f"s{i}", F.lit(0.0)) - F.col("total") * F.log(total + ALPHA * vocabulary)
        return F.when(others > 0, F.struct((-value).alias("value"), F.lit(c).alias("name")))

    if not names:
        return accounts.select("acnt_id", "main_category", F.lit(None).cast("string").alias("suggested_category"))
    best = F.array_min(F.array(*[score(i, c) for i, c in enumerate(names)]))
    return accounts.join(sums, "acnt_id", "left").select("acnt_id", "main_category", best["name"].alias("suggested_category"))


def planted_errors_found(words: DataFrame, labels: DataFrame, wrong: Column) -> float | None:
    """Give the accounts for which ``wrong`` holds the next category in text order; the share that is then suspected."""
    in_order = Window.orderBy("main_category")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("main_category").over(in_order), F.first("main_category").over(everything))
    after = labels.select("main_category").distinct().select("main_category", following.alias("next"))  # one row per category
    planted = cut_lineage(labels.join(F.broadcast(after), "main_category").select(
        "acnt_id", F.when(wrong, F.col("next")).otherwise(F.col("main_category")).alias("main_category")), "planted_labels")
    return suggest_categories(words, planted).filter(wrong).agg(
        F.avg((F.col("suggested_category") != F.col("main_category")).cast("int"))).first()[0]


def suspect_labels(category_labels: DataFrame, *feeds: DataFrame) -> tuple[DataFrame, dict]:
    """Whether the captions of each account labelled once speak for another category, and a report.

    ``feeds`` have captions (acnt_id, media_id, media_cn); accounts without one are left out. The report, logged too,
    has the share of wrong labels that are found when every tenth account gets one (ids ending in 3).
    """
    captions = cut_lineage(caption_documents(*feeds).filter(~is_blank(F.col("media_cn"))), "captions")
    words = cut_lineage(token_counts(captions), "caption_words")
    labels = cut_lineage(single_labels(category_labels).join(captions, "acnt_id", "left_semi"), "single_labels")
    report = {"planted_found": planted_errors_found(words, labels, F.col("acnt_id").endswith("3"))}
    log.info("suspect labels: share of planted wrong labels found %(planted_found)s", report)
    found = suggest_categories(words, labels)
    return found.withColumn("suspect", F.coalesce(F.col("suggested_category") != F.col("main_category"), F.lit(False))), report
