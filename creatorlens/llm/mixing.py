"""Mixing sources to target weights along a training curriculum.

Every source gets a share of the training words and a weight schedule that says
when they are wanted. The integral of the schedule is the source's cumulative
demand; inverting it gives each document the point of training at which it is
due, and a range sort by that point writes the corpus in training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import WORD, running_totals, text_or_empty
from creatorlens.session import cut_lineage

MAX_EPOCHS = 3
FILLERS = 3  # single documents of a source that close the gap to its target
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative demand at the start, middle and end of training, one schedule per weight of ``WEIGHTS``:
#: the heaviest sources fade, the middle ones stay level, the lightest come late.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words each source (columns source, source_size) gives to a mix as large as all sources together.

    Sources in code point order, null last, take the ``weights`` in turn. Shares
    follow the weights, but no target exceeds ``max_epochs`` times its source;
    what is cut off goes to the other sources by weight. In order of
    (cap / weight) the capped sources come first, so two running totals find
    where the cut lies. Adds rank, weight and target.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = running_totals(sources.withColumn("_one", F.lit(1)), order, {"rank": "_one"}).drop("_one")
    turn = (F.col("rank") % len(weights)).cast("int")
    ranked = ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "_cap", F.col("source_size") * max_epochs)
    filled = running_totals(ranked, [F.col("_cap") / F.col("weight"), F.col("rank")],
                            {"_capped": "_cap", "_weights": "weight"})
    total = sources.agg(F.sum("source_size").alias("_total"), F.lit(1).alias("_j"))
    all_weights = ranked.agg(F.sum("weight").alias("_all_weights"), F.lit(1).alias("_j"))
    both = F.broadcast(total.join(all_weights, "_j"))  # a single row
    # The level a source would get if all sources before it were capped and the rest shared by weight.
    level = (F.col("_total") - F.col("_capped")) / F.greatest(F.col("_all_weights") - F.col("_weights"), F.col("weight"))
    levels = filled.withColumn("_j", F.lit(1)).join(both, "_j").withColumn("_level", level)
    free = levels.filter(F.col("_level") * F.col("weight") <= F.col("_cap")).agg(
        F.min_by("_level", F.struct(F.col("_cap") / F.col("weight"), "rank")).alias("_free_level"), F.lit(1).alias("_j"))
    return (levels.join(F.broadcast(free), "_j").withColumn("target", F.least(
        F.col("_cap").cast("double"), F.coalesce(F.col("_free_level") * F.col("weight"), F.col("_cap").cast("double"))))
        .select("source", "source_size", "rank", "weight", "target"))


def due_point(share: Column, schedule: Column) -> Column:
    """The point of training (0 to 1) at which a source has delivered ``share`` (0 to 1) of its words.

    ``schedule`` is an array of relative weights at evenly spaced points, joined
    by straight lines. Its integral is piecewise quadratic and is inverted in the
    piece that holds ``share``.
    """
    pieces = F.size(schedule) - 1
    area = lambda i: (F.get(schedule, i) + F.get(schedule, i + 1)) / 2
    total = F.aggregate(F.sequence(F.lit(0), pieces - 1), F.lit(0.0), lambda a, i: a + area(i))
    want = share * total

    def step(acc, i):
        """Walk the pieces; the first whose area covers what is left yields the point."""
        a, b, left = F.get(schedule, i), F.get(schedule, i + 1), acc["left"]
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0)))
        inside = F.when(left <= 0, 0.0).otherwise(2 * left / (a + root))
        here = acc["at"].isNull() & ((left <= area(i)) | (i == pieces - 1))
        return F.struct((left - area(i)).alias("left"),
                        F.when(here, (i + F.least(inside, F.lit(1.0))) / pieces).otherwise(acc["at"]).alias("at"))

    return F.aggregate(F.sequence(F.lit(0), pieces - 1),
                       F.struct(want.alias("left"), F.lit(None).cast("double").alias("at")), step, lambda acc: acc["at"])


def _fill_gap(rows: DataFrame, may_exceed: bool) -> DataFrame:
    """Take the document of each source that comes closest to what its target lacks; only the last one may exceed it."""
    rows = cut_lineage(rows, "mix")
    taken = F.sum(F.when(F.col("_more") | F.col("_filler"), F.col("size")).otherwise(0))
    gaps = rows.groupBy("source").agg((F.max("_rest") - taken).alias("_gap")).withColumnRenamed("source", "_s")
    open_ = rows.filter(~F.col("_more") & ~F.col("_filler") & (F.col("size") > 0)).join(
        gaps, F.expr("source <=> _s")).filter("size < 2 * _gap" if may_exceed else "size <= _gap")
    best = open_.groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")), "_shuffled", "doc_id"))["doc_id"]
                                       .alias("_best")).select("_best").distinct()
    return (rows.join(best, F.expr("doc_id <=> _best"), "left").withColumn(
        "_filler", F.col("_filler") | (F.col("_best").isNotNull() & ~F.col("_more"))).drop("_best"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
             max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """Say how often and when the mix takes each document of ``docs`` (unique doc_id, text, source).

    Inside a source the documents follow a seeded hash of their id. A target of q whole
    passes and a remainder takes every document q times and the first ones once more, as long as they fit; then single
    documents, anywhere in the source, that come closest to what is missing. Returns doc_id, source,
    size (words), source_size, target, copies, taken (words, repeats counted) and points
    (one point of training per copy). Null texts have no words; documents without words are
    taken as often as their neighbours, for no words; an empty table gives an empty plan.
    """
    sizes = docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("_shuffled"))
    order = [F.col("source").isNull(), F.col("source"), F.col("_shuffled"), F.col("doc_id")]
    placed = cut_lineage(running_totals(sizes, order, {"_before": "size"}), "placed")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_before").alias("_source_start"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_epochs)
    shapes = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in schedules])
    targets = (targets.withColumnRenamed("source", "_s")
               .join(sources.select(F.col("source").alias("_t"), "_source_start"), F.expr("_s <=> _t")).drop("_t")
               .withColumn("_schedule", F.get(shapes, (F.col("rank") % len(schedules)).cast("int"))))
    rows = placed.join(targets, placed["source"].eqNullSafe(targets["_s"])).drop("_s")
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_full") * F.col("source_size")
    rows = (rows.withColumn("_offset", F.col("_before") - F.col("_source_start")).withColumn("_full", full)
            .withColumn("_rest", rest).withColumn("_more", F.col("_offset") + F.col("size") <= F.col("_rest"))
            .withColumn("_filler", F.lit(False)))
    for i in range(FILLERS):
        rows = _fill_gap(rows, may_exceed=i == FILLERS - 1)
    rows = rows.withColumn("copies", (F.col("_full") + (F.col("_more") | F.col("_filler")).cast("int")).cast("int"))
    # A filler's last copy is due where its place in the source falls; the others come one pass after the other.
    share = lambda k: F.when(F.col("_filler") & (k == F.col("_full")), F.col("_offset") / F.col("source_size")).otherwise(
        (F.col("_offset") + k * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0)))
    points = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                                                     lambda k: due_point(F.least(share(k), F.lit(1.0)), F.col("_schedule"))))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies",
                       (F.col("copies") * F.col("size")).alias("taken"),
                       F.coalesce(points, F.array().cast("array<double>")).alias("points"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents in training order: one row per copy that ``plan_mix`` takes, all columns of ``docs`` kept.

    Rows that share a doc_id, or have none, are taken together. Once written, the order lies in the part files; ``frames.with_file_position`` reads it back.
    """
    plan = plan_mix(docs, **settings).select("doc_id", F.explode("points").alias("due")).distinct()
    row = F.struct(*docs.columns).alias("row")  # as one column the table's own names cannot clash
    joined = docs.select(row).join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.repartitionByRange("due", "doc_id").sortWithinPartitions("due", "doc_id").select("row.*")
