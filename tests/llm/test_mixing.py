import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creatorlens.llm.mixing import MAX_EPOCHS, WEIGHTS, due_point, mix, plan_mix
from llm.texts import documents, odd_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def water_level(sizes):
    """Targets by repeated resharing: the plain form of the rule."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > MAX_EPOCHS * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = MAX_EPOCHS * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_taken_words(spark):
    docs = documents(spark, odd_texts(plain=200), size=F.lit(1), target=F.lit(2))
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 40, F.lit("tiny")).otherwise(F.col("source")))
    sizes, longest = defaultdict(int), defaultdict(int)
    size = {}
    for r in docs.collect():
        size[r.doc_id] = len(WORDS.findall(r.text or ""))
        sizes[r.source] += size[r.doc_id]
        longest[r.source] = max(longest[r.source], size[r.doc_id])
    want, taken, plan = water_level(sizes), defaultdict(int), plan_mix(docs).collect()
    assert len(plan) == docs.count()
    for r in plan:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken <= MAX_EPOCHS * r["size"] and len(r.points) == r.copies
        taken[r.source] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s] / 2 + 1
    assert sum(abs(taken[s] - want[s]) for s in sizes) <= 0.01 * sum(sizes.values())
    assert sorted(plan) == sorted(plan_mix(docs.repartition(5)).collect())


def test_due_points_invert_the_integrated_schedule(spark):
    df = spark.range(101).select((F.col("id") / 100).alias("share"))
    for schedule in ((1.5, 1.0, 0.5), (0.0, 1.0), (2.0, 0.0, 2.0, 1.0), (1.0, 1.0)):
        n = len(schedule) - 1

        def integral(t):
            steps = 2000
            f = lambda x: schedule[min(int(x * n), n - 1)] * (1 - (x * n - min(int(x * n), n - 1))) + schedule[
                min(int(x * n), n - 1) + 1] * (x * n - min(int(x * n), n - 1))
            return sum(f((i + 0.5) * t / steps) for i in range(steps)) * t / steps

        whole = integral(1.0)
        for r in df.select("share", due_point(F.col("share"), F.array(*map(F.lit, map(float, schedule)))).alias("t")).collect():
            assert integral(r.t) / whole == pytest.approx(r.share, abs=2e-3)


def test_small_sources_come_near_their_targets(spark):
    texts = ["w " * n for s in range(12) for n in (200, 40, 60, 25, 10, 5, 150, 80, 15, 7)]
    docs = documents(spark, texts).withColumn("source", F.concat(F.lit("s"), ((F.col("doc_id") - 10) / 30).cast("int")))
    taken = plan_mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    off = [abs(r.taken - r.target) for r in taken]  # ten documents each seldom add up to the target exactly
    assert len(taken) == 12 and sum(off) < 0.06 * sum(r.target for r in taken)
    assert all(o < 0.15 * r.target for o, r in zip(off, taken))


def test_clashing_columns_and_repeated_or_missing_ids(spark):
    docs = documents(spark, ["one two", "three"] * 20, _due=F.lit(1), due=F.lit(2), _id=F.lit(3), row=F.lit(4))
    got = mix(docs)
    assert got.columns == docs.columns and got.count() == plan_mix(docs).agg(F.sum("copies")).first()[0]
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 20, F.col("doc_id")))
    assert mix(odd).filter("doc_id IS NULL").count() >= odd.filter("doc_id IS NULL").count()


def test_mix_keeps_columns_and_repeats_rows(spark):
    docs = documents(spark, odd_texts())
    assert mix(docs).columns == docs.columns
    assert mix(docs).count() == plan_mix(docs).agg(F.sum("copies")).first()[0]
    assert plan_mix(docs.limit(0)).count() == 0 and plan_mix(documents(spark, [None, ""])).count() == 2
