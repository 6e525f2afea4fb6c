import hashlib
import random

from pyspark.sql import functions as F

from creatorlens.llm import fingerprints as fp
from llm.texts import by_id, documents, odd_texts, sentence


def test_edited_texts_and_neighbours(spark):
    docs = documents(spark, odd_texts(), _text=F.lit("clash"), next_id=F.lit(1))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    got = by_id(fp.fingerprint_with_next(docs))
    assert len(got) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, other, r = row.text or "", after.text or "", got[row.doc_id]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if edited == text:
            assert r.fingerprint == r.edited_fingerprint and r.near_edited == 1
    texts = {}
    for row in rows:
        assert texts.setdefault(row.text or "", got[row.doc_id].fingerprint) == got[row.doc_id].fingerprint


def test_estimates_come_near_the_true_shares_and_sketches_merge(spark):
    rng = random.Random(3)
    words = sentence(rng, 9000).split()
    book, note = " ".join(words), " ".join(words[2000:3500])
    half = " ".join(words[:6000])
    df = spark.createDataFrame([(book, note, half)], "book string, note string, half string")
    for c in df.columns:
        df = fp.add_sketch(df, c, f"s_{c}")
    r = df.select(fp.containment(F.col("s_note"), F.col("s_book")).alias("inside"),
                  fp.containment(F.col("s_book"), F.col("s_note")).alias("covers"),
                  fp.resemblance(F.col("s_half"), F.col("s_book")).alias("alike"),
                  (fp.merge_sketches(F.col("s_book"), F.col("s_note")) == F.col("s_book")).alias("merged")).first()
    assert r.inside == 1 and r.merged
    assert abs(r.covers - 1500 / 9000) < 0.05 and abs(r.alike - 6000 / 9000) < 0.08


def test_likeness_of_short_texts(spark):
    rng = random.Random(8)
    pairs = []
    for n in range(8, 61):
        words = sentence(rng, n).split()
        pairs.append((" ".join(words), " ".join(words[:-n // 3] + sentence(rng, n // 3).split())))
    df = fp.add_sketch(fp.add_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "s_a"), "b", "s_b")
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    for r in df.withColumn("alike", fp.resemblance(F.col("s_a"), F.col("s_b"))).collect():
        x, y = shingles(r.a), shingles(r.b)
        true = len(x & y) / len(x | y)
        assert abs(r.alike - true) < (1e-9 if max(len(x), len(y)) < fp.LEAST else 0.3)
        assert r.alike > 0 or not true


def test_single_and_empty_tables(spark):
    docs = documents(spark, ["one two three four five six"])
    assert fp.fingerprint_with_next(docs).first().near_next == 1
    assert fp.fingerprint_with_next(docs.limit(0)).count() == 0
