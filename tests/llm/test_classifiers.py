import random
import zlib

import pytest
from pyspark.sql import functions as F

from creatorlens.llm.quality import score_quality
from creatorlens.llm.toxicity import score_toxicity, thresholds, without_toxic
from llm.texts import documents, odd_texts, sentence


def labelled(spark, spoil, n=600):
    """Documents of which every third is spoilt, with labels, and some odd ones without."""
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(20, 90)) for _ in range(n)]
    texts = [spoil(rng, t) if i % 3 == 0 else t for i, t in enumerate(texts)] + odd_texts()
    docs = documents(spark, texts, score=F.lit("clash"), toxic=F.lit(7),
                     **{c: F.lit("clash") for c in ("_id", "_at", "_label", "_text", "_toxic_id")})
    labels = spark.createDataFrame([(10 + 3 * i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(n)]
                                   + [(10, None, None), (-5, 1, 1)], "doc_id long, quality int, toxic int")
    return docs, labels


def insult(rng, text):
    words = text.split()  # made-up insults: one stem with endings that differ
    for _ in range(2):
        words.insert(rng.randrange(len(words)), "grobnak" + rng.choice(("", "s", "ish", "er", "ity")))
    return " ".join(words)


def junk(rng, text):
    return " ".join(w + rng.choice(("$$$", "%%%", "&&&", "###")) for w in text.split())


@pytest.mark.parametrize("score, spoil, label", [(score_toxicity, insult, "toxic"), (score_quality, junk, "quality")])
def test_held_out_texts_are_told_apart(spark, score, spoil, label):
    docs, labels = labelled(spark, spoil)
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    truth = {r.doc_id: r[label] for r in labels.collect()}
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held) > 50
    again = {r.doc_id: r.score for r in score(docs.repartition(5), labels).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.score, abs=1e-4) for r in rows)


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    docs, labels = labelled(spark, insult, n=900)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    rows = score_toxicity(docs, labels, per_class=4).collect()  # the network only starts with these few
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held) > 50


def test_thresholds_count_every_labelled_text(spark):
    ids = [i for i in range(4000) if zlib.crc32(str(i).encode()) % 5]
    logit = lambda i: 1.5 if i == ids[-1] else 3.0 if i % 2 else 1.0  # a single text decides where the gap ends
    scored = spark.createDataFrame([(i, "en", logit(i)) for i in ids], "doc_id long, language string, logit double")
    labels = spark.createDataFrame([(i, int(logit(i) > 1)) for i in ids], "doc_id long, toxic int")
    assert thresholds(scored, labels) == {"": 1.25, "en": 1.25}


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_without_labels_or_texts(spark, score):
    docs, labels = labelled(spark, insult, n=9)
    assert score(docs, labels.limit(0)).count() == docs.count()
    assert score(docs.limit(0), labels).count() == 0


def test_filtering_keeps_columns_and_clean_texts(spark):
    docs, labels = labelled(spark, insult)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert sum(10 + 3 * i in ids for i in range(600) if i % 3) >= 0.97 * 400
    assert sum(10 + 3 * i in ids for i in range(0, 600, 3)) <= 0.1 * 200
