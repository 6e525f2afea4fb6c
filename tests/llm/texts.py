"""Small document tables, with odd rows, for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vel", "no", "ip", "dra", "é", "ß")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_texts(seed: int = 1, plain: int = 40) -> list[str | None]:
    """Plain texts and the cases that break naive code: null, empty, blank, repeated, very long, unusual characters."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(plain)]
    texts += [None, "", " \t\n", texts[0], texts[0].upper(), texts[1], "a", "A", "É", "é", "one two", "one  two\n",
              "x" * 30_000, sentence(rng, 6_000), "日本 語 \U0001f600 é", "\x00 nul \x0b tab", " em space"]
    return texts


def documents(spark, texts, **columns):
    """A documents table over ``texts`` with ids 10, 13, 16, ... and rotating sources, one of them null."""
    rows = [(10 + 3 * i, t, "en", (None, "b", "a", "é")[i % 4], len(t) if t is not None else None)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, value in columns.items():
        df = df.withColumn(name, value)
    return df


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
