import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creatorlens.llm import passages
from creatorlens.llm.passages import remove_repeats, repeated_strings, stretches
from llm.texts import by_id, documents, odd_texts, sentence


def plain_removal(rows, length=50):
    """Look every string up in a table of the first document that holds it."""
    data = {r.doc_id: (r.text or "").encode() for r in rows}
    first = {}
    for doc in sorted(data):
        for i in range(len(data[doc]) - length + 1):
            first.setdefault(data[doc][i:i + length], doc)
    out = {}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\x00") if x])
        out[doc] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_removed_bytes_equal_a_lookup_of_every_string(spark):
    rng = random.Random(8)
    shared = [sentence(rng, n) for n in (9, 12, 40, 200)] + ["ab" * 60, "x" * 49, "y" * 50, "z" * 51]
    texts = odd_texts(plain=30)
    for _ in range(60):
        parts = [sentence(rng, rng.randint(0, 15)) for _ in range(4)]
        texts.append(" ".join(p + rng.choice(shared + [""]) for p in parts))
    texts += [shared[3]] * 20 + [shared[3][7:], "é" * 30, "é" * 30 + "e", "x" * 400, "ab" * 300]
    docs = documents(spark, texts, block=F.lit("clash"))
    want, got = plain_removal(docs.collect()), by_id(remove_repeats(docs))
    assert len(got) == len(want)
    for doc, r in got.items():
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[doc], doc


def test_intervals_are_the_distinct_strings():
    rng = np.random.default_rng(3)
    for text in (rng.integers(97, 99, 400), np.tile([97, 98, 99], 80), rng.integers(0, 255, 90)):
        text = text.astype(np.uint8)
        for length in (21, 50):
            order, boundary = repeated_strings(text, length)
            ring = bytes(np.resize(text, len(text) + length))
            strings = [ring[i:i + length] for i in order]
            assert boundary.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_stretches_of_joined_texts_are_those_of_each_text():
    rng = random.Random(5)
    texts = [sentence(rng, n).encode() for n in (0, 1, 30, 9, 0, 0, 80, 2)] + [b"x" * 49, b"y" * 50, b"ab" * 40, b""]
    cut = lambda parts: stretches(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]))
    hashes, starts, ends, owner = cut(texts)
    begin = np.cumsum([0] + [len(t) for t in texts])
    for i, text in enumerate(texts):
        own = owner == i
        alone = cut([text])
        assert hashes[own].tolist() == alone[0].tolist()
        assert (starts[own] - begin[i]).tolist() == alone[1].tolist()
        assert (ends[own] - begin[i]).tolist() == alone[2].tolist()


def test_stretches_that_are_all_alike_are_not_sorted(monkeypatch):
    sorted_bytes = []
    plain = passages.repeated_strings
    monkeypatch.setattr(passages, "repeated_strings", lambda text, n: sorted_bytes.append(len(text)) or plain(text, n))
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(40)] * 2
    block = pa.table({"block": pa.array([0] * 80, pa.int32()), "doc_id": list(range(80)), "text": texts})
    hashes = passages._hashes_of_block(1, 50)(block)
    found = passages._stretches_of_block(1, 50)(block, passages._repeats_of_shard(hashes))
    verdicts = passages._verdicts_of_shard(50)(found)
    assert sum(sorted_bytes) == 0
    rows = passages._removals_of_block(1, 50)(block, verdicts).to_pylist()
    assert [r["n_removed"] for r in rows] == [0] * 40 + [len(t.encode()) for t in texts[40:]]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
