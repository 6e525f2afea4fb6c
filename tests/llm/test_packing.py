import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creatorlens.llm.packing import Capacity, best_fit, cut_documents, pack, sequences
from llm.texts import documents, odd_texts

SCHEMA = "doc_id long, piece int, length long"


def check(rows, capacity=Capacity()):
    """All pieces are placed side by side and no capacity is exceeded; returns the number of sequences."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    assert sorted(held) == list(range(len(held)))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(n * n for _, n in pieces) <= capacity.attention
    return len(held)


@pytest.mark.parametrize("capacity", [Capacity(), Capacity(choose="dot"), Capacity(4096, 6, 3000 ** 2)])
def test_pieces_keep_to_every_capacity(spark, capacity):
    rng = random.Random(2)
    lengths = [min(capacity.longest, int(rng.lognormvariate(5, 1.5)) + 1) for _ in range(6000)] + [capacity.longest] * 40
    rows = [(i % 5000 or None, 0, n) for i, n in enumerate(lengths)]  # ids repeat, some are null
    got = pack(spark.createDataFrame(rows, SCHEMA), capacity).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got) == sorted((r[0] or 0, r[2]) for r in rows)
    n = check(got, capacity)
    least = max(-(-sum(lengths) // capacity.tokens), -(-len(lengths) // capacity.documents))
    if capacity == Capacity():
        assert n <= least * 1.002 + 1


def test_odd_tables(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
    got = pack(spark.createDataFrame([(1, 0, 4096)] * 3 + [(2, 0, 1)], SCHEMA)).collect()
    assert check(got) == 4
    with pytest.raises(ValueError):
        best_fit({5000: 1})


def test_few_groups_for_many_pieces():
    rng = np.random.default_rng(5)
    counts = {int(n): int(c) for n, c in zip(range(1, 4097), rng.integers(0, 10 ** 9, 4096) // np.arange(1, 4097) ** 2)}
    runs = best_fit(counts)
    used = (runs[:, 2].max() + 1) / (sum(n * c for n, c in counts.items()) / 4096)
    assert used < 1.001 and len(runs) < 200_000


def test_sequences_hold_the_ids_of_all_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, odd_texts(), ids=F.lit("clash"), piece=F.lit(3))
    packed = pack(cut_documents(docs, file))
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    got = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(got[r.doc_id]) and (r.length == 4096 or len(got[r.doc_id]) == r.piece * 4096)
        got[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
    tokenizer = Tokenizer.from_file(file)
    assert got == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
