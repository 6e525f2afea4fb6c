import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from creatorlens.llm.simhash import band_shards, fingerprint, near_duplicates, one_per_group, shard_links
from creatorlens.operators.graph import connected_components
from llm.texts import by_id, documents, odd_texts, sentence


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(ids, prints, bits):
    least = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, p in zip(ids, prints):
            for j, q in zip(ids, prints):
                if (p ^ q).bit_count() <= bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = odd_texts(plain=60)
    for _ in range(6):
        words = sentence(rng, 400).split()
        for _ in range(12):  # a chain of small edits
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    docs = documents(spark, texts, fingerprint=F.lit("clash"), n=F.lit(1))
    rows = docs.collect()
    prints = [plain_simhash(r.text) for r in rows]
    want, got = components([r.doc_id for r in rows], prints, 3), by_id(near_duplicates(docs))
    assert len(got) == len(rows)
    for r, p in zip(rows, prints):
        assert got[r.doc_id].fingerprint & (2 ** 64 - 1) == p
        assert got[r.doc_id].component_id == want[r.doc_id]
    assert sorted(r.doc_id for r in one_per_group(docs).collect()) == sorted(set(want.values()))
    assert one_per_group(docs).columns == docs.columns


def test_shards_of_many_close_codes_keep_every_link():
    rng = np.random.default_rng(2)
    codes = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
                                      ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64))
                                      for c in rng.integers(0, 2 ** 63, 4, np.uint64)]))
    shard, nodes = np.sort(rng.integers(0, 3, len(codes))), np.arange(len(codes))
    u, v = shard_links(shard, codes, nodes, 2)
    want = {}
    for s in range(3):
        ids = [int(i) for i in nodes[shard == s]]
        want |= components(ids, [int(codes[i]) for i in ids], 2)
    assert dict(zip(u.tolist(), v.tolist())) == {i: c for i, c in want.items() if i != c}


def test_a_band_value_shared_by_many_is_split_without_losing_pairs(spark):
    rng = random.Random(9)
    codes = [rng.getrandbits(48) << 16 | 0xBEEF for _ in range(1500)]
    near = [c ^ sum(1 << b for b in rng.sample(range(64), 3)) for c in codes]
    signed = [(c - (c >> 63 << 64), i) for i, c in enumerate(codes + near)]
    shards, sizes = {}, {}
    for r in band_shards(spark.createDataFrame(signed, "fingerprint long, node long"), 3, most=100).collect():
        shards.setdefault(r.node, set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + 1
    assert all(shards[i] & shards[i + 1500] for i in range(1500))
    assert max(sizes.values()) <= 100


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(200, 201), (201, 200), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 60)} | {201: 200}


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert fingerprint(docs).count() == near_duplicates(docs).count() == one_per_group(docs).count() == 0
