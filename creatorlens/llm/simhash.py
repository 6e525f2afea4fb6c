"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Texts are near duplicates if their 64-bit fingerprints differ in few bits. Equal
fingerprints are first reduced to one. Fingerprints within the radius agree in at least one
of ``radius + 1`` bands of bits, so every value of a band is a shard with a tree
of its own. A value that very many share is split in the same way by its other bits. Children hang from their parent by integer Hamming distance, and a
search follows only edges whose distance lies within the radius of its own. A shard
reports the links that connect its fingerprints, never all pairs, and links
between shards are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty
from creatorlens.operators.graph import connected_components, join_groups
from creatorlens.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_CODES = 1 << 14  # a band value with more fingerprints is split
_SEED = 42
_BLOCK = 1 << 20  # rows searched together in a task
_PAIRS = 1 << 22  # comparisons held at a time


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: bit i is 1 if it is set in over half of the shingles' hashes; 0 without words.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(block, axis=1, bitorder="little"), axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed long holding the 64 bits) of every row; null counts as the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


class TreeForest:
    """BK-trees over distinct codes, one per group, as flat arrays; ``groups`` must be sorted."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        n = len(codes)
        self.root = np.maximum.accumulate(np.where(np.r_[True, groups[1:] != groups[:-1]], np.arange(n), 0))
        keys, nodes = [], []
        items, slot = np.arange(n), self.root.astype(np.int64)
        while len(items):
            first = np.r_[True, slot[1:] != slot[:-1]]
            heads = items[first]  # the first item of a slot becomes its node, the others go below it
            keys.append(slot[first])
            nodes.append(heads)
            parent = heads[np.cumsum(first) - 1][~first]
            items = items[~first]
            slot = parent * 65 + np.bitwise_count(codes[items] ^ codes[parent])
            order = np.argsort(slot, kind="stable")
            items, slot = items[order], slot[order]
        # The roots are no one's children.
        keys, nodes = np.concatenate(keys[1:] or [np.empty(0, np.int64)]), np.concatenate(nodes[1:] or [np.empty(0, int)])
        order = np.argsort(keys)
        self.child_keys, self.children = keys[order], nodes[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, other item of its group) at most ``radius`` bits apart; queries are item numbers."""
        found = [(np.empty(0, int), np.empty(0, int))]
        node = self.root[queries]
        while len(queries):
            d = np.bitwise_count(self.codes[queries] ^ self.codes[node]).astype(np.int64)
            hit = (d <= radius) & (node != queries)
            found.append((queries[hit], node[hit]))
            low = np.searchsorted(self.child_keys, node * 65 + np.maximum(d - radius, 0))
            high = np.searchsorted(self.child_keys, node * 65 + np.minimum(d + radius, 64), side="right")
            count = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            queries, node = np.repeat(queries, count), self.children[at]
        return tuple(np.concatenate(x) for x in zip(*found))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked items the same, least label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (flat := label[label])).any():
            label = flat


def shard_links(shard: np.ndarray, codes: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, least node it is connected with) inside each shard; rows sorted by shard and node."""
    sizes = np.bincount(np.cumsum(np.r_[False, shard[1:] != shard[:-1]]))
    many = np.repeat(sizes > 1, sizes)
    shard, codes, nodes = shard[many], codes[many], nodes[many]
    if not len(codes):
        return nodes, nodes
    forest, label = TreeForest(codes, shard), np.arange(len(codes))
    work = np.cumsum(np.repeat(sizes[sizes > 1], sizes[sizes > 1]))
    for part in np.split(np.arange(len(codes)), np.unique(np.searchsorted(work, np.arange(_PAIRS, work[-1], _PAIRS)))):
        if len(part):
            label = _merge(label, *forest.within(part, radius))
    linked = label != np.arange(len(label))
    return nodes[linked], nodes[label[linked]]


def _search(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def links(rows):
            u, v = shard_links(rows[0], rows[1].view(np.uint64), rows[2], radius)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        for b in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, b.columns)]
            if len(held[0]) >= _BLOCK:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last shard may go on
                if cut:
                    yield links([h[:cut] for h in held])
                    held = [h[cut:] for h in held]
        if len(held[0]):
            yield links(held)

    return run


def band_shards(groups: DataFrame, max_bits: int, most: int = SHARD_CODES) -> DataFrame:
    """Deal fingerprints (columns fingerprint, node) to shards; any two at most ``max_bits`` apart share one.

    A shard is a band's value. If over ``most`` fingerprints have it, their other bits are cut
    into ``max_bits + 1`` bands again, of which two close fingerprints agree in one, and
    each value of those is a shard. The split values, fewer than fingerprints / ``most`` a band, are broadcast.
    """
    if not max_bits:
        return groups.select(F.col("fingerprint").alias("shard"), "fingerprint", "node")
    code = F.col("fingerprint")
    edges = lambda bits: [(bits * i // (max_bits + 1), bits * (i + 1) // (max_bits + 1)) for i in range(max_bits + 1)]
    part = lambda c, low, high: F.shiftrightunsigned(c, low).bitwiseAND(2 ** (high - low) - 1)
    bands = []
    for i, (low, high) in enumerate(edges(64)):
        shard = F.lit(i * 2 ** 58).bitwiseXOR(part(code, low, high))
        above = F.shiftrightunsigned(code, high) if high < 64 else F.lit(0).cast("long")
        others = above.bitwiseXOR(F.shiftleft(code.bitwiseAND(2 ** low - 1), 64 - high))
        finer = [shard.bitwiseXOR(F.lit((j + 1) * 2 ** 52)).bitwiseXOR(F.shiftleft(part(others, *edge), high - low))
                 for j, edge in enumerate(edges(64 - (high - low)))]
        bands.append(F.struct(shard.alias("shard"), F.array(*finer).alias("finer")))
    rows = groups.select(F.explode(F.array(*bands)).alias("band"), "fingerprint", "node").select(
        "band.*", "fingerprint", "node")
    split = rows.groupBy("shard").count().filter(F.col("count") > most).select("shard", F.lit(True).alias("split"))
    return rows.join(F.broadcast(split), "shard", "left").select(
        F.explode(F.when(F.col("split"), F.col("finer")).otherwise(F.array("shard"))).alias("shard"), "fingerprint", "node")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns per row of ``docs`` (doc_id, text) doc_id, fingerprint (long) and
    component_id, the smallest doc_id it is linked with, itself included. Texts without words
    have fingerprint 0 and are linked like any other. Other columns are ignored; an empty
    table gives an empty result.
    """
    prints = cut_lineage(fingerprint(docs, shingle), "simhash")
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")),
                         "simhash_groups")
    shards = band_shards(groups, max_bits)
    links = (shards.repartition("shard").sortWithinPartitions("shard", "node")
             .mapInArrow(_search(max_bits), "u long, v long"))
    stars = connected_components(links)
    named = cut_lineage(groups.join(stars, "node", "left").select(
        "fingerprint", "n", F.coalesce("component", "node").alias("component_id")), "simhash_components")
    return join_groups(prints, named, "fingerprint", "n").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each group (all columns unchanged)."""
    kept = near_duplicates(docs, shingle, max_bits).filter("doc_id = component_id").select(
        F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi")
