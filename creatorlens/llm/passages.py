"""Removing long passages that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Every such string is dealt to a shard by the least hash
inside it, so equal strings meet whatever surrounds them. Hashes alone first
tell which strings can repeat; only stretches around those travel. A shard sorts its
stretches into a Burrows-Wheeler transform and extends intervals backwards,
breadth first: the boundaries found in round n are the places where neighbouring
suffixes share fewer than n bytes. It stops at ``LENGTH``, when each interval
left is one repeated string.

Documents are kept in blocks, in a table bucketed by block, and talk to the
shards in blocks: whatever repeats inside a block is sent once, so a passage that
a third of all documents share costs each shard one row per block.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty
from creatorlens.session import fresh_dir

LENGTH = 50
_SEED_BYTES = 20  # bytes per hash; a string of LENGTH bytes holds LENGTH - 19 of them
_TOGETHER = 1 << 17  # bytes of short texts that are hashed together
_LAST = np.iinfo(np.int64).max
_FIRST_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def stretches(data: np.ndarray, sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches whose strings of ``length`` bytes have the same least hash.

    ``data`` holds texts of ``sizes`` bytes one after the other. Returns hashes, starts, ends and the number of the text.
    """
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    h, parts = data.astype(np.uint64), []
    for i, factor in enumerate(_FIRST_FACTORS):  # hashes of 2, 4, 8 and 16 bytes
        h = h[:-(1 << i)] * factor + h[1 << i:]
        parts.append(h)
    h = h[:len(data) - _SEED_BYTES + 1] * _FIRST_FACTORS[0] + parts[1][16:]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    window, done = length - _SEED_BYTES + 1, 1
    while 2 * done <= window:
        h, done = np.minimum(h[:-done], h[done:]), 2 * done
    if window > done:
        h = np.minimum(h[:done - window], h[window - done:])
    first = np.cumsum(sizes) - sizes
    beyond = first + np.maximum(sizes - length + 1, 0)  # from here on strings would reach into the next text
    cut = np.ones(len(h) + 1, bool)
    cut[1:-1] = h[1:] != h[:-1]
    cut[np.minimum(np.concatenate([first, beyond]), len(h))] = True
    cuts = np.flatnonzero(cut)
    text = np.searchsorted(first, cuts[:-1], "right") - 1
    inside = cuts[:-1] < beyond[text]
    starts = cuts[:-1][inside]
    return h[starts], starts, cuts[1:][inside] + length - 1, text[inside]


def _shard_key(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard in the upper half, 32 bits of the hash in the lower one."""
    return (hashes >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _ordered_places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The places of ``keys`` (of so many bits) in ascending order; key and place are sorted as one number if they fit."""
    low = len(keys).bit_length()
    if bits + low > 64:
        return np.argsort(keys)
    both = np.sort(keys << np.uint64(low) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64((1 << low) - 1)).astype(np.int64)


def repeated_strings(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order and whether each starts a new interval, i.e. differs from the one
    before it within ``length`` bytes."""
    n = len(text)
    room = 64 - n.bit_length()  # bits for a key beside a place in the text
    present = np.bincount(text, minlength=256) > 0
    code = (np.cumsum(present) - 1).astype(np.uint64)[text]
    bits = max(int(code.max()).bit_length(), 1)
    rank, step = code, room // bits
    for i in range(1, step):
        rank = rank << np.uint64(bits) | np.roll(code, -i)
    order = _ordered_places(rank, step * bits)
    while step < length:  # sort by as many of the ranks that follow each other as fit
        ordered = rank[order]
        place = np.empty(n, np.uint64)
        place[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        bits = max(int(place.max()).bit_length(), 1)
        rank, times = place, min(max(room // bits, 2), -(-length // step))
        for i in range(1, times):
            rank = rank << np.uint64(bits) | np.roll(place, -i * step)
        order, step = _ordered_places(rank, times * bits), times * step
    order = order.astype(np.int32)
    transform, first = text[order - 1], text[order]
    after = np.argsort(transform, kind="stable").astype(np.int32)  # where the suffix one byte shorter stands
    before = np.empty(n, np.int32)
    before[after] = np.arange(n, dtype=np.int32)
    boundary = np.r_[True, first[1:] != first[:-1]]
    # Most neighbours stay neighbours when their first byte goes; only the others need to look between.
    near = np.r_[False, after[1:] == after[:-1] + 1]
    open_ = np.flatnonzero(~boundary & ~near).astype(np.int32)
    here, above, new = after[open_], after[open_ - 1], np.flatnonzero(boundary)
    for _ in range(length - 1):
        if 16 * len(open_) < n:  # look the few open places up among the new boundaries
            ordered = np.sort(new)
            split = np.searchsorted(ordered, here, "right") != np.searchsorted(ordered, above, "right")
        else:
            found = np.zeros(n, bool)
            found[new] = True
            count = np.cumsum(found, dtype=np.int32)
            split = count[here] != count[above]
        extended = before[new]
        new = np.concatenate([extended[near[extended] & ~boundary[extended]], open_[split]])
        if not len(new):
            break
        boundary[new] = True
        open_, here, above = open_[~split], here[~split], above[~split]
    return order, boundary


def earliest_documents(parts: list[bytes], docs: np.ndarray,
                       length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes in each part the smallest document that holds it, in runs of equal ones.

    ``docs`` has the smallest document of each part. Returns the number of runs of each part, then the sizes and the
    documents of all runs. Parts are separated by a byte that UTF-8 never uses.
    """
    sizes = np.array([len(p) + 1 for p in parts])
    text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)
    owner = np.repeat(docs, sizes)
    whole = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) > length
    owner[~whole] = _LAST  # too close to the part's end
    order, boundary = repeated_strings(text, length)
    intervals = np.flatnonzero(boundary)
    by_place = np.empty(len(text), np.int64)
    by_place[order] = np.repeat(np.minimum.reduceat(owner[order], intervals), np.diff(intervals, append=len(text)))
    found = by_place[whole]
    first = np.cumsum(sizes - length) - (sizes - length)
    cut = np.ones(len(found), bool)
    cut[1:] = found[1:] != found[:-1]
    cut[first] = True
    cuts = np.flatnonzero(cut)
    return (np.diff(np.searchsorted(cuts, first), append=len(cuts)), np.diff(cuts, append=len(found)), found[cuts])


def _column(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]


def _texts(table: pa.Table, length: int):
    """The texts of a block, many short ones at a time: ids, sizes and bytes of the texts, and their stretches."""
    ids = np.array(table.column("doc_id").fill_null(_LAST).to_pylist(), np.int64)
    texts, size, at = [], 0, 0
    for n, text in enumerate(table.column("text"), 1):
        texts.append(text.as_py().encode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= _TOGETHER or n == len(ids):
            data, sizes = b"".join(texts), np.array([len(t) for t in texts])
            yield ids[at:n], sizes, data, stretches(np.frombuffer(data, np.uint8), sizes, length)
            texts, size, at = [], 0, n


def _among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which keys the sorted, not empty ``wanted`` holds."""
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def _by_shard(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Slices of sorted keys that belong to the same shard."""
    shard = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(keys) else []
    return [(int(shard[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(fields)],
                                [n for n, _ in fields])


_HASHES = "shard int, block int, keys binary, often binary"
_REPEATS = "block int, keys binary"
_STRETCHES = "shard int, block int, keys binary, sizes binary, least binary, most binary, data binary"
_VERDICTS = "block int, keys binary, stretches binary, runs binary, sizes binary, least binary"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _hashes_of_block(shards: int, length: int):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        own = [_shard_key(found[0], shards) for *_, found in _texts(table, length)]
        keys, counts = np.unique(np.concatenate(own), return_counts=True)
        low = keys.astype("<u4")
        return _table([(s, block, low[at].tobytes(), np.packbits(counts[at] > 1).tobytes())
                       for s, at in _by_shard(keys)], _HASHES)

    return run


def _repeats_of_shard(table: pa.Table) -> pa.Table:
    """Tell each block which of its hashes occur more than once."""
    shard, blocks = table.column("shard")[0].as_py(), table.column("block").to_pylist()
    keys = _column(table, "keys", "<u4")
    often = [np.unpackbits(o, count=len(k)).astype(bool) for o, k in zip(_column(table, "often", np.uint8), keys)]
    values, slot, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    shared = counts > 1
    shared[slot[np.concatenate(often)]] = True
    hit, rows, at = shared[slot], [], 0
    for block, k in zip(blocks, keys):
        found = k[hit[at:at + len(k)]].astype("<u8") | np.uint64(shard << 32)
        at += len(k)
        if len(found):
            rows.append((block, found.tobytes()))
    return _table(rows, _REPEATS)


def _stretches_of_block(shards: int, length: int):
    def run(table: pa.Table, repeats: pa.Table) -> pa.Table:
        if not table.num_rows or not repeats.num_rows:
            return _table([], _STRETCHES)
        block = table.column("block")[0].as_py()
        wanted = np.sort(np.concatenate(_column(repeats, "keys", "<u8")))
        found: dict[bytes, list[int]] = {}
        for docs, _, data, (hashes, starts, ends, text) in _texts(table, length):
            keys = _shard_key(hashes, shards)
            hit = _among(keys, wanted)
            for key, doc, a, b in zip(keys[hit].tolist(), docs[text[hit]].tolist(), starts[hit].tolist(),
                                      ends[hit].tolist()):
                seen = found.setdefault(data[a:b], [key, doc, doc])
                if doc < seen[1]:
                    seen[1] = doc
                elif doc > seen[2]:
                    seen[2] = doc
        parts = list(found)
        keys, least, most = np.array(list(found.values()), np.int64).reshape(-1, 3).T
        order = np.argsort(keys, kind="stable")
        sizes = np.array([len(p) for p in parts])
        return _table([(shard, block, keys[at].astype("<u4").tobytes(), sizes[at].astype("<u4").tobytes(),
                        least[at].astype("<i8").tobytes(), most[at].astype("<i8").tobytes(),
                        b"".join([parts[n] for n in at.tolist()]))
                       for shard, own in _by_shard(keys[order].astype(np.uint64)) for at in [order[own]]], _STRETCHES)

    return run


def _verdicts_of_shard(length: int):
    """Tell each block the earliest document of every string in its stretches, in runs of equal ones.

    Equal strings have the same least hash. So a stretch that is the only one with its hash, however many documents
    hold it, shares no string with others, and only the rest is sorted.
    """
    def run(table: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        least: list[int] = []
        hashes: list[int] = []
        blocks = []
        for keys, sizes, low, high, data in zip(*[_column(table, c, k) for c, k in (
                ("keys", "<u4"), ("sizes", "<u4"), ("least", "<i8"), ("most", "<i8"))], table.column("data").to_pylist()):
            own, end = [], 0
            for key, size, doc in zip(keys.tolist(), sizes.tolist(), low.tolist()):
                part, end = data[end:end + size], end + size
                n = number.setdefault(part, len(least))
                if n == len(least):
                    least.append(doc)
                    hashes.append(key)
                elif doc < least[n]:
                    least[n] = doc
                own.append(n)
            blocks.append((np.array(own), high))
        parts, earliest = list(number), np.array(least, np.int64)
        names = np.array([xxhash.xxh64_intdigest(p) for p in parts], "<u8")
        _, slot, count = np.unique(np.array(hashes, "<u4"), return_inverse=True, return_counts=True)
        # Every part has one run at first; those of parts that may share strings are appended and take its place.
        runs, begin = np.ones(len(parts), np.int64), np.arange(len(parts))
        sizes, first = np.array([len(p) - length + 1 for p in parts]), earliest.copy()
        mixed = np.flatnonzero(count[slot] > 1)
        if len(mixed):
            runs[mixed], own_sizes, own_first = earliest_documents([parts[n] for n in mixed.tolist()], earliest[mixed], length)
            ends = np.cumsum(runs[mixed])
            begin[mixed] = len(parts) + ends - runs[mixed]
            earliest[mixed] = np.minimum.reduceat(own_first, ends - runs[mixed])
            sizes, first = np.concatenate([sizes, own_sizes]), np.concatenate([first, own_first])
        rows, shard = [], np.uint64(table.column("shard")[0].as_py() << 32)
        hashes = np.array(hashes, "<u8") | shard
        for block, (own, most) in zip(table.column("block").to_pylist(), blocks):
            told = own[earliest[own] < most]
            if len(told):
                n = runs[told]
                at = np.arange(n.sum()) + np.repeat(begin[told] - (np.cumsum(n) - n), n)
                rows.append((block, hashes[told].tobytes(), names[told].tobytes(), n.astype("<u4").tobytes(),
                             sizes[at].astype("<u4").tobytes(), first[at].astype("<i8").tobytes()))
        return _table(rows, _VERDICTS)

    return run


def _removals_of_block(shards: int, length: int):
    def run(table: pa.Table, verdicts: pa.Table) -> pa.Table:
        known: dict[int, list[tuple[int, int]]] = {}
        for names, runs, sizes, least in zip(*[_column(verdicts, c, k) for c, k in (
                ("stretches", "<u8"), ("runs", "<u4"), ("sizes", "<u4"), ("least", "<i8"))]):
            ends = np.cumsum(runs)
            runs_of = list(zip(sizes.tolist(), least.tolist()))
            for name, a, b in zip(names.tolist(), (ends - runs).tolist(), ends.tolist()):
                known[name] = runs_of[a:b]
        wanted = np.unique(np.concatenate(_column(verdicts, "keys", "<u8"))) if known else None
        rows = []
        for docs, sizes, data, (hashes, starts, ends, text) in _texts(table, length):
            begins, stops = [], []
            if known:
                hit = _among(_shard_key(hashes, shards), wanted)
                for doc, a, b in zip(docs[text[hit]].tolist(), starts[hit].tolist(), ends[hit].tolist()):
                    for size, first in known.get(xxhash.xxh64_intdigest(data[a:b]), ()):
                        if first < doc:
                            begins.append(a)
                            stops.append(a + size + length - 1)
                        a += size
            if begins:
                cover = np.bincount(begins, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
                gone = np.cumsum(cover)[:-1] > 0
            end = 0
            for doc, size in zip(docs.tolist(), sizes.tolist()):
                own, end = slice(end, end + size), end + size
                removed = int(np.count_nonzero(gone[own])) if begins else 0
                if removed:
                    out = gone[own]
                    spans = int(out[0]) + int(np.count_nonzero(out[1:] & ~out[:-1]))
                    kept = np.frombuffer(data[own], np.uint8)[~out].tobytes()
                    rows.append((doc, size, removed, spans, hashlib.sha256(kept).hexdigest()))
                else:
                    rows.append((doc, size, 0, 0, hashlib.sha256(data[own]).hexdigest()))
        out = _table(rows, _RESULT)
        return out.set_column(0, "doc_id", table.column("doc_id")) if table.num_rows else out

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text of ``docs`` (doc_id, text) without passages of earlier documents.

    Texts are compared as UTF-8 bytes; matches never cross documents and are judged on
    the input. Returns per row doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and
    kept_sha256 of the bytes that stay. Null texts count as empty; a null doc_id counts as the last one; rows that
    share a doc_id do not remove each other's text; other columns are ignored; an empty table gives an
    empty result. ``length`` is 21 to 64 bytes. Blocks and shards follow the session's number of shuffle partitions.
    """
    if not _SEED_BYTES < length <= 64:
        raise ValueError("length must be between 21 and 64 bytes")
    spark = docs.sparkSession
    # A block and a shard exchange one row, so their numbers multiply like those of a shuffle's two sides.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = 4 * partitions  # several per partition, so that they even out
    name = f"document_blocks_{uuid.uuid4().hex[:12]}"
    (docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(partitions)).cast("int").alias("block"),
                 F.col("doc_id").cast("long"), text_or_empty().alias("text"))
     .repartition(partitions, "block").write.bucketBy(partitions, "block").option("path", fresh_dir(spark, "blocks"))
     .saveAsTable(name))
    blocks = spark.table(name).groupBy("block")
    repeats = (blocks.applyInArrow(_hashes_of_block(shards, length), _HASHES)
               .groupBy("shard").applyInArrow(_repeats_of_shard, _REPEATS))
    verdicts = (blocks.cogroup(repeats.groupBy("block")).applyInArrow(_stretches_of_block(shards, length), _STRETCHES)
                .groupBy("shard").applyInArrow(_verdicts_of_shard(length), _VERDICTS))
    return blocks.cogroup(verdicts.groupBy("block")).applyInArrow(_removals_of_block(shards, length), _RESULT)
