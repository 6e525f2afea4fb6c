"""Token ids in grammar-compressed files with random access.

Documents are tokenized in ascending doc_id order and packed into shards. Each
shard is compressed by Re-Pair: frequent pairs of ids are replaced by new
symbols, again and again, until none is frequent. The shard stores the rules, the
length every rule expands to and the remaining symbols, so any stretch of ids
can be read without expanding what lies before it.

A token folder is a Parquet table with one row per shard and these binary
columns of little-endian numbers: doc_ids (int64), doc_sizes (uint32, ids per
document), rules (uint32 pairs), rule_sizes (uint32) and symbols (uint32).
Symbols from ``first_rule`` on stand for rules, smaller ones are ids.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm.frames import running_totals, text_or_empty

SHARD_IDS = 1 << 20  # ids after which a shard is closed; a document is never split
MIN_COUNT = 24  # a pair is frequent from this many places in a shard
_KNOWN_WORDS = 1_000_000  # distinct words remembered by a Python worker
_PART_BYTES = 8 << 20  # text encoded at a time; each of its distinct words is looked up once
_MARKS = punctuation.encode()  # marks that end words
# Byte-level vocabularies write bytes without a visible Latin-1 character, in order, as the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))
# Composed small letters of Latin scripts leave nothing to normalise or to cut.
_SMALL_LETTERS = re.compile("[%s]+" % "".join(
    c for c in map(chr, range(0x250)) if c.isalpha() and c.islower() and is_normalized("NFC", c)))
SHARD_SCHEMA = ("first_doc long, n_ids long, first_rule long, doc_ids binary, doc_sizes binary, rules binary, "
                "rule_sizes binary, symbols binary")


class _KnownWords(dict):
    """The ids of words as little-endian uint32, asked of the tokenizer when a word first comes."""

    def __init__(self, tokenizer, ignores_case: bool):
        super().__init__()
        self.tokenizer, self.model, self.ignores_case = tokenizer, tokenizer.model, ignores_case

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_MARKS)
        text = stem.decode().lower() if self.ignores_case else stem.decode()
        if not _SMALL_LETTERS.fullmatch(text):
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        elif len(stem) < len(word):
            found = self[stem] + self[word[len(stem):]]
        else:
            letters = text if text.isascii() else charmap_decode(text.encode(), "strict", _BYTE_LETTERS)[0]
            found = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        self[word] = found
        return found


class WordEncoder:
    """Encodes texts with a tokenizer, asking it only once for each distinct word.

    Its pre-tokenizer drops white space, so the ids of a text are those of its
    words one after the other; words are cut at ASCII white space only. It
    also cuts marks off the letters before them and leaves a-z as they are.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.ignores_case = '"Lowercase"' in tokenizer_json
        self.known = _KnownWords(Tokenizer.from_str(tokenizer_json), self.ignores_case)

    def encode(self, texts: Sequence[str] | pa.Array) -> list[bytes]:
        """The ids of each text as little-endian uint32."""
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        if not isinstance(texts, pa.Array):
            texts = pa.array([text.encode("utf-8", "replace") for text in texts], pa.string())
        if self.ignores_case:  # except in its special tokens
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        found = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(places.indices)
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist() if len(found) else [0] * (len(texts) + 1)
        data = data.to_pybytes() if data else b""
        return [data[start:end] for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def token_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks profit from the words it knows."""
    return WordEncoder(tokenizer_json)


def _sorted_pairs(left: np.ndarray, right: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``left`` and ``right`` in ascending order, and their places, also ascending for equal pairs.

    Works inside the array ``places`` where it can, as new large arrays cost more than the sums done with them.
    """
    bits, low = int(max(left.max(), right.max())).bit_length(), int(places.max()).bit_length()
    pairs = left.astype(np.uint64)
    pairs <<= np.uint64(bits)
    pairs |= right
    if 2 * bits + low > 64:
        order = np.lexsort((places, pairs))
        return pairs[order], places[order]
    pairs <<= np.uint64(low)  # one number sorts faster than an order
    pairs |= places.view(np.uint64)
    pairs.sort()
    np.bitwise_and(pairs, np.uint64((1 << low) - 1), out=places.view(np.uint64))
    pairs >>= np.uint64(low)
    return pairs, places


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> tuple[int, np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules: the first rule's symbol, the rules (n, 2) and the remaining symbols.

    Each round counts pairs by sorting them and replaces all frequent ones at once. Where two of them overlap the more
    frequent one wins. Counts only fall, but for pairs with a new symbol. So after the first round only the places are
    looked at that hold a new symbol or a pair that was frequent. The rounds end when no
    such pair is frequent: no pair then occurs ``min_count`` times. Symbols keep their places until the
    end and know their neighbours, so a late round costs no more than the few places it looks at.
    """
    first = n = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, size = ids.astype(np.uint32), [], len(ids)
    following, preceding = np.arange(1, size + 1), np.arange(-1, size)  # place ``size`` is the end
    preceding[0] = 0
    live = np.arange(max(size - 1, 0))  # places whose pair may be frequent, in any order
    kept, listed, rank = np.ones(size, bool), np.zeros(size, bool), np.empty(size, np.int32)
    while len(live):
        pairs, places = _sorted_pairs(symbols[live], symbols[following[live]], live)
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        counts = np.diff(starts, append=len(pairs))
        often = counts >= min_count
        starts, frequent = starts[often], counts[often]
        none = len(frequent)
        if not none:
            break
        order = np.argsort(-frequent, kind="stable")
        ranks = np.empty(none, np.int32)
        ranks[order] = np.arange(none)
        at = places[starts[order]]
        places = places[np.repeat(often, counts)]
        rank[places] = np.repeat(ranks, frequent)
        listed[places] = True
        live = np.flatnonzero(listed) if len(places) > size >> 5 else np.sort(places)
        own = rank[live]
        follows = live[1:] == following[live[:-1]]
        before, after = np.full_like(own, none), np.full_like(own, none)
        np.copyto(before[1:], own[:-1], where=follows)
        np.copyto(after[:-1], own[1:], where=follows)
        again = own == before  # inside a run of one repeated id every other pair is replaced
        position = np.arange(len(own), dtype=np.int32)
        odd = (position - np.maximum.accumulate(np.where(again, 0, position))) & 1
        taken = (own <= after) & ((own < before) | (again & (odd == 0)))
        chosen, own = live[taken], own[taken]
        uses = np.bincount(own, minlength=none)
        worth = uses >= min(min_count, uses.max())
        if not worth.all():
            chosen, own = chosen[worth[own]], own[worth[own]]
        at = at[worth]
        rules.append(np.stack([symbols[at], symbols[following[at]]], 1))
        symbols[chosen] = (n + np.cumsum(worth) - 1).astype(np.uint32)[own]
        n += len(at)
        gone = following[chosen]
        following[chosen] = beyond = following[gone]
        preceding[beyond] = chosen
        kept[gone] = False
        earlier = preceding[chosen]
        live = np.concatenate([live[kept[live]], earlier[~listed[earlier]]])
        listed[places] = False
        live = live[following[live] < size]
    return first, np.concatenate(rules or [np.empty((0, 2))]).astype("<u4"), symbols[kept].astype("<u4")


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= first)):
        pairs = rules[symbols[at] - first]
        symbols = np.insert(symbols, at + 1, pairs[:, 1])
        symbols[at + np.arange(len(at))] = pairs[:, 0]
    return symbols


def expansion_sizes(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    sizes = np.zeros(len(rules), np.int64)
    while len(open_ := np.flatnonzero(sizes == 0)):
        parts = rules[open_].astype(np.int64) - first
        known = np.where(parts < 0, 1, sizes[np.maximum(parts, 0)])
        done = (known > 0).all(1)
        sizes[open_[done]] = known[done].sum(1)
    return sizes


class Shard:
    """One row of a token folder, ready to be read at any place."""

    def __init__(self, row: dict):
        number = lambda name, kind: np.frombuffer(row[name], kind)
        self.first = row["first_rule"]
        self.rules = number("rules", "<u4").reshape(-1, 2)
        self.symbols = number("symbols", "<u4")
        self.doc_ids = number("doc_ids", "<i8")
        self.doc_ends = np.cumsum(number("doc_sizes", "<u4").astype(np.int64))
        self.rule_sizes = number("rule_sizes", "<u4").astype(np.int64)
        self.ends = np.cumsum(self._sizes(self.symbols))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard; only the symbols that cover them are expanded."""
        if stop <= start:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = self.ends[low - 1] if low else 0
        return self.all(self.symbols[low:high + 1])[start - before:stop - before]

    def document(self, doc_id: int) -> np.ndarray:
        """The ids of one document."""
        at = int(np.flatnonzero(self.doc_ids == doc_id)[0])
        return self.read(int(self.doc_ends[at - 1]) if at else 0, int(self.doc_ends[at]))

    def all(self, symbols: np.ndarray | None = None) -> np.ndarray:
        """All ids: every rule is expanded once, then copied to its places."""
        symbols = self.symbols if symbols is None else symbols
        at = np.flatnonzero(symbols >= self.first)
        if not len(at):
            return symbols.astype("<u4")
        own = symbols[at].astype(np.int64) - self.first
        used = np.zeros(len(self.rules), bool)
        used[own] = True
        table = expand(np.flatnonzero(used) + self.first, self.first, self.rules.astype(np.int64))
        starts = np.cumsum(np.where(used, self.rule_sizes, 0)) - self.rule_sizes
        # Each id is copied from the symbols or, behind them, from the expanded rules.
        source = np.concatenate([symbols, table.astype("<u4")])
        begins = np.arange(len(symbols))
        begins[at] = len(symbols) + starts[own]
        sizes = self._sizes(symbols)
        ends = np.cumsum(sizes)
        return source[np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)]

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        sizes = np.ones(len(symbols), np.int64)
        at = np.flatnonzero(symbols >= self.first)
        sizes[at] = self.rule_sizes[symbols[at].astype(np.int64) - self.first]
        return sizes


def _pack(doc_ids: list[int], ids: list[bytes]) -> dict:
    first, rules, symbols = compress(np.frombuffer(b"".join(ids), "<u4"))
    sizes = np.array([len(x) // 4 for x in ids], "<u4")
    return {"first_doc": doc_ids[0], "n_ids": int(sizes.sum()), "first_rule": first,
            "doc_ids": np.array(doc_ids, "<i8").tobytes(), "doc_sizes": sizes.tobytes(), "rules": rules.tobytes(),
            "rule_sizes": expansion_sizes(first, rules).astype("<u4").tobytes(), "symbols": symbols.tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Tokenize every text of ``docs`` (unique doc_id, text), end each with ``end_id`` and write a token folder.

    Null texts count as empty and hold the end id alone; other columns are
    ignored; an empty table gives a folder without shards. The tokenizer must
    separate words at white space and drop it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, ids, size = token_encoder(tokenizer), [], [], 0
        shard = lambda: pa.RecordBatch.from_pylist([_pack(doc_ids, ids)], schema=_ARROW)
        for b in batches:
            text_ends = np.cumsum(pc.binary_length(b.column(1)).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(text_ends // _PART_BYTES)) + 1).tolist(), b.num_rows]
            for part in (b.slice(start, end - start) for start, end in zip(cuts, cuts[1:])):
                for doc, x in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    doc_ids.append(doc)
                    ids.append(x + end)
                    size += len(x) // 4 + 1
                    if size >= SHARD_IDS:
                        yield shard()
                        doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, SHARD_SCHEMA).write.parquet(path))


_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.binary()) for c in SHARD_SCHEMA.split(", ")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start (ids of all documents before it) and ids (little-endian uint32)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = running_totals(shards.select("first_doc", "n_ids"), ["first_doc"], {"start": "n_ids"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                shard = Shard(row)
                data, ends = shard.all().tobytes(), shard.doc_ends.tolist()
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids), pa.array(np.array(begins, np.int64) + row["start"]),
                     pa.array([data[4 * a:4 * e] for a, e in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return shards.join(starts.select("first_doc", "start"), "first_doc").mapInArrow(
        run, "doc_id long, start long, ids binary")
