"""SentencePiece encoding and decoding: the most probable pieces by Viterbi search over a double-array trie.

A text's white space is written as a marker; pieces begin with it or hold none,
so the text falls into chunks that are encoded on their own and only once per
task. Many chunks are searched together with numpy, one byte of all of them at a
time. Characters that no piece covers become their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty

MARKER = "▁"
_NORMAL, _UNKNOWN, _USER, _BYTE, _BPE = 1, 2, 4, 6, 2  # piece types and the BPE model type of the file format
_UNKNOWN_PENALTY = 10.0  # an uncovered character scores this much below the rarest piece
_KNOWN_CHUNKS = 500_000
_CHUNKS_AT_ONCE = 4096
_FEW_CHUNKS = 32  # fewer chunks than this are searched one by one, which is faster for long ones


class PieceModel:
    """Pieces, log scores and trie of a SentencePiece model file.

    Files of unigram models hold log probabilities. Those of BPE models hold
    merge ranks, which are turned into log probabilities by Zipf's law.
    """

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only models that keep texts as they are and begin words with the marker are supported")
        kinds = np.array([p.type for p in proto.pieces])
        scores = np.array([p.score for p in proto.pieces])
        if proto.trainer_spec.model_type == _BPE:
            ranks = np.clip(-scores, 0, len(scores))
            scores = -np.log(ranks + 2) - np.log(np.sum(1 / (ranks[kinds == _NORMAL] + 2)))
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = scores.astype(np.float32)
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(kinds == _BYTE):
            self.byte_ids[int(self.pieces[i][3:5], 16)] = i
        self.data = [b"" if k not in (_NORMAL, _USER, _BYTE) else bytes([int(p[3:5], 16)]) if k == _BYTE
                     else p.replace(MARKER, " ").encode() for p, k in zip(self.pieces, kinds)]
        words = {self.pieces[i].replace(MARKER, " "): int(i) for i in np.flatnonzero((kinds == _NORMAL) | (kinds == _USER))}
        if any(" " in w.lstrip(" ") for w in words):
            raise ValueError("pieces that span words are not supported")
        self.chunk = re.compile(" *[^ ]+| +" if any("\n" in w for w in words) else " *[^ \n]+| +|\n")
        self.unknown_score = np.float32(self.scores[kinds == _NORMAL].min() - _UNKNOWN_PENALTY)
        self.base, self.check, self.piece_at = double_array({w.encode(): i for w, i in words.items()})


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie in two arrays: the child of state s by byte c is t = base[s] + c if check[t] = s.

    The third array holds the number of the word that ends in a state, or -1. State 0 is the root.
    """
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, number in words.items():
        node = 0
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][c]
        ends[node] = number
    size = 2 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free, lowest, todo = bytearray(b"\x01") * size, 1, [(0, 0)]
    free[0] = 0
    for node, state in todo:
        piece[state] = ends[node]
        if not children[node]:
            continue
        codes = sorted(children[node])
        while not free[lowest]:
            lowest += 1
        at = max(lowest - codes[0], 0)
        tries = 0
        while not all(free[at + c] for c in codes):
            at = free.index(1, at + codes[0] + 1) - codes[0]
            tries += 1
        if tries > 200:  # the space near the lowest free state is nearly full
            lowest = max(lowest, at + codes[0] - 200)
        base[state] = at
        for c in codes:
            free[at + c] = 0
            check[at + c] = state
            todo.append((children[node][c], at + c))
    return base, check, piece


def _follow_back(model: PieceModel, chunk: bytes, start: Sequence[int], piece: Sequence[int]) -> list[int]:
    """The ids along the best path, from where the best last piece at each place starts and its number (-1: bytes)."""
    ids: list[int] = []
    at = len(chunk)
    while at:
        begin, number = int(start[at]), int(piece[at])
        ids += [number] if number >= 0 else model.byte_ids[list(chunk[begin:at])][::-1].tolist()
        at = begin
    return ids[::-1]


def best_pieces_of_one(model: PieceModel, chunk: bytes) -> list[int]:
    """The pieces of highest total score of one chunk (UTF-8): the trie is searched from all its characters at once."""
    text = np.frombuffer(chunk, np.uint8)
    n = len(text)
    frm = np.flatnonzero(text & 0xC0 != 0x80)
    found = [(frm, np.r_[frm[1:], n], np.full(len(frm), -1))]
    at, state = frm, np.zeros(len(frm), np.int64)
    while len(frm):
        next_ = model.base[state] + text[at]
        fits = model.check[next_] == state
        frm, at, state = frm[fits], at[fits] + 1, next_[fits]
        number = model.piece_at[state]
        whole, going = number >= 0, at < n
        found.append((frm[whole], at[whole], number[whole]))
        frm, at, state = frm[going], at[going], state[going]
    frm, to, number = map(np.concatenate, zip(*found))
    order = np.argsort(frm, kind="stable")
    frm, to, number = frm[order], to[order], number[order]
    best = [np.float32(0)] + [np.float32(-np.inf)] * n
    start, piece = [0] * (n + 1), [-1] * (n + 1)
    for i, j, k, score in zip(frm.tolist(), to.tolist(), number.tolist(),
                              list(np.where(number >= 0, model.scores[number], model.unknown_score))):
        total = best[i] + score
        if total > best[j]:
            best[j], start[j], piece[j] = total, i, k
    return _follow_back(model, chunk, start, piece)


def best_pieces(model: PieceModel, chunks: Sequence[bytes]) -> list[list[int]]:
    """The pieces of highest total score of each chunk (UTF-8)."""
    if len(chunks) < _FEW_CHUNKS:
        return [best_pieces_of_one(model, c) for c in chunks]
    sizes = np.array([len(c) for c in chunks])
    n, longest = len(chunks), int(sizes.max())
    text = np.zeros((n, longest + 1), np.uint8)
    text[np.arange(longest + 1) < sizes[:, None]] = np.frombuffer(b"".join(chunks), np.uint8)
    best = np.full((n, longest + 1), -np.inf, np.float32)
    best[:, 0] = 0
    start, piece = np.zeros((n, longest + 1), np.int32), np.full((n, longest + 1), -1, np.int32)

    def offer(rows, frm, to, score, number):
        better = score > best[rows, to]
        rows, to = rows[better], to[better] if isinstance(to, np.ndarray) else to
        best[rows, to], start[rows, to] = score[better], frm
        piece[rows, to] = number[better] if isinstance(number, np.ndarray) else number

    for i in range(longest):
        rows = np.flatnonzero((i < sizes) & (best[:, i] > -np.inf))
        if not len(rows):
            continue
        lead = text[rows, i]
        width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
        offer(rows, i, i + width, best[rows, i] + model.unknown_score, -1)
        state, at = np.zeros(len(rows), np.int64), i
        while len(rows):
            going = at < sizes[rows]
            rows, state = rows[going], state[going]
            if not len(rows):
                break
            next_ = model.base[state] + text[rows, at]
            fits = model.check[next_] == state
            rows, state, at = rows[fits], next_[fits], at + 1
            number = model.piece_at[state]
            whole = number >= 0
            offer(rows[whole], i, at, best[rows[whole], i] + model.scores[number[whole]], number[whole])
    return [_follow_back(model, c, start[row], piece[row]) for row, c in enumerate(chunks)]


def encode_texts(model: PieceModel, texts: Sequence[str], known: dict[str, list[int]]) -> list[np.ndarray]:
    """Piece ids of each text; ``known`` carries the chunks seen before."""
    chunks = [model.chunk.findall(" " + t.replace(MARKER, " ")) if t else [] for t in texts]
    missing = sorted(set().union(*chunks) - known.keys(), key=len)
    at = 0
    while at < len(missing):  # chunks of about the same length together, few of them if they are long
        part = missing[at:at + _CHUNKS_AT_ONCE]
        part = part[:max(1, (1 << 22) // (4 * len(part[-1]) + 1))]
        found = best_pieces(model, [c.encode("utf-8", "replace") for c in part])
        known.update(zip(part, [np.array(f, "<i4").tobytes() for f in found]))
        at += len(part)
    return [np.frombuffer(b"".join(map(known.__getitem__, c)), "<i4") for c in chunks]


def decode_pieces(model: PieceModel, ids: Sequence[int]) -> str:
    """The text of a piece sequence; broken byte sequences become replacement characters."""
    return b"".join(map(model.data.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _map_column(df: DataFrame, source: Column, name: str, kind: str, arrow_type, convert) -> DataFrame:
    """Replace or add column ``name``, converted from ``source`` batch by batch; other columns pass through."""
    kept = [c for c in df.columns if c != name]
    at = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for b in batches:
            for start in range(0, b.num_rows, 512):
                part = b.slice(start, 512)
                column = pa.array(convert(part.column(at), state), arrow_type)
                yield pa.RecordBatch.from_arrays([*part.columns[:at], column], [*kept, name])

    schema = ", ".join(f"`{c}` {t}" for c, t in df.select(*[F.col(f"`{c}`") for c in kept]).dtypes)
    unused = "_" * (1 + max(map(len, df.columns)))
    return df.select(*[F.col(f"`{c}`") for c in kept], source.alias(unused)).mapInArrow(run, f"{schema}, `{name}` {kind}")


def encode(docs: DataFrame, model_file: str, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """Add the piece ids of every whole text as ``name`` (array<int>).

    Null and empty texts have no pieces. The marker character itself is read as white space.
    An existing column ``name`` is replaced; all others are kept.
    """
    model = PieceModel(model_file)

    def convert(column, known):
        if len(known) > _KNOWN_CHUNKS:
            known.clear()
        return encode_texts(model, column.to_pylist(), known)

    return _map_column(docs, text_or_empty(text), name, "array<int>", pa.list_(pa.int32()), convert)


def decode(df: DataFrame, model_file: str, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """Add the text of every piece sequence as ``name``; no pieces (or null) give the empty text."""
    model = PieceModel(model_file)
    return _map_column(df, F.coalesce(F.col(ids), F.array().cast("array<int>")), name, "string",
                       pa.string(), lambda column, _: [decode_pieces(model, x) for x in column.to_pylist()])
