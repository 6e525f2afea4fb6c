"""Packing tokenized documents into sequences of a fixed length.

Every piece has a size in three resources: tokens, one document, and the cost of attention, which grows with the
square of its length. Sequences have a capacity in each. As the size of a piece depends on its length alone,
whole groups of equal pieces are placed at once: the number of pieces of each length is all that
best-fit needs to see, and it says which sequences the pieces of that length fill. The pieces themselves are
numbered and placed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import running_totals, text_or_empty
from creatorlens.llm.token_files import token_encoder
from creatorlens.session import cut_lineage


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. Attention costs the sum of the squared lengths of its pieces."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)  # of the three resources in choosing a sequence
    choose: str = "norm"  # smallest weighted norm of what is left, or "dot": largest weighted product with it

    @property
    def longest(self) -> int:
        """The length of the longest piece that fits into an empty sequence."""
        return min(self.tokens, isqrt(self.attention))


def cut_documents(docs: DataFrame, tokenizer_file: str, longest: int = 4096, end_id: int = 1) -> DataFrame:
    """The token ids of every text with ``end_id`` after them, in pieces of at most ``longest`` ids.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and ids (little-endian uint32). A
    null text counts as empty and gives one piece with the end id; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer)
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part, which, start, ids = b.slice(at, 256), [], [], []
                for row, data in enumerate(encoder.encode(part.column(1).to_pylist())):
                    data += end
                    for begin in range(0, len(data), 4 * longest):
                        which.append(row)
                        start.append(begin // 4)
                        ids.append(data[begin:begin + 4 * longest])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(which)), pa.array(start, pa.int64()),
                                                  pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, f"doc_id {kind}, start long, ids binary")
    return cut.select("doc_id", F.floor(F.col("start") / longest).cast("int").alias("piece"), "start",
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def best_fit(counts: Mapping[int, int], capacity: Capacity = Capacity()) -> np.ndarray:
    """Place ``counts`` pieces of each length, longest first, each in the open sequence that it fits best.

    Returns runs (first, each, sequence, offset, length) by ``first``: pieces are numbered by length, the
    shortest first. From piece ``first`` on, ``each`` pieces go side by side into ``sequence`` from
    ``offset`` on, the next ones into the following sequence, and so on until the next run.
    Sequences with equal contents are handled as one group, so the work depends on the number of lengths only.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    scale = np.array(capacity.weights) / full
    free, members, contents = np.zeros((1024, 3), np.int64), np.zeros(1024, np.int64), []

    def group(n: int, left: np.ndarray, held: list) -> int:
        nonlocal free, members
        if len(contents) == len(members):
            free, members = np.concatenate([free, np.zeros_like(free)]), np.concatenate([members, np.zeros_like(members)])
        free[len(contents)], members[len(contents)] = left, n
        contents.append(held)
        return len(contents) - 1

    for length in sorted(counts, reverse=True):
        size, left = np.array([length, 1, length * length], np.int64), int(counts[length])
        while left:
            fits = np.flatnonzero((free[:len(contents)] >= size).all(1) & (members[:len(contents)] > 0))
            if len(fits):
                rest = (free[fits] - size) * scale
                value = (rest ** 2).sum(1) if capacity.choose == "norm" else -(rest + size * scale) @ (size * scale)
                at = int(fits[np.argmin(value)])
            else:
                each = int((full // size).min())
                if not each:
                    raise ValueError(f"a piece of {length} ids fits into no sequence")
                at = group(-(-left // each), full, [])
            each = int((free[at] // size).min())
            filled = min(left // each, int(members[at]))
            parts = [(filled, each)] + ([(1, left - filled * each)] if filled < members[at] and left > filled * each else [])
            for n, k in parts:  # the groups that the pieces split off
                if n:
                    members[at] -= n
                    left -= n * k
                    group(n, free[at] - k * size, [*contents[at], (length, k)])
            if left and not filled:
                raise AssertionError("no progress")
    starts, total = {}, 0
    for length in sorted(counts):
        starts[length], total = total, total + int(counts[length])
    runs, sequence = [], 0
    for n, held in zip(members.tolist(), contents):
        offset = 0
        for length, k in held if n else []:
            runs.append((starts[length], k, sequence, offset, length))
            starts[length] += n * k
            offset += length * k
        sequence += n
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose column length says how many tokens each has.

    No sequence exceeds ``capacity``, its pieces lie side by side from offset 0, and sequences are numbered
    from 0. Pieces are told apart by doc_id and piece, which may be null or repeat; they need 1 to ``capacity.longest``
    tokens. Only the number of pieces of each length comes to the driver. An empty table stays empty.
    """
    pieces = cut_lineage(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most capacity.longest rows
    runs = best_fit(counts, capacity)

    def place(numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy()
        first, each, sequence, offset, length = runs[np.searchsorted(runs[:, 0], number, side="right") - 1].T
        far, nth = np.divmod(number - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + far), pa.array(offset + nth * length)],
                                          ["sequence_id", "offset"])

    numbered = running_totals(pieces.withColumn("_one", F.lit(1)), ["length", "doc_id", "piece"], {"_number": "_one"})
    placed = numbered.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")("_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (little-endian uint32) and doc_ids with their offsets."""
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.aggregate("held", F.lit(b""), lambda all_, x: F.concat(all_, x["ids"])).alias("ids"),
        F.transform("held", lambda x: F.struct(x["offset"], x["doc_id"])).alias("documents"))
