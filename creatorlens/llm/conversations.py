"""Repair of conversations: the cheapest edits that make system, user and assistant take turns properly.

A proper conversation is empty, or an optional system row followed by pairs of
user and assistant rows. Rows may be kept (K), given the user or assistant role
(R) or deleted (D), and rows with empty text may be inserted (I).

The edits are found by parsing intervals of rows bottom-up. A symbol of the
grammar, in Chomsky normal form, names the role before and the role after an
interval; its cell holds the least (cost, edits). Insertions are closed over in
the cells of single rows. As the symbols name both ends, every split of an
interval gives the same minimum, so one split is enough: intervals double in
length, and those of one conversation are parsed in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import WORD
from creatorlens.session import cut_lineage

INTERVAL_ROWS = 4096  # rows of a conversation that are parsed together at most
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# What came last: nothing (0), a system (1), user (2) or assistant (3) row. A conversation may end at 0 and 3.
_STATES = range(4)
_ENDS = (0, 3)
_EXPECTED = "uuau"  # the role that may follow
_AFTER = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}

Cell = tuple  # (cost, edits, state in the middle); the cells of an interval by (state before, state after)


def _inserted() -> dict[tuple[int, int], Cell]:
    """The fewest insertions that lead from one state to another."""
    cells = {}
    for start in _STATES:
        state, n = start, 0
        while (start, state) not in cells:
            cells[start, state] = (n * INSERT_COST, "I" * n, state)
            state, n = _AFTER[_EXPECTED[state], state], n + 1
    return cells


def join_cells(left: dict, right: dict) -> dict:
    """The cells of two adjacent intervals together. Of equal costs the edits that sort first win.

    Edits of equal cost in one cell never begin with each other: they cover the same rows, and more
    insertions cost more. So the least edits of the whole consist of least edits of the parts.
    """
    cells = {}
    for (start, middle), (cost, edits, _) in left.items():
        for end in _STATES:
            if (middle, end) in right:
                more, rest, _ = right[middle, end]
                new = (cost + more, edits + rest, middle)
                if (start, end) not in cells or new < cells[start, end]:
                    cells[start, end] = new
    return cells


@lru_cache(maxsize=None)
def row_cells(initial: str, fault: str) -> dict:
    """The cells of one row by its role's initial and its fault: b(lank), d(uplicate), t(runcated) or none."""
    edits = {(s, s): (DELETE_COST, "D", s) for s in _STATES}
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        edits |= {(s, _AFTER[_EXPECTED[s], s]): (REROLE_COST + extra, "R", s) for s in _STATES}
        edits |= {(s, _AFTER[initial, s]): (extra, "K", s) for s in _STATES if (initial, s) in _AFTER}
    return join_cells(join_cells(_inserted(), edits), _inserted())


def _tree(cells: list[dict]) -> tuple:
    """Combine adjacent intervals level by level: (cells, left part, right part)."""
    level = [(c, None, None) for c in cells]
    while len(level) > 1:
        pairs = [(join_cells(a[0], b[0]), a, b) for a, b in zip(level[::2], level[1::2])]
        level = pairs + level[len(pairs) * 2:]
    return level[0]


def _choose(node: tuple, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """The state before, the cost and the edits of every interval at the bottom of a tree."""
    stack = [(node, start, end)]
    while stack:
        (cells, left, right), start, end = stack.pop()
        cost, edits, middle = cells[start, end]
        if left is None:
            yield start, cost, edits
        else:
            stack += [(right, middle, end), (left, start, middle)]


def cheapest_edits(cells: list[dict]) -> list[tuple[int, int, str]]:
    """For each interval of one conversation the state before it, and the cost and letters of its edits."""
    root = _tree(cells)
    end = min((e for e in _ENDS if (0, e) in root[0]), key=lambda e: root[0][0, e][:2])
    return list(_choose(root, 0, end))


def edited_rows(initials: str, edits: str, state: int) -> list[dict]:
    """The rows that the edits of an interval leave: which row, none if inserted, and its new role, none if kept."""
    rows, at = [], 0
    for edit in edits:
        if edit != "D":
            initial = initials[at] if edit == "K" else _EXPECTED[state]
            state = _AFTER[initial, state]
            rows.append({"row": None if edit == "I" else at, "role": None if edit == "K" else ROLES[initial]})
        at += edit != "I"
    return rows


_CELLS = "array<struct<start:int,end:int,cost:bigint,edits:string>>"
_CELLS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                   ("edits", pa.string())]))


def _interval_cells(initials: pa.Array, faults: pa.Array) -> pa.Array:
    found = []
    for i, f in zip(initials.to_pylist(), faults.to_pylist()):
        cells = _tree([row_cells(*x) for x in zip(i, f)])[0]
        found.append([{"start": s, "end": e, "cost": c[0], "edits": c[1]} for (s, e), c in cells.items()])
    return pa.array(found, _CELLS_ARROW)


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_EDITS_ARROW = [("interval", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("edits", pa.string()),
                ("rows", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))]


def _join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the edits of whole conversations from the cells of their intervals, which come in order."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field("conversation"), *map(pa.field, *zip(*_EDITS_ARROW))])
    rows = (r for b in chain([first], batches) for r in b.to_pylist())
    for _, group in groupby(rows, key=lambda r: r["conversation"]):
        group, last, found = list(group), "", []
        cells = [{(c["start"], c["end"]): (c["cost"], c["edits"], c["start"]) for c in r["cells"]} for r in group]
        for r, (state, cost, edits) in zip(group, cheapest_edits(cells)):
            roles, faults = last + r["initials"], r["faults"]
            found.append({"conversation": r["conversation"], "interval": r["interval"], "cost": cost, "edits": edits,
                          "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                          "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                          "rows": edited_rows(r["initials"], edits, state)})
            last = roles[-1]
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


class ConversationRepair:
    """The repair of a table of rows (conv_id, turn, role, text); other columns are ignored.

    Rows go by turn, null first, then by role and a hash of the text; a null role or text counts as one space, and
    rows without conv_id form one conversation. A row is blank without any character but white space, a duplicate
    if role and text came earlier in the conversation, truncated if the last such character is none of ``.!?``; the
    first of these that holds counts. Blank and duplicate rows are always deleted; a truncated row that stays adds
    to the cost. A role that does not begin with s, u or a cannot be kept.

    Texts stay out of the parsing: it sees one letter each for role and fault. One task holds the edits of
    one conversation, never its texts.
    """

    def __init__(self, rows: DataFrame):
        role, text = _text("role"), _text("text")
        last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
        self.rows = rows.select(F.struct("conv_id").alias("conversation"), "turn", role.alias("role"),
                                text.alias("text"), F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
                                .alias("said"), F.when(last == "", "b").when(~last.isin(*".!?"), "t").otherwise("-")
                                .alias("fault"))
        order = ["conversation", "turn", "role", "said"]
        # A table is written, so that the numbers of its rows stay the same.
        self.ordered = cut_lineage(self.rows.drop("text").repartitionByRange(*order).sortWithinPartitions(*order)
                                   .withColumn("at", F.monotonically_increasing_id()), "turns")
        self.kind = rows.schema["conv_id"].dataType.simpleString()

    def _intervals(self) -> DataFrame:
        firsts = self.ordered.groupBy("conversation", "said").agg(F.min("at").alias("at")).select("at", F.lit(1).alias("new"))
        initial = F.substring("role", 1, 1)
        rows = self.ordered.join(firsts, "at", "left").select(
            "conversation", F.floor(F.col("at") / INTERVAL_ROWS).alias("interval"), F.struct(
                "at", "role", "said", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                F.when((F.col("fault") != "b") & F.col("new").isNull(), "d").otherwise(F.col("fault")).alias("fault"))
            .alias("row"))
        grouped = rows.groupBy("conversation", "interval").agg(F.array_sort(F.collect_list("row")).alias("source"))
        letters = grouped.select("*", F.array_join("source.initial", "").alias("initials"),
                                 F.array_join("source.fault", "").alias("faults"))
        return cut_lineage(letters.withColumn("cells", F.arrow_udf(_interval_cells, _CELLS)("initials", "faults")), "intervals")

    def run(self) -> "ConversationRepair":
        """Parse all conversations and store their edits."""
        self.intervals = self._intervals()
        schema = (f"conversation struct<conv_id:{self.kind}>, interval long, {' long, '.join(_COUNTS)} long, edits string, "
                  "rows array<struct<row:int,role:string>>")
        self.edits = cut_lineage(
            self.intervals.select("conversation", "interval", "initials", "faults", "cells").repartition("conversation")
            .sortWithinPartitions("conversation", "interval")
            .mapInArrow(_join_intervals, schema), "edits")
        return self

    def report(self) -> DataFrame:
        """Per conversation its faults, the cost and the edits (K, R, D, I) in order.

        ``gaps`` counts the turn numbers missing between the least and the greatest.
        """
        turns = self.ordered.groupBy("conversation").agg(F.coalesce(
            F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
        edits = self.edits.groupBy("conversation").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.array_join(
            F.array_sort(F.collect_list(F.struct("interval", "edits")))["edits"], "").alias("audit"))
        return turns.join(edits, "conversation").select("conversation.conv_id", "gaps", *_COUNTS, "audit")

    def repaired(self) -> DataFrame:
        """The rows of the repaired conversations: conv_id, position (ascending, with gaps), role and text."""
        kept = (self.edits.select("conversation", "interval", F.posexplode("rows").alias("nth", "new"))
                .join(self.intervals.select("conversation", "interval", "source"), ["conversation", "interval"])
                .select("conversation", F.struct("interval", "nth").alias("position"),
                        F.get("source", F.col("new.row")).alias("old"), "new.role"))
        texts = self.rows.groupBy("conversation", "said").agg(F.max("text").alias("text"))
        joined = kept.withColumn("said", F.col("old.said")).join(texts, ["conversation", "said"], "left")
        return joined.select("conversation.conv_id", "position", F.coalesce("role", "old.role").alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(rows: DataFrame) -> ConversationRepair:
    """Find the cheapest repair of every conversation of ``rows`` (conv_id, turn, role, text); see the class."""
    return ConversationRepair(rows).run()
