import hashlib
import random
import re
from functools import lru_cache
from itertools import islice, product

from creatorlens.llm import conversations as C
from creatorlens.llm.queries import conversation_repairs

PROPER = re.compile(r"(s?(ua)+)?\Z")


@lru_cache(maxsize=None)
def cheapest(rows):
    """The least (cost, edits) by trying all edits; ``rows`` are (initial, fault)."""
    gaps = [("", "")] + [("I" * len(r), r) for r in ("u", "a", "ua", "au")]
    choices = []
    for initial, fault in rows:
        extra = 3 * (fault == "t")
        kept = [] if fault in "bd" else [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices.append([(4, "D", ""), *kept])
    best = None
    for edits in product(*choices):
        for inserted in product(gaps, repeat=len(rows) + 1):
            roles, letters, cost = inserted[0][1], inserted[0][0], 3 * sum(len(i[0]) for i in inserted)
            for (c, letter, role), (more, new) in zip(edits, inserted[1:]):
                roles, letters, cost = roles + role + new, letters + letter + more, cost + c
            if PROPER.match(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_edits_are_the_cheapest_of_all():
    for n in range(1, 4):
        for rows in islice(product(product("sua-", "-tb"), repeat=n), 0, None, 11 if n == 3 else 1):
            found = C.cheapest_edits([C.row_cells(*r) for r in rows])
            assert (sum(c for _, c, _ in found), "".join(e for _, _, e in found)) == cheapest(rows), rows


def walk(rows):
    """The least (cost, edits) row by row, for long conversations."""
    after = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}

    def insert(best):
        for _ in range(2):
            for s, (cost, edits) in list(best.items()):
                to = after["uuau"[s], s]
                best[to] = min(best.get(to, (1e9, "")), (cost + 3, edits + "I"))
        return best

    best = insert({0: (0, "")})
    for initial, fault in rows:
        new = {}
        for s, (cost, edits) in best.items():
            options = [(s, 4, "D")]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                options += [(after["uuau"[s], s], 3 + extra, "R")]
                options += [(after[initial, s], extra, "K")] if (initial, s) in after else []
            for to, more, letter in options:
                new[to] = min(new.get(to, (1e9, "")), (cost + more, edits + letter))
        best = insert(new)
    return min(best[s] for s in (0, 3) if s in best)


#: Conversations made up for the test: (conv_id, turn, role, text).
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 0, "assistant", "Hi!"), (2, 5, "assistant", "Well?"),
    (3, 0, "user", "Same."), (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Cut off"),
    (4, 0, "user", " \t"), (4, 1, None, None),
    (5, None, "user", "First."), (5, 0, "assistant", "Second."), (5, 3, "assistant", "Last one."),
    (None, 0, "user", "Nobody's."), (6, 0, "", "No role."),
]
WANT = {  # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired rows
    1: (0, 0, 0, 0, 0, 0, "KKK", ["system:Be kind.", "user:Hello.", "assistant:Hi!"]),
    2: (4, 0, 0, 0, 1, 3, "RK", ["user:Hi!", "assistant:Well?"]),
    3: (0, 0, 2, 1, 2, 11, "KDDK", ["user:Same.", "assistant:Cut off"]),
    4: (0, 2, 0, 0, 1, 8, "DD", []),
    5: (2, 0, 0, 0, 1, 3, "KKIK", ["user:First.", "assistant:Second.", "user:", "assistant:Last one."]),
    None: (0, 0, 0, 0, 0, 3, "KI", ["user:Nobody's.", "assistant:"]),
    6: (0, 0, 0, 0, 0, 4, "D", []),
}


def test_worked_conversations(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(rows.selectExpr("*", "1 AS at", "2 AS interval")).collect()}
    want = {k: (*v[:-1], hashlib.sha256("\n".join(v[-1]).encode()).hexdigest()) for k, v in WANT.items()}
    assert got == want
    assert conversation_repairs(rows.limit(0)).count() == 0


def test_a_long_conversation_is_parsed_in_intervals(spark, monkeypatch):
    monkeypatch.setattr(C, "INTERVAL_ROWS", 16)
    rng = random.Random(3)
    rows = [(7, i, rng.choice(["user", "assistant", "system"]), f"{i}" + rng.choice([".", ".", ""])) for i in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repair = C.repair_conversations(table)
    got = repair.report().collect()
    cost, edits = walk([(r[2][0], "-" if r[3].endswith(".") else "t") for r in rows])
    assert [(r.cost, r.audit) for r in got] == [(cost, edits)] and repair.edits.count() > 40
    left = repair.repaired().orderBy("position").collect()
    assert PROPER.match("".join(r.role[0] for r in left))
    kept, at = [], 0
    for e in edits:
        kept += [] if e == "D" else ["" if e == "I" else rows[at][3]]
        at += e != "I"
    assert [r.text for r in left] == kept
