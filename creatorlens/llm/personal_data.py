"""Finding personal data: candidate spans, scored by boosted trees.

Strict patterns with their checks (address parts, check digits, digit counts)
give the base spans, which always stand. Looser patterns propose further spans
that may overlap. A proposal that touches a base span of its kind, or has valid check
digits, is an example of personal data, any other of an ordinary string; boosted trees
learn from format and context which of them a proposal resembles, and those above a
threshold set by the wanted precision are added. Everything runs as column expressions in one
pass over the texts; the trees are fitted on counts per combination of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty
from creatorlens.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# The strict patterns. Possessive repeats and the look-behinds change no match; they keep
# the search linear on long unbroken texts.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The loose patterns: names with any letters, numbers of card length next to others, plain phone numbers.
LOOSE = {
    "email": r"(?<![^\s<>(),;:\[\]\x22„“”«»])[^\s<>(),;:\[\]\x22„“”«»@]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": ""}
_CONTEXT = 16
_SPAN = "struct<kind:int,start:int,end:int,value:string,before:string,after:string>"
FEATURES = ("kind", "digits", "separators", "first", "before", "after", "cue", "variety")
PRECISION = 0.9
PRIOR = 20  # proposals for which the precision over all kinds stands in when a kind's threshold is set
_BLOCK = 128  # spans handled together, so that texts with very many of them take no quadratic time


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(values: Column) -> Column:
    """The sums of an array of integers up to and with each element, block by block."""
    none, zero = F.array().cast("array<int>"), F.lit(0).alias("at")
    block = lambda v, i: F.aggregate(F.slice(v, i * _BLOCK + 1, F.lit(_BLOCK)), F.struct(zero, none.alias("sums")), lambda acc, x: F.struct(
        (acc["at"] + x).alias("at"), F.array_append(acc["sums"], acc["at"] + x).alias("sums")))
    blocks = _bind(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")), lambda i: block(v, i)))
    return F.aggregate(blocks, F.struct(zero, F.array().cast("array<array<int>>").alias("sums")), lambda acc, b: F.struct(
        (acc["at"] + b["at"]).alias("at"),
        F.array_append(acc["sums"], F.transform(b["sums"], lambda x: x + acc["at"])).alias("sums")),
        lambda acc: F.flatten(acc["sums"]))


def _in_blocks(spans: Column) -> Column:
    """An array of spans in blocks, each with the part of the text it reaches over."""
    def block(all_, i):
        return _bind(F.slice(all_, i * _BLOCK + 1, F.lit(_BLOCK)), lambda part: F.struct(
            part.alias("spans"), F.array_min(F.transform(part, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(part, lambda s: s["end"])).alias("end")))
    return _bind(spans, lambda v: F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / _BLOCK).cast("int")),
                                              lambda i: block(v, i)))


def _touches(s: Column, b: Column) -> Column:
    return (s["start"] < b["end"]) & (b["start"] < s["end"])


def _any_touching(blocks: Column, s: Column, condition) -> Column:
    """Whether a span in ``blocks`` touches ``s`` and meets ``condition``; only blocks that reach ``s`` are searched."""
    return F.coalesce(F.exists(blocks, lambda block: _touches(s, block) & F.exists(
        block["spans"], lambda b: _touches(s, b) & condition(b))), F.lit(False))


def find_spans(df: DataFrame, text: str, pattern: str, kind: str, name: str) -> DataFrame:
    """Add the matches of ``pattern`` as an array of spans (code points, end exclusive) with their neighbourhood.

    The text between matches gives the positions: a match starts after all earlier gaps and matches.
    """
    t = F.col(text)
    seen = F.contains(t, F.lit(_NEEDS[kind])) if _NEEDS[kind] else t.rlike("[0-9]")
    hits = F.when(seen, F.regexp_extract_all(t, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    df = df.withColumn("_hits", hits).withColumn(
        "_gaps", F.when(F.size("_hits") > 0, F.split(t, pattern, -1)).otherwise(F.array().cast("array<string>")))

    def span(end, i):
        gap, value, after = F.get("_gaps", i), F.get("_hits", i), F.get("_gaps", i + 1)
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"),
                        value.alias("value"), F.right(gap, F.lit(_CONTEXT)).alias("before"),
                        F.left(after, F.lit(_CONTEXT)).alias("after"))

    steps = F.zip_with(F.slice("_gaps", F.lit(1), F.size("_hits")), "_hits", lambda gap, value: F.length(gap) + F.length(value))
    found = F.zip_with(_running_sums(steps), F.sequence(F.lit(0), F.size("_hits") - 1), span)
    return df.withColumn(name, F.when(F.size("_hits") > 0, found).otherwise(F.array().cast(f"array<{_SPAN}>"))).drop(
        "_hits", "_gaps")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def worth(c, i):
        doubled = c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    each = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.cast("double") <= 255)
    if kind == "card":
        return F.when(n.between(13, 19), luhn_valid(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _passing(kind: str):
    return lambda span: passes(kind, span["value"])


def _bucket(x: Column, *limits: int) -> Column:
    out = F.lit(0)
    for limit in limits:
        out = out + F.when(x > limit, 1).otherwise(0)
    return out


def span_features(s: Column) -> list[Column]:
    """Small integers that describe a span's format and context, in the order of ``FEATURES``."""
    digits = _digits(s["value"])
    side = lambda c: (F.when(c == "", 0).when(c.rlike(r"^\s"), 1).when(c.rlike(r"^[0-9]"), 2)
                      .when(c.rlike(r"^[+(@.-]"), 3).otherwise(4))
    cue = F.lower(s["before"]).rlike(r"tel|phone|call|fax|mail|card|visa|pay|\bip\b|host|addr")
    return [s["kind"], _bucket(F.length(digits), 0, 6, 8, 9, 10, 12, 15, 16, 19),
            _bucket(F.length(F.regexp_replace(s["value"], r"[^\x20().@-]", "")), 0, 1, 2, 3, 5),
            F.coalesce(F.left(digits, F.lit(1)).try_cast("int"), F.lit(-1)),
            side(F.reverse(s["before"])), side(s["after"]), cue.cast("int"),
            _bucket(F.size(F.array_distinct(F.split(digits, ""))), 2, 4, 6)]


@dataclass
class BoostedTrees:
    """Depth-two regression trees on the log-odds scale and, per kind, the least score that is accepted."""

    trees: list
    thresholds: dict[int, float]

    def score(self, x) -> float:
        return sum(_leaf(t, x) for t in self.trees)

    def column(self, features: Column) -> Column:
        """The score as a column; ``features`` is an array in the order of ``FEATURES``."""
        total = F.lit(0.0)
        for t in self.trees:
            total = total + _tree_column(t, features)
        return total


def _leaf(node, x) -> float:
    while isinstance(node, tuple):
        node = node[2] if x[node[0]] <= node[1] else node[3]
    return node


def _tree_column(node, features: Column) -> Column:
    if not isinstance(node, tuple):
        return F.lit(float(node))
    return F.when(F.get(features, F.lit(node[0])) <= node[1], _tree_column(node[2], features)).otherwise(
        _tree_column(node[3], features))


def _grow(rows, grads, depth: int, rate: float):
    """The tree that best fits the gradients: rows are (features, weight), grads (gradient, curvature)."""
    g, h = sum(x for x, _ in grads), sum(x for _, x in grads)
    best, gain = None, 1e-6
    if depth:
        for f in range(len(FEATURES)):
            sums: dict[int, list[float]] = {}
            for x, (a, b) in zip(rows, grads):
                s = sums.setdefault(x[f], [0.0, 0.0])
                s[0] += a
                s[1] += b
            left_g = left_h = 0.0
            for v in sorted(sums)[:-1]:
                left_g, left_h = left_g + sums[v][0], left_h + sums[v][1]
                won = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
                if won > gain:
                    best, gain = (f, v), won
    if best is None:
        return rate * g / (h + 1)
    parts = [[], []], [[], []]
    for x, d in zip(rows, grads):
        side = parts[x[best[0]] > best[1]]
        side[0].append(x)
        side[1].append(d)
    return (*best, _grow(*parts[0], depth - 1, rate), _grow(*parts[1], depth - 1, rate))


def fit_trees(counts, rounds: int = 30, rate: float = 0.3, precision: float = PRECISION) -> BoostedTrees:
    """Boost trees on rows (features, positives, total) and set each kind's threshold.

    It is the lowest score from which the kind's proposals are personal data at the wanted precision, where ``PRIOR``
    further proposals with the precision over all kinds are counted in. A kind without such a score adds nothing. The
    same rule holds for tables of any size. Trees this small, on a few coarse features, do not
    learn single proposals by heart, so all of them serve both to fit and to calibrate.
    """
    xs, trees, scores = [x for x, _, _ in counts], [], [0.0] * len(counts)
    for _ in range(rounds if counts else 0):
        grads = []
        for (_, p, n), s in zip(counts, scores):
            q = 1 / (1 + math.exp(-s))
            grads.append((p - n * q, n * q * (1 - q)))
        tree = _grow(xs, grads, 2, rate)
        trees.append(tree)
        scores = [s + _leaf(tree, x) for s, x in zip(scores, xs)]
    model = BoostedTrees(trees, {})
    every = len(KINDS)
    good, seen = [0] * (every + 1), [0] * (every + 1)
    ranked = sorted(((s, x[0], p, n) for s, (x, p, n) in zip(scores, counts)), reverse=True)
    for score, rows in groupby(ranked, key=lambda r: r[0]):
        kinds = set()
        for _, kind, p, n in rows:
            kinds.add(kind)
            for k in (kind, every):
                good[k], seen[k] = good[k] + p, seen[k] + n
        for kind in kinds:
            if good[kind] + PRIOR * good[every] / seen[every] >= precision * (seen[kind] + PRIOR):
                model.thresholds[kind] = score
    return model


def _candidates(docs: DataFrame) -> DataFrame:
    """Stored table of doc_id, base spans and loose proposals with their features."""
    df = docs.select("doc_id", text_or_empty().alias("_text"))
    for kind in KINDS:
        df = find_spans(df, "_text", STRICT[kind], kind, f"_{kind}")
        df = df.withColumn(f"_{kind}", F.filter(f"_{kind}", _passing(kind)))
        df = find_spans(df, "_text", LOOSE[kind], kind, f"_loose_{kind}")
    df = df.select("doc_id", F.concat(*[f"_{k}" for k in KINDS]).alias("base"),
                   F.concat(*[f"_loose_{k}" for k in KINDS]).alias("_loose"))
    proposal = lambda s, blocks: F.struct(
        s.alias("span"), F.array(*span_features(s)).alias("x"),
        _any_touching(blocks, s, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])).alias("covered"),
        (_any_touching(blocks, s, lambda b: s["kind"] == b["kind"])
         | ((s["kind"] == KINDS.index("card")) & passes("card", s["value"]))).alias("positive"))
    proposals = _bind(_in_blocks(F.col("base")), lambda blocks: F.transform("_loose", lambda s: proposal(s, blocks)))
    return cut_lineage(df.select("doc_id", "base", proposals.alias("_loose")), "spans")


def _fit(found: DataFrame) -> BoostedTrees:
    """The trees fitted on the proposals of a table of candidates."""
    # One row per combination of features, each of at most ten values: a bounded table however large the corpus.
    counts = found.select(F.explode("_loose").alias("p")).groupBy("p.x").agg(
        F.sum(F.col("p.positive").cast("long")), F.count(F.lit(1))).collect()
    return fit_trees(sorted((tuple(r[0]), r[1], r[2]) for r in counts))


def learn_trees(docs: DataFrame) -> BoostedTrees:
    """The trees fitted on the proposals in ``docs``, for use on other tables."""
    return _fit(_candidates(docs))


def find_personal_data(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, base (spans of the strict
    patterns that pass their checks, by kind and start) and added (proposals the
    trees accept, also those that reach beyond a base span, but none inside one), both
    arrays of structs with kind (index in ``KINDS``), start, end and value. The trees are
    fitted on ``docs`` unless ``model`` brings those that ``learn_trees`` fitted on a larger
    table, by which small batches are all judged alike. Null and empty texts have no spans;
    other columns are ignored.
    """
    found = _candidates(docs)
    model = model or _fit(found)
    accept = lambda p: ~p["covered"] & F.exists(
        F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(t)).alias("t")) for k, t in model.thresholds.items()]),
        lambda m: (m["k"] == p["span"]["kind"]) & (model.column(p["x"]) >= m["t"] - 1e-9))
    added = (F.transform(F.filter("_loose", accept), lambda p: p["span"]) if model.thresholds
             else F.array().cast(f"array<{_SPAN}>"))
    return found.select("doc_id", "base", added.alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, by kind and start, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans go together, named by the first."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.when(
        s["start"] >= acc["at"], F.struct(s["end"].alias("at"), F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"])).alias("out"))
    ).otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
