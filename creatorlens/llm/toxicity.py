"""Toxic texts found by a small convolutional network.

Words are hashed to embeddings together with their beginnings, so that unseen
forms of a word resemble known ones. Filters over one, two and three words are
max-pooled over the whole text, so one passage is enough however long the text is.
The network takes its first steps on a few labelled texts. Then it learns from every
labelled text: each part of the table goes on from there by itself, and
what the parts learnt is averaged. Each language gets its own threshold from the scores of
all labelled texts, placed at a score of one half.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from copy import deepcopy
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.frames import text_or_empty
from creatorlens.llm.labelled import held_out, training_texts
from creatorlens.session import cut_lineage

#: Texts of each label that the network starts with, at most; it learns from all others afterwards.
SAMPLE_PER_CLASS = 2500
BUCKETS, WIDTH, FILTERS, SPANS = 1 << 16, 12, 8, (1, 2, 3)
BEGINNINGS = (3, 4, 5, 6, 7)
_KNOWN_WORDS = 600_000  # distinct words remembered by a task
_CHARACTERS = 200_000  # text scored together
_SLICES = 256  # the parameters are averaged in so many slices
_STEPS = 64  # thresholds are found to this fraction of a logit
_PUNCTUATION = ".,;:!?\"'()[]{}|*%$#&"
_LETTERS = {"de": "äöüß", "fr": "éèêçà", "es": "ñóíáú"}


def guess_language(text: str) -> str:
    """The language whose special letters are the most frequent; English if there are hardly any."""
    counts = {lang: sum(map(text.count, letters)) for lang, letters in _LETTERS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] * 100 > len(text) else "en"


class Words(dict):
    """Numbers words as they are first seen and keeps the hashed features of each."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []
        self.number([""])  # padding

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def number(self, words: Sequence[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def features(self) -> np.ndarray:
        """Buckets of the words first seen since the last call: the whole word and its beginnings."""
        rows = []
        for w in self.new:
            w = w.strip(_PUNCTUATION)
            rows.append([crc32(w.encode("utf-8", "replace")) % BUCKETS]
                        + [crc32(f"{k}{w[:k]}".encode("utf-8", "replace")) % BUCKETS for k in BEGINNINGS])
        self.new = []
        return np.array(rows, np.int32).reshape(-1, 1 + len(BEGINNINGS))


def _sequence(words: Words, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts, each followed by padding; the first and the end position of each text."""
    pad, parts, sizes = np.zeros(max(SPANS) - 1, np.int32), [], []
    for t in texts:
        own = words.number(t.lower().split() or [""])
        parts += [own, pad]
        sizes.append(len(own))
    ends = np.cumsum(np.array(sizes) + len(pad)) - len(pad)
    return np.concatenate(parts), ends - sizes, ends


class Network:
    """Embeddings, filters and output weights, and the sums of squared gradients that Adagrad keeps; see ``learn``."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.filters = [rng.normal(0, 0.5, (k, WIDTH, FILTERS)).astype(np.float32) for k in SPANS]
        self.bias = np.zeros(len(SPANS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.5, len(SPANS) * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.seen = [np.full_like(p, 1e-6) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, *self.filters, self.bias, self.out, self.offset]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters()])

    def add(self, change: np.ndarray) -> None:
        """Change all parameters, given in the order of ``flat``."""
        at = 0
        for p in self.parameters():
            p += change[at:at + p.size].reshape(p.shape)
            at += p.size

    def vectors(self, features: np.ndarray) -> np.ndarray:
        return self.embed[features].mean(1)

    def pooled(self, vectors: np.ndarray, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter the largest response and its position."""
        best, where = [], []
        for k, f in zip(SPANS, self.filters):
            response = vectors @ f[0]
            for j in range(1, k):
                response[:-j] += vectors[j:] @ f[j]
            at = np.array([s + response[s:e].argmax(0) for s, e in zip(starts, ends)])
            where.append(at)
            best.append(np.take_along_axis(response, at, 0))
        return np.hstack(best), np.hstack(where)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.out + self.offset


def learn(net: Network, texts: Sequence[str], labels: Sequence[int], epochs: int = 6, batch: int = 32,
          rate: float = 0.02, seed: int = 11) -> Network:
    """Go on fitting the network to these texts by Adagrad."""
    words, rng = Words(), np.random.default_rng(seed)
    y = np.array(labels, np.float32)
    docs = [_sequence(words, [t]) for t in texts]
    features = words.features()
    params, seen = net.parameters(), net.seen

    def run(ids):
        sizes = np.array([len(docs[i][0]) for i in ids])
        begin = np.cumsum(sizes) - sizes
        sequence = np.concatenate([docs[i][0] for i in ids])
        used, position = np.unique(sequence, return_inverse=True)
        vectors = net.vectors(features[used])[position]
        vectors[sequence == 0] = 0
        return sequence, vectors, *net.pooled(vectors, begin, begin + sizes - (max(SPANS) - 1))

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            ids = order[at:at + batch]
            sequence, vectors, pooled, where = run(ids)
            active = np.maximum(pooled + net.bias, 0)
            error = (1 / (1 + np.exp(-(active @ net.out + net.offset))) - y[ids]) / len(ids)
            back = error[:, None] * net.out * (active > 0)
            grads, rows, shares = [], [], []
            for n, (k, f) in enumerate(zip(SPANS, net.filters)):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                g = np.zeros_like(f)
                for j in range(k):
                    place = where[:, own] + j
                    g[j] = np.einsum("bf,bfw->wf", back[:, own], vectors[place])
                    rows.append(sequence[place].ravel())
                    shares.append((back[:, own, None] * f[j].T[None]).reshape(-1, WIDTH))
                grads.append(g)
            rows, shares = np.concatenate(rows), np.concatenate(shares)
            real = rows > 0
            buckets, slot = np.unique(features[rows[real]], return_inverse=True)
            slot = slot.reshape(-1, features.shape[1])
            g = np.zeros((len(buckets), WIDTH), np.float32)
            for c in range(features.shape[1]):
                np.add.at(g, slot[:, c], shares[real] / features.shape[1])
            seen[0][buckets] += g * g
            net.embed[buckets] -= rate * 5 * g / np.sqrt(seen[0][buckets])
            for p, s, g in zip(params[1:], seen[1:], [*grads, back.sum(0), active.T @ error, error.sum(keepdims=True)]):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return net


def _learn_part(net: Network):
    """Let one part of the table learn from all its labelled texts; returns the changes in slices."""
    def run(docs: pa.Table, labels: pa.Table) -> pa.Table:
        known: dict = {}
        for doc, label in zip(labels.column("doc_id").to_pylist(), labels.column("label").to_pylist()):
            known.setdefault(doc, []).append(label)
        ids = docs.column("doc_id").to_pylist() if known else []
        at = [n for n, doc in enumerate(ids) if doc in known]
        examples = sorted((ids[n], text, label) for n, text in zip(at, docs.column("text").take(at).to_pylist())
                          for label in known[ids[n]]) if at else []
        if not examples:
            return pa.Table.from_pylist([], _CHANGES)
        before, own = net.flat(), deepcopy(net)
        change = learn(own, [t for _, t, _ in examples], [v for *_, v in examples], epochs=1).flat() - before
        part = docs.column("part")[0].as_py()
        return pa.Table.from_pylist([{"slice": n, "part": part, "change": x.tobytes()}
                                     for n, x in enumerate(np.array_split(change, _SLICES))], _CHANGES)

    return run


def _average(table: pa.Table) -> pa.Table:
    """The mean change of each parameter over the parts that changed it."""
    table = table.sort_by("part")
    total = times = 0
    for x in table.column("change"):
        change = np.frombuffer(x.as_py(), np.float32)
        total, times = total + change.astype(float), times + (change != 0)
    mean = (total / np.maximum(times, 1)).astype(np.float32)
    return pa.Table.from_pylist([{"slice": table.column("slice")[0].as_py(), "part": 0, "change": mean.tobytes()}], _CHANGES)


_CHANGES = pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("change", pa.binary())])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network:
    """A network that has learnt from every labelled text that is not held out.

    The table is dealt by doc_id into as many parts as the session has shuffle partitions; a task holds the texts of one.
    """
    examples = training_texts(docs, labels, "toxic", per_class)
    net = learn(Network(), [t for t, _ in examples], [v for _, v in examples])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(docs.dtypes)["doc_id"]
    usable = F.col("doc_id").isNotNull() & ~held_out()
    deal = lambda df, *columns: df.filter(usable).select(F.col("doc_id").cast(kind), *columns).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).groupBy("part")
    known = labels.filter(F.col("toxic").isin(0, 1))
    schema = "slice int, part int, change binary"
    changes = (deal(docs, text_or_empty().alias("text")).cogroup(deal(known, F.col("toxic").cast("int").alias("label")))
               .applyInArrow(_learn_part(net), schema).groupBy("slice").applyInArrow(_average, schema).collect())
    if changes:
        net.add(np.concatenate([np.frombuffer(r["change"], np.float32) for r in sorted(changes, key=lambda r: r["slice"])]))
    return net


def thresholds(scored: DataFrame, labels: DataFrame) -> dict[str, float]:
    """The best threshold of each language, and of all together (""), over all labelled texts that are not held out.

    Labelled texts are counted by language and logit, so the driver sees a bounded number of rows.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_label"))
    step = F.round(F.greatest(F.least("logit", F.lit(100.0)), F.lit(-100.0)) * _STEPS).cast("int")
    counts = (scored.join(known, scored["doc_id"] == known["_id"]).groupBy("language", step.alias("step"))
              .agg(F.sum("_label").alias("toxic"), F.count(F.lit(1)).alias("n")).collect())
    found = {}
    for lang in ("", "en", *_LETTERS):
        own = sorted((r["step"] / _STEPS, r["n"] - r["toxic"], r["toxic"]) for r in counts if lang in ("", r["language"]))
        logits, clean, toxic = np.array(own, float).reshape(-1, 3).T
        if not lang or min(clean.sum(), toxic.sum()) >= 10:
            found[lang] = _threshold(logits, clean, toxic)
    return found


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between ascending logits that classifies most of the counted texts rightly."""
    if not clean.sum() or not toxic.sum():
        return 0.0
    right = np.r_[0, np.cumsum(clean)] + np.r_[toxic.sum(), toxic.sum() - np.cumsum(toxic)]
    best = np.flatnonzero(right == right.max())
    cut = best[len(best) // 2]
    return float(logits[0] - 1 if cut == 0 else logits[-1] + 1 if cut == len(logits) else (logits[cut - 1] + logits[cut]) / 2)


def _scorer(net: Network):
    def logits(words: Words, known: np.ndarray, texts: Sequence[str]) -> np.ndarray:
        sequence, starts, ends = _sequence(words, texts)
        fresh = len(words.new)
        known[len(words) - fresh:len(words)] = net.vectors(words.features())
        known[0] = 0
        return net.logits(net.pooled(known[sequence], starts, ends)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = Words(), np.zeros((_KNOWN_WORDS, WIDTH), np.float32)
        for b in batches:
            texts, scores, at = b.column(b.num_columns - 1).to_pylist(), [], 0
            while at < len(texts):
                end, size = at + 1, len(texts[at])
                while end < len(texts) and size + len(texts[end]) < _CHARACTERS:
                    size += len(texts[end])
                    end += 1
                if len(words) + size // 2 + 2 > len(known):  # as many new words as the texts can hold
                    words, known = Words(), np.zeros((max(_KNOWN_WORDS, size // 2 + 3), WIDTH), np.float32)
                scores.append(logits(words, known, texts[at:end]))
                at = end
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(np.concatenate(scores or [np.empty(0)]).astype(float)),
                 pa.array([guess_language(t) for t in texts], pa.string())], ["doc_id", "held_out", "logit", "language"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Toxicity of every whole text of ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic) marks it.

    Returns per row doc_id, held_out (never used for fitting), score (0 to 1) and
    predicted (1 from a score of 0.5). The score depends on the text alone; a null text counts as
    empty. Without labels of both kinds every score is one half or more alike for all texts of a
    language. Other columns are ignored; an empty table gives an empty result.
    """
    scored = cut_lineage(docs.select("doc_id", held_out().alias("held_out"), text_or_empty().alias("text")).mapInArrow(
        _scorer(fit(docs, labels, per_class)),
        f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, logit double, language string"), "toxicity")
    found = thresholds(scored, labels)
    own = F.create_map(*[F.lit(x) for pair in found.items() for x in pair])
    above = F.col("logit") - F.coalesce(F.try_element_at(own, F.col("language")), F.lit(found[""]))
    score = 1 / (1 + F.exp(-F.greatest(F.least(above, F.lit(30.0)), F.lit(-30.0))))
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted to be toxic (all columns unchanged)."""
    toxic = score_toxicity(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("_toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic_id"], "left_anti")
