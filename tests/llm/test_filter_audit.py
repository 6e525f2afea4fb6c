import re
from itertools import permutations

from pyspark.sql import functions as F

from creatorlens.llm.filter_audit import audit_filters
from llm.texts import documents, odd_texts


def plain(docs, labels):
    """The audit document by document."""
    first = {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        first.setdefault(r.text or "", r.doc_id)
    fails = {}
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[r.doc_id] = {f for f, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < r.doc_id}.items() if bad}
    found, shapley = {}, {}
    for part in {r.lang or "" for r in docs}:
        ids = [r.doc_id for r in docs if (r.lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                bad = {i for i in ids if f in fails[i]}
                out = bad & left
                found[part, "".join(order), step] = [
                    len(left - out), len(out), len(bad - left), sum(fails[i] == {f} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in out), sum(labels.get(i, (0, 0))[1] == 1 for i in out)]
                shapley[part, f] = shapley.get((part, f), 0) + len(out)
                left -= out
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_equals_running_every_order_of_the_filters(spark):
    texts = odd_texts(seed=4, plain=60)
    texts += [texts[3]] * 5 + ["# " + texts[5], "NOISE AGAIN", "NOISE AGAIN", "a a a a a b " * 40]
    docs = documents(spark, texts, lang=F.expr("element_at(array('en', 'de', null), int(doc_id % 3 * doc_id % 3 + 1))"),
                     fails=F.lit(31), part=F.lit("clash"), hash=F.lit(1))
    rows = docs.collect()
    labels = [(r.doc_id, None if i % 5 == 0 else i % 2, int(i % 3 == 0)) for i, r in enumerate(rows) if i % 4] + [(-1, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, table).collect()}
    assert got == plain(rows, {i: (q, t) for i, q, t in labels})
    assert audit_filters(docs.limit(0), table).count() == 0
