import re

from pyspark.sql import functions as F

from creatorlens.llm import personal_data as pd_
from llm.texts import by_id, documents, odd_texts

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Made-up addresses and numbers in awkward places.
CASES = ["write to a.b@mail.example.com now", "x@y.z_q@r.s.t", "x@y.z@r.s", "@a.b a@b a@b.", "1.2.3.4.5.6.7.8 999.1.1.1",
         "0000255.1.1.1", "card 4952935900253052 4952935900253052", "4952-9359-0025-3052", "49529359002530529",
         "+1 (017) 555-7713 x +12 +1-2-3-4-5-6-7-8-9", "+49 30 1234567890123456", "é+1 555 555 1234 \U0001f600 a@b.cd",
         "7" * 20_000, "a" * 50_000 + "@b.cc", "a." * 20_000, "1 " * 9_000, "call josé@mail.example.com"]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "ip" and any(int(p) > 255 for p in m.group().split("."))
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_base_spans_equal_plain_searches(spark):
    docs = documents(spark, odd_texts() + CASES, base=F.lit(1), _hits=F.lit(2))
    found = by_id(pd_.find_personal_data(docs).select("doc_id", pd_.span_list(F.col("base")).alias("spans")))
    assert len(found) == docs.count()
    for r in docs.collect():
        assert found[r.doc_id].spans == expected(r.text or ""), (r.text or "")[:80]


def test_texts_with_very_many_matches_are_searched_in_blocks(spark):
    # Made-up numbers and addresses. Every block border is met: 127, 128, 129 matches and thousands.
    texts = [" ".join(f"+1 555 01{i:05d} x" if i % 3 else f"u{i}@example.com," for i in range(n)) for n in (127, 128, 129, 6_000)]
    docs = documents(spark, texts)
    rows = docs.join(pd_.find_personal_data(docs), "doc_id").select("text", pd_.span_list(F.col("base")).alias("spans"), "added").collect()
    assert len(rows) == 4
    for r in rows:
        assert r.spans == expected(r.text) and not r.added


def test_thresholds_follow_one_rule():
    card, phone = (2, 0), (3, 0)
    pad = (0,) * (len(pd_.FEATURES) - 2)
    fit = lambda *rows: pd_.fit_trees([((*x, *pad), p, n) for x, p, n in rows]).thresholds
    assert fit() == {} and set(fit((card, 1, 1))) == {2} and set(fit((card, 1000, 1000), (phone, 0, 1000))) == {2}
    assert set(fit((card, 1000, 1000), (phone, 1, 2))) == {2, 3}  # two proposals say little against a thousand


def test_trees_add_numbers_like_the_checked_ones(spark):
    # Two card numbers side by side fail as one long number; single ones teach the trees what they look like.
    texts = [f"paid with 4952935900253052, order {i}" for i in range(400)] + ["both 4952935900253052 4952935900253052 end"]
    found = by_id(pd_.find_personal_data(documents(spark, texts)))
    assert [(s.start, s.end) for s in found[10 + 3 * 400].added] == [(5, 21), (22, 38)]
    assert all(len(found[10 + 3 * i].base) == 1 and not found[10 + 3 * i].added for i in range(400))


def test_small_tables_are_judged_like_large_ones(spark):
    # The card number is made up.
    pair = "both 4952935900253052 4952935900253052 end"
    small = documents(spark, [pair])
    large = documents(spark, [f"paid with 4952935900253052, order {i}" for i in range(400)])
    for found in (pd_.find_personal_data(small), pd_.find_personal_data(small, pd_.learn_trees(large))):
        assert [(s.start, s.end) for s in found.first().added] == [(5, 21), (22, 38)]


def test_addresses_with_other_letters_are_found_whole(spark):
    # Made-up addresses; the strict pattern sees only the end of the last one.
    texts = [f'write to "user{i}@example.com" today' for i in range(400)] + ["an jörg.müller@example.com heute"]
    docs = documents(spark, texts)
    found = docs.join(pd_.find_personal_data(docs), "doc_id").withColumn(
        "redacted", pd_.redact(F.col("text"), F.concat("base", "added")))
    rows = by_id(found)
    last = rows[10 + 3 * 400]
    assert [s.value for s in last.base] == ["ller@example.com"]
    assert [s.value for s in last.added] == ["jörg.müller@example.com"] and last.redacted == "an [email] heute"
    assert all(not rows[10 + 3 * i].added for i in range(400))


def test_overlapping_spans_are_redacted_whole(spark):
    spans = "array(named_struct('kind', 2, 'start', 2, 'end', 6), named_struct('kind', 3, 'start', 4, 'end', 9))"
    assert spark.range(1).select(pd_.redact(F.lit("a 12345678 b"), F.expr(spans))).first()[0] == "a [card]8 b"


def test_redaction_and_empty_table(spark):
    docs = documents(spark, ["from a@b.cc to +1 555 555 1234."])
    spans = docs.join(pd_.find_personal_data(docs).select("doc_id", "base"), "doc_id")
    assert spans.select(pd_.redact(F.col("text"), F.col("base"))).first()[0] == "from [email] to [phone]."
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
