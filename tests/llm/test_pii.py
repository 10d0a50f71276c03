"""Personal data against plain patterns in Python; all names and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from adtrail.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for place, digit in enumerate(map(int, reversed(number))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain_spans(text):
    spans = []
    for number, kind in enumerate(pii.KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            plain = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(plain) <= 19 and luhn(plain)):
                continue
            if kind == "phone" and not 10 <= len(plain) <= 15:
                continue
            spans.append((m.start(), number, m.end()))
    return sorted(spans)


def texts():
    rng = random.Random(2)
    parts = ["a@b.c_d@e.f", "joe.x@mail.example.com", "1.2.3.4.5.6.7.8", "010.0.0.255", "300.1.1.1", "4111 1111-1111 1111", "é",
             "+1 (988) 555-2485", "+49..12", "+1+44 20 7946 0958.", "4111111111111111", " ", "\n", "x", "@", ".", "-", "12", "+", "(", "𝟙", "9.9.9"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(300)]
    return mixed + ["", None, "1 " * 3000, "a" * 4000, "1.2.3.4 " * 500, "7" * 4000, " ".join(f"n{i}" for i in range(10, 30_000))]


def test_strict_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    got = docs.select("doc_id", "text", pii.strict_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()
    for row in got:
        assert [(s.start, s.kind, s.end) for s in row.spans] == plain_spans(row.text), row.text
        assert all(s.value == row.text[s.start : s.end] for s in row.spans)


def test_look_alikes_are_added_and_redacted(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        rows.append((i, f"please call {phone} or write to user{i}@mail.example.com soon, item {rng.randrange(10**8)}x of {i}", i))
    rows += [(None, None, 0), (5, "", 0), (900, "write to jo(at)mail.example.com soon", 0)]
    rows += [(1000 + i, f"please call ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} soon, on 2024-05-{10 + i % 20} 10", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert len(found[7].strict) == 2 and [tuple(s) for s in found[7].strict] == [tuple(s) for s in found[7].spans]
    clean = {r.doc_id: r.text for r in pii.redact(docs).where("doc_id is null or doc_id in (7, 5)").collect() if r.text != ""}
    assert clean[None] is None
    assert clean[7].startswith("please call [PHONE] or write to [EMAIL] soon, item ")
    assert pii.redact(docs).columns == docs.columns
    loose = {r.doc_id: r.text for r in pii.redact(docs).where("doc_id >= 900").collect()}
    assert loose.pop(900) == "write to [EMAIL] soon"
    assert {text[:31] for text in loose.values()} == {"please call [PHONE] soon, on 20"}
    assert all(text.endswith(" 10") and "-05-" in text for text in loose.values())


def test_cards_in_other_forms_need_their_check_digit(spark):
    rng = random.Random(5)
    numbers = [n for n in (f"4{rng.randrange(10**15):015}" for _ in range(6000)) if luhn(n)]
    dotted = lambda n: ".".join(n[i : i + 4] for i in range(0, 16, 4))
    rows = [(i, f"paid by card {n} on day {i}") for i, n in enumerate(numbers)]
    rows += [(10_000 + i, f"paid by card {dotted(n)} today") for i, n in enumerate(numbers[:200])]
    rows += [(20_000 + i, f"paid by card {dotted(n[:-1] + str((int(n[-1]) + 3) % 10))} today") for i, n in enumerate(numbers[:200])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(docs).where("doc_id >= 10000").collect()}
    assert {text for i, text in clean.items() if i < 20_000} == {"paid by card [CARD] today"}
    assert not any("[CARD]" in text for i, text in clean.items() if i >= 20_000)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pii.find_personal_data(docs).count() == 0
    assert pii.redact(docs).count() == 0


def test_rare_phones_of_a_large_table_are_all_learned_from(spark):
    phone = F.format_string("please call +1 (%d) 555-%d soon, on 2024-05-%d 10", 200 + F.col("id") % 797, 1000 + F.col("id") % 8999, 10 + F.col("id") % 19)
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10_007 == 0, phone).otherwise("nothing here").alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(-1, "please call (312) 555-4199 soon, on 2024-05-12 10")], "doc_id long, text string"))
    assert [r.text for r in pii.redact(docs).where("doc_id = -1").collect()] == ["please call [PHONE] soon, on 2024-05-12 10"]
