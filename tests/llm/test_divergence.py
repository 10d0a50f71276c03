"""Source comparison against plain counting over every term of the vocabulary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adtrail.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_documents, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        own = {s: counts[l, s] for l, s in counts if l == lang}
        whole = sum(own.values(), Counter())

        def shares(counter):
            total = sum(counter[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source in own:
            pairs = [(sum(f(p[source][t], p[o][t]) for t in kept), o) for o in own if o != source]
            terms = [(f(p[source][t], q[t]), t) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def audit(docs, **options):
    return sorted(map(tuple, divergence.compare_sources(docs, **options).select("lang", "source", "part", "item", "value", "rank").collect()))


@pytest.mark.parametrize("held", [10, 10**6])
def test_comparison_matches_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    rng = random.Random(4)
    words = ["The", "the", "ÉTÉ", "été", "x1y", "a-b", "\U0001f600", "￮", "don't"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words, range(1, 30), k=rng.randrange(40))), rng.choice("ab"), rng.choice(["s", "t", "ü", None, ""])) for _ in range(120)]
    rows += [(None, "a", "empty"), ("", None, None), ("1 2 3", "c", "s"), ("rare", "c", "t"), rows[0], rows[0], ("the " * 30_000, "b", "long")]
    docs = spark.createDataFrame([(i, *row, "clash") for i, row in enumerate(rows)], SCHEMA)
    assert audit(docs) == plain_audit(rows, 10, 10)
    assert audit(docs, min_documents=2, top_terms=3) == plain_audit(rows, 2, 3)


def test_runs_give_the_sum_over_all_terms():
    rng = np.random.default_rng(5)
    counts, repeats = rng.integers(0, 3, (200, 4)), rng.integers(1, 9, 200)
    totals = [1000, 2000, 3000, 4000]
    got = divergence.compare_columns(counts, repeats, totals)
    for a in range(4):
        for b in range(4):
            p, q = (1 + 10**9 * (counts[:, i] + 2) // totals[i] for i in (a, b))
            assert got[a, b] == ((p - q) ** 2 // (p + q) * repeats).sum()
    large = np.array([2**40, 0])
    assert divergence.shares(large, 2**41).tolist() == [1 + 10**9 * (2**40 + 2) // 2**41, 1]


def test_empty_table(spark):
    assert audit(spark.createDataFrame([], SCHEMA)) == []


def test_query_covers_all_documents(spark, sf001):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, divergence.source_audit(spark, sf001).collect())) == plain_audit(rows, 10, 10)
