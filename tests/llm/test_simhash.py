"""SimHash groups against a plain all-pairs version, and odd rows."""

from __future__ import annotations

import random

import xxhash

from adtrail.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: {doc_id: fingerprint}; smallest id reachable over links of at most 3 bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def varied_texts():
    rng = random.Random(3)
    words = [f"wörd{i}" if i % 7 == 0 else f"Word{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(12)]
    texts = []
    for own in base:
        for _ in range(8):
            copy = list(own)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + ["", None, " \n ", "one", "One", "one two", "a b c", "a b c d"]


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(varied_texts(), start=5))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fingerprint int, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(prints)
    assert {i: v[0] % 2**64 for i, v in got.items()} == prints
    assert {i: v[1] for i, v in got.items()} == want


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    links = simhash._links(simhash._cells(frame, 3), 3)
    groups = {r.id: r.component for r in simhash.connected_components(links).collect()}
    ordered = sorted(p for (p,) in signed)
    label = plain_components({i: p % 2**64 for i, p in enumerate(ordered)})
    assert {p: groups.get(p, p) for p in ordered} == {p: ordered[label[i]] for i, p in enumerate(ordered)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text, "a"), (3, text, "a"), (9, text, "b"), (None, text, "c"), (4, "other words here now", None),
            (None, None, "d"), (None, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, (r.text or "")[:5]) for r in kept.collect()) == [(-1, ""), (3, "w0 w1"), (4, "other")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_first_of_each_group(docs).count() == 0
