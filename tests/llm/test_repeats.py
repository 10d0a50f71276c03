"""Removal of repeated passages against plain comparison of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from adtrail.llm import repeats

SCHEMA = "doc_id long, text string, first int, words string"


def plain_removal(rows):
    """doc_id, number of words and removed words, remaining text; one entry for each row."""
    windows = lambda words: [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first = {}
    for doc_id, words in split:
        for window in windows(words) if doc_id is not None else []:
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, words in split:
        gone = set()
        for i, window in enumerate(windows(words)):
            if doc_id is not None and first[window] < doc_id:
                gone.update(range(i, i + 13))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts that share passages of 5 to 60 words, with copies, edited copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "\x1c", "A", "a"]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passages = [some(rng.randrange(5, 60)) for _ in range(8)]
    texts = [" ".join(w for _ in range(3) for w in some(rng.randrange(40)) + rng.choice(passages)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1].replace(" ", "\n"), texts[2] + " more", "a " * 40, "a " * 30, "a " * 12, "", None, " \t "]
    ids = list(range(0, 10 * len(texts), 10))
    rng.shuffle(ids)
    return list(zip(ids, texts)) + [(ids[3], texts[3]), (ids[4], texts[5]), (None, texts[6]), (None, None)]


@pytest.mark.parametrize("seed, shard, part", [(1, 50_000, 20_000), (2, 7, 3)])
def test_removal_matches_plain_comparison(spark, monkeypatch, seed, shard, part):
    monkeypatch.setattr(repeats, "SHARD_PASSAGES", shard)
    monkeypatch.setattr(repeats, "PART_TEXTS", part)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    got = sorted(map(tuple, repeats.without_repeats(docs).collect()), key=str)
    assert got == plain_removal(rows)
    assert sum(n for _, _, n, _ in got) > 500


def test_anchors_cover_every_window_and_follow_its_words(monkeypatch):
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(500)]
    text = " ".join(words).encode()
    whole = repeats.anchors_of(text)
    _, first, last, at = whole
    assert first[0] == 0 and last[-1] == 487 and (first[1:] == last[:-1] + 1).all()
    assert (at >= last).all() and (at + 6 <= first + 13).all()
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 50)
    assert all((a == b).all() for a, b in zip(whole, repeats.anchors_of(text.replace(b" ", b"\n"))))
    assert len(np.unique(repeats.word_hashes(b"a b ab ba  a\xc3\xa4 \x1c a"))) == 6


def test_very_long_text(spark):
    shared = " ".join(f"s{i}" for i in range(60_000))
    docs = spark.createDataFrame([(2, "own words " + shared, 0, ""), (1, shared + " end", 0, "")], SCHEMA)
    assert {r.doc_id: (r.n_removed, r.text[:9]) for r in repeats.without_repeats(docs).collect()} == {1: (0, "s0 s1 s2 "), 2: (60_000, "own words")}


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_covers_all_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(left.encode()).hexdigest()) for i, n, gone, left in plain_removal(rows)]
    assert sorted(map(tuple, repeats.documents_without_repeats(spark, sf001).collect()), key=str) == want
