"""Ordered scans with one hot key against plain-Python answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adtrail.operators import asof, sequence


def hot_rows(n_hot=3000, n_other=400, seed=5):
    rng = random.Random(seed)
    rows = [("hot", rng.randrange(10**6), rng.randrange(100)) for _ in range(n_hot)]
    rows += [(f"k{rng.randrange(50)}", rng.randrange(10**6), rng.randrange(100)) for _ in range(n_other)]
    # Unique (key, t) so "previous" is well defined.
    seen, out = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            out.append(r)
    return out


def test_previous_row_with_a_hot_key(spark):
    rows = hot_rows()
    df = spark.createDataFrame(rows, "k string, t bigint, v int")
    got = {(r.k, r.t): (r._prev.v if r._prev else None) for r in sequence.previous_row(df, "k", ["t"], ["v"]).collect()}
    want = {}
    by_key = {}
    for k, t, v in sorted(rows):
        want[(k, t)] = by_key.get(k)
        by_key[k] = v
    assert got == want
    spread = sequence.range_sequence(df, "k", ["t"]).where("k = 'hot'").select("_pid").distinct().count()
    assert spread > 1


def test_asof_with_a_hot_key(spark):
    rng = random.Random(9)
    facts = hot_rows(2000, 300, seed=11)
    probes = [(k, rng.randrange(10**6), i) for i, (k, _, _) in enumerate(hot_rows(500, 100, seed=12))]
    probes.append((None, 5, 10**6))
    fdf = spark.createDataFrame(facts, "k string, t bigint, v int")
    pdf = spark.createDataFrame(probes, "pk string, pt bigint, id int")
    out = asof.asof_latest(pdf, "pk", "pt", fdf, "k", "t", ["v"], ["v"]).collect()
    got = {r.id: (r.t, r.v) for r in out}
    assert len(out) == len(probes)
    for k, t, i in probes:
        cands = [(ft, fv) for fk, ft, fv in facts if fk == k and ft <= t]
        assert got[i] == (max(cands) if cands else (None, None))
