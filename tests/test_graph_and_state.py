"""Connected components against union-find; keyed upserts against the batch report."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adtrail.operators import analytics, graph, upsert
from adtrail.plans import card_jobs


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges += [(7, 7), (500, 501), (501, 500), (500, 501)]  # self-link and repeats
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == union_find(edges)


def test_upsert_any_order_and_twice_equals_latest(spark, sf001):
    valid = card_jobs.valid_tokenized(spark, sf001).withColumn("_load", card_jobs.load_key())
    loads = sorted(r[0] for r in valid.select("_load").distinct().collect())
    order = list(reversed(loads)) + [loads[0]]
    current, seen = upsert.empty_state(spark)
    for load in order:
        current, seen = upsert.merge_load(current, seen, valid.where(F.col("_load") == load).drop("_load"))
    got = sorted(repr(tuple(r)) for r in upsert.current_view(current).collect())
    want = sorted(repr(tuple(r)) for r in analytics.latest_observation(valid.drop("_load")).collect())
    assert got == want


def test_price_model_beats_median_baseline(spark, sf01):
    from adtrail.operators import model

    pred = card_jobs.price_prediction_model(spark, sf01)
    examples = model.examples(card_jobs.valid_tokenized(spark, sf01))
    median = examples.where(~F.col("holdout")).agg(F.percentile(F.col("price_usd").cast("double"), 0.5)).first()[0]
    ape = F.abs(F.col("predicted") - F.col("price_usd")) / F.col("price_usd")
    base = F.abs(F.lit(median) - F.col("price_usd")) / F.col("price_usd")
    got = pred.agg(F.percentile(ape, 0.5), F.percentile(base, 0.5), F.min("predicted")).first()
    assert got[2] > 0
    assert got[0] <= 0.8 * got[1]
    assert pred.count() == examples.where("holdout").count()
    again = sorted(map(tuple, card_jobs.price_prediction_model(spark, sf01).collect()))
    assert again == sorted(map(tuple, pred.collect()))


def test_stored_merges_append_only_new_rows(spark, sf001, tmp_path):
    valid = card_jobs.valid_tokenized(spark, sf001).withColumn("_load", card_jobs.load_key())
    loads = sorted(r[0] for r in valid.select("_load").distinct().collect())[:2]
    parts = [valid.where(F.col("_load") == load).drop("_load") for load in loads]
    states = [upsert.merge_into(spark, str(tmp_path), v, part) for v, part in enumerate([*parts, parts[0]], start=1)]
    assert sorted(map(repr, states[1].collect())) == sorted(map(repr, states[2].collect()))
    appended = [spark.read.parquet(f"{tmp_path}/merged/version={v}").count() for v in (1, 2, 3)]
    assert appended[0] > 0 and appended[2] == 0
    assert sum(appended) == states[2].agg(F.sum("times_seen")).first()[0]
