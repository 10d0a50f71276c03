"""Approximate reports against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from adtrail.plans import card_jobs


def test_distinct_vins_close_and_exact_when_small(spark, sf01):
    tok = card_jobs.tokenized_cards(spark, sf01).select("year", "VIN").collect()
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in tok:
        rows[r.year] += 1
        if r.VIN:
            exact[r.year].add(r.VIN)
    got = {r.year: (r.cards, r.approx_vins) for r in card_jobs.approx_distinct_vins(spark, sf01).collect()}
    assert set(got) == set(rows)
    for year, (cards, approx) in got.items():
        n = len(exact[year])
        assert cards == rows[year]
        if n < 100:
            assert approx == n
        else:
            assert abs(approx - n) <= 0.05 * n


def test_price_quantiles_within_rank_tolerance(spark, sf01):
    valid = card_jobs.valid_tokenized(spark, sf01).select("body", "price_usd").collect()
    groups = defaultdict(list)
    for r in valid:
        groups[r.body].append(r.price_usd)
    got = {r.body: r for r in card_jobs.approx_price_quantiles(spark, sf01).collect()}
    assert set(got) == set(groups)
    for body, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[body]
        assert row.cards == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            rank = math.ceil(q * n)
            if n <= 100:
                assert value == prices[rank - 1]
            else:
                slack = math.ceil(0.01 * n)
                lo, hi = max(rank - slack, 1), min(rank + slack, n)
                assert prices[lo - 1] <= value <= prices[hi - 1]
