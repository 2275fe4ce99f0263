"""Sampling, sketches, itemsets and name families checked against brute force."""

from __future__ import annotations

import difflib
import itertools
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from basketlab.plans import ingest, mining, segments
from basketlab.plans.mining import _BASKET_ITEMS, _N
from tests.bruteforce import WS
from tests.oracle import duck


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stratified_sample_is_real_bounded_and_repeatable(spark, mid_dir):
    population = {(r[0], r[1]): r[2] for r in duck(mid_dir, f"""
        SELECT order_id, band, CAST(sum(add_to_cart_order) AS DECIMAL(38,2))
        FROM ({segments.RECENCY_BANDS_SQL}) GROUP BY 1, 2""")}
    rows = [tuple(r) for r in mining.stratified_order_sample(spark, mid_dir).collect()]
    assert len(rows) == len({(o, b) for o, b, _ in rows})
    for order_id, band, quantity in rows:
        assert population[(order_id, band)] == quantity
    f = 0.1
    per_band = Counter(b for _, b in population)
    kept = Counter(b for _, b, _ in rows)
    for band, n in per_band.items():
        assert abs(kept[band] - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1, band
    again = {tuple(r) for r in mining.stratified_order_sample(spark, mid_dir).collect()}
    assert again == set(rows)


def test_approx_quartiles_stay_within_rank_error(spark, mid_dir):
    groups = defaultdict(list)
    for dow, days, band, q in duck(mid_dir, f"""
            SELECT order_dow, days_since_prior_order, band, CAST(quantity AS DOUBLE)
            FROM ({segments.ORDER_TOTALS_BY_BAND_SQL})
            WHERE order_dow IS NOT NULL AND quantity IS NOT NULL"""):
        groups[(dow, days, band)].append(q)
    got = {(r.order_dow, r.days_since_prior_order, r.band): (r.q1, r.q2, r.q3)
           for r in segments.approx_basket_quartiles(spark, mid_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for p, q in zip((0.25, 0.5, 0.75), got[key]):
            ranks = [r for r in range(1, n + 1) if abs(r / n - p) <= 0.01 + 1 / n]
            lo, hi = values[min(ranks) - 1], values[max(ranks) - 1]
            assert lo - 1e-9 <= q <= hi + 1e-9, (key, p, q, lo, hi)


def _frequent_sets(baskets, min_count):
    """Level-wise (Apriori) enumeration: every set in at least min_count baskets."""
    out = {}
    level = Counter(frozenset([i]) for b in baskets for i in b)
    level = {s: c for s, c in level.items() if c >= min_count}
    k = 1
    while level:
        out.update(level)
        k += 1
        items = sorted({i for s in level for i in s})
        counts = Counter()
        for b in baskets:
            present = [i for i in items if i in b]
            for combo in itertools.combinations(present, k):
                s = frozenset(combo)
                if all(s - {x} in level for x in s):
                    counts[s] += 1
        level = {s: c for s, c in counts.items() if c >= min_count}
    return out


def test_frequent_itemsets_match_apriori(spark, odd_dir):
    by_order = defaultdict(set)
    for order_id, item in duck(odd_dir, _BASKET_ITEMS):
        by_order[order_id].add(item)
    n = duck(odd_dir, f"SELECT {_N}")[0][0]
    min_count = max(1, math.ceil(0.002 * n))
    want = {tuple(sorted(s)): c for s, c in _frequent_sets(list(by_order.values()),
                                                         min_count).items()}
    got = {tuple(r.items): (r.orders, r.size)
           for r in mining.frequent_itemsets(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for items, (orders, size) in got.items():
        assert orders == want[items] and size == len(items)


def test_name_families_match_union_find(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "product_catalog.parquet"),
                         columns=["product_name"]).column(0).to_pylist()
    names = sorted({r.strip(WS) for r in rows if r is not None})
    parent = {v: v for v in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def score(a, b):
        return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()

    for a, b in itertools.combinations(names, 2):
        if a.upper() == b.upper() or max(score(a, b), score(b, a)) >= 0.9:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    family = {v: find(v) for v in names}
    sizes = Counter(family.values())
    got = {r.name: (r.family, r.family_size)
           for r in ingest.product_name_variants(spark, odd_dir).collect()}
    assert got == {v: (family[v], sizes[family[v]]) for v in names}
