"""Connected components against union-find, including chains longer than the round guard."""

from __future__ import annotations

import random

from basketlab.operators.similarity_join import connected_components


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def run(spark, vertices, edges):
    both = edges + [(b, a) for a, b in edges]
    e = spark.createDataFrame(both, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in vertices], "v long")
    return {r.v: r.label for r in connected_components(e, v, max_rounds=40).collect()}


def test_long_chain_settles_in_few_rounds(spark):
    # A path 0-1-...-299, listed from the far end, plus isolated vertices.
    n = 300
    vertices = list(range(n + 5))
    edges = [(i + 1, i) for i in reversed(range(n - 1))]
    got = run(spark, vertices, edges)
    assert got == union_find(vertices, edges)


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    for _ in range(3):
        vertices = list(range(120))
        edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
        assert run(spark, vertices, edges) == union_find(vertices, edges)
