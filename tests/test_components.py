"""Connected components against a union-find over the same edges."""

import random

from riskflow.operators.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(200)] + [(5000, 5000), (7, None)]
    edges += [(2000 + rng.randrange(300), 2000 + rng.randrange(300)) for _ in range(160)]
    rng.shuffle(edges)
    parent = {n: n for e in edges for n in e if None not in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if b is not None:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: root(n) for n in parent}
