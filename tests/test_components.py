"""Connected components against union-find."""

import random

from tillpoint.operators import connected_components


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + chain + [(5, 5), (None, 3)]
    parent = list(range(2000))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == {x: root(x) for x in range(2000) if root(x) != x}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
