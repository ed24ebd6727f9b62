"""Connected components against a union-find over the same made-up links."""

from __future__ import annotations

import random

from ledgerloom.operators.components import connected_components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in list(parent)}


def _run(spark, links):
    df = spark.createDataFrame(links, "x long, y long")
    rows = connected_components(spark, df).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_chain_star_and_random_links(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)]
    links += [(7, i) for i in range(200, 260)]
    links += [(rnd.randrange(1000, 1200), rnd.randrange(1000, 1200)) for _ in range(120)]
    links += [(3, 3), (None, 5), (6, None), (7, 201), (201, 7)]
    assert _run(spark, links) == _expected(links)


def test_no_links(spark):
    assert _run(spark, []) == {}
