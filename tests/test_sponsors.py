"""Sponsor-tree walks against a brute-force walk in Python."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerloom.operators import graph
from ledgerloom.plans import sponsors


def brute(edges: dict[int, int | None], volume: dict[int, Decimal]):
    ids = set(edges)

    def sponsor(i):
        s = edges[i]
        return s if s is not None and s != i and s in ids else None

    depth, root, cyc = {}, {}, {}
    for i in ids:
        seen, cur, d = set(), i, 0
        while sponsor(cur) is not None and cur not in seen:
            seen.add(cur)
            cur, d = sponsor(cur), d + 1
        if sponsor(cur) is None:
            depth[i], root[i], cyc[i] = d, cur, False
        else:
            depth[i], root[i], cyc[i] = None, None, True
    # Downline of X: X plus every account whose chain reaches X.
    down = {i: {i} for i in ids}
    for i in ids:
        seen, cur = {i}, sponsor(i)
        while cur is not None and cur not in seen:
            down[cur].add(i)
            seen.add(cur)
            cur = sponsor(cur)
    group = {i: sum((volume.get(j, Decimal(0)) for j in down[i]), Decimal(0)) for i in ids}
    return depth, root, cyc, {i: len(down[i]) for i in ids}, group


# Made-up account ids for the test: a chain, a 3-cycle with a tail hanging from it, a
# self-sponsor, an unknown sponsor and a NULL sponsor.
EDGES = {
    1: None, 2: 1, 3: 2, 4: 3, 5: 2,
    10: 11, 11: 12, 12: 10, 13: 12, 14: 13,
    20: 20, 21: 999, 22: 21,
}
VOLUME = {1: Decimal("5.00"), 3: Decimal("7.00"), 4: Decimal("1.00"), 11: Decimal("2.00"), 14: Decimal("3.00"), 22: Decimal("4.00")}


@pytest.fixture
def tables(spark):
    d = spark.createDataFrame(
        [(k, v) for k, v in EDGES.items()], "distributor_id long, sponsor_id long"
    )
    v = spark.createDataFrame(
        [(k, x) for k, x in VOLUME.items()], "distributor_id long, volume_cents decimal(38,2)"
    )
    return d, v


def test_depth_root_and_cycles(spark, tables):
    d, _ = tables
    depth, root, cyc, _, _ = brute(EDGES, VOLUME)
    got = {r["distributor_id"]: (r["depth"], r["root_id"], r["in_cycle"]) for r in sponsors.tree_depth(spark, d).collect()}
    assert got == {i: (depth[i], root[i], cyc[i]) for i in EDGES}


def test_downline_size_and_volume(spark, tables):
    d, v = tables
    _, _, _, size, group = brute(EDGES, VOLUME)
    got = {
        r["distributor_id"]: (r["downline_size"], r["group_volume_cents"])
        for r in sponsors.downline_volume(spark, d, v).collect()
    }
    assert got == {i: (size[i], group[i]) for i in EDGES}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    chain = [(i, i - 1 if i else None, i, i) for i in range(1000)]
    forest = spark.createDataFrame(chain, "id long, parent long, depth long, v long")
    got = {r["id"]: (r["size"], r["v"]) for r in graph.subtree_totals(spark, forest, ["v"]).collect()}
    assert got == {i: (1000 - i, sum(range(i, 1000))) for i in range(1000)}
    assert len(rounds) <= 11
    assert graph.subtree_totals(spark, forest.limit(0), ["v"]).collect() == []


def test_sample_tree_matches_brute_force(spark, data_dir):
    from ledgerloom.sources import Sources

    src = Sources(spark, str(data_dir / "odd"))
    dist = src.distributors
    edges = {r["distributor_id"]: r["sponsor_id"] for r in dist.select("distributor_id", "sponsor_id").collect()}
    depth, root, cyc, _, _ = brute(edges, {})
    got = {r["distributor_id"]: (r["depth"], r["root_id"], r["in_cycle"]) for r in sponsors.tree_depth(spark, dist).collect()}
    assert got == {i: (depth[i], root[i], cyc[i]) for i in edges}
