"""Fingerprints bit by bit, and groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from ledgerloom.llm.simhash import HammingTree, fingerprint, keep_one_per_group, near_duplicates, near_links


def _plain(text, shingle=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(marks, radius):
    ids, group = list(marks), {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] < group[a] and (marks[a] ^ marks[b]).bit_count() <= radius:
                    group[a], changed = group[b], True
    return group


def test_groups_of_documents(spark, table, prose, odd_rows):
    base = prose(5, 400).split()
    rows = [(i, prose(50 + i, 60)) for i in range(10)] + [(30, " ".join(base)), (31, " ".join(base).upper())]
    rows += [(40 + i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(0, 60, 6)] + odd_rows
    marks = {i: _plain(t) for i, t in rows}
    expected = _groups(marks, 2)
    got = near_duplicates(spark, table(rows).repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["fingerprint"] == f"{marks[r['doc_id']]:016x}"
        assert r["component_id"] == expected[r["doc_id"]]
    kept = {r["doc_id"] for r in keep_one_per_group(spark, table(rows)).collect()}
    assert kept == set(expected.values())


def test_one_row_stays_of_each_text(spark, table, prose):
    a, b, c, d = (prose(70 + i, 80) for i in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c, "en", "mail"), (None, c), (None, d), (None, d)]
    docs = table(rows).repartition(3)
    kept = keep_one_per_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, 3), (d, None)])


def test_texts_without_an_id_connect_others(spark, table, prose):
    words = prose(8, 400).split()
    texts = [" ".join([*["changed"] * i, *words[i:]]) for i in range(40)]
    marks = [_plain(t) for t in texts]

    def near(i, j):
        return (marks[i] ^ marks[j]).bit_count() <= 2

    span = range(len(texts))
    a, middle, b = next((i, j, k) for i in span for j in span for k in span if near(i, j) and near(j, k) and not near(i, k))
    rows = [(1, texts[a]), (None, texts[middle]), (5, texts[b])]
    assert [r["component_id"] for r in near_duplicates(spark, table(rows)).collect()] == [1, 1, 1]
    assert near_duplicates(spark, table(rows[1:2])).first()["component_id"] is None


@pytest.mark.parametrize("bound", [4096, 3])
def test_links_join_exactly_the_near_ones(spark, bound):
    rnd = random.Random(3)
    marks = [rnd.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        value = rnd.choice(marks)
        for _ in range(rnd.randint(1, 3)):
            value ^= 1 << rnd.randrange(64)
        marks.append(value)
    marks = dict(enumerate(dict.fromkeys(marks)))
    rows = [(v - 2**64 if v >> 63 else v, i) for i, v in marks.items()]
    df = spark.createDataFrame(rows, "fingerprint long, node long")
    links = near_links(df, radius=2, shard_bound=bound).collect()
    assert all((marks[a] ^ marks[b]).bit_count() <= 2 for a, b in links)
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == _groups(marks, 2)


def test_tree_finds_what_a_scan_finds():
    rnd, tree = random.Random(9), HammingTree()
    values = [rnd.getrandbits(10) for _ in range(300)]
    for v in values:
        tree.add(v)
    for q in range(0, 1024, 37):
        found = sorted(i for i, v in enumerate(values) if (v ^ q).bit_count() <= 2)
        assert sorted(tree.within(q, 2)) == found


def test_empty_table(spark, table):
    assert fingerprint(None, 3) == 0
    assert near_duplicates(spark, table([])).collect() == []
