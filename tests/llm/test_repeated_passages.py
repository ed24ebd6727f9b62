"""Repeat removal against a search for every single window."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerloom.llm.repeated_passages import remove_repeats


def _brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[a : a + length] for _, t in texts for a in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for a in range(len(t) - length + 1):
            if seen[t[a : a + length]] > 1:
                gone[a : a + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        runs = sum(1 for a in range(len(t)) if gone[a] and (a == 0 or not gone[a - 1]))
        out.append((i, len(t), sum(gone), runs, kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [40, 61, 400])
def test_agrees_with_brute_force(spark, table, prose, odd_rows, length):
    shared, tail = prose(10, 150), prose(11, 90)
    rows = [(i, prose(100 + i, 200)) for i in range(6)]
    rows += [(10, prose(20, 30) + shared + prose(21, 30)), (11, shared), (12, prose(22, 9) + shared[13:700] + tail)]
    rows += [(13, tail + "-" + tail), (14, "ab" * 700), (15, "ab" * 300 + "c" + "a" * 450), (16, shared[:399])]
    rows += [(17, shared[:400]), (18, shared[5 : 5 + length] + "#"), (19, "the the " * 120)]
    rows += [r for r in odd_rows if r[0] != 903] + [(20, prose(1, 9_000)), (21, prose(1, 9_000)[30_001:])]
    got = remove_repeats(spark, table(rows).repartition(3), length=length).collect()
    made = [(r["doc_id"], r["n_bytes"], r["n_removed"], len(r["spans"]), bytes(r["kept"])) for r in got]
    assert sorted(made, key=str) == _brute(rows, length)


def test_empty_table(spark, table):
    assert remove_repeats(spark, table([]), length=40).collect() == []
