"""Learned scores on held-out documents; texts and labels are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from ledgerloom.llm.rule_ensemble import score_quality
from ledgerloom.llm.toxicity import BlockMaxIndex, score_toxicity

LABELS = "doc_id long, quality int, toxic int"


def _held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture
def corpus(prose):
    """600 documents: every third is junk, every fifth holds words that stand for insults."""
    rows, labels, rnd = [], [], random.Random(4)
    for i in range(600):
        words = prose(i % 40, 200).split()
        rnd.shuffle(words)
        words = words[: rnd.randint(60, 150)]
        if i % 5 == 0:
            words[10:10] = rnd.choices(["blorf", "snarg", "quuzle", "vexnit"], k=3)
        if i % 3 == 0:
            words = [w.upper() + "##" for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    return rows, labels


@pytest.mark.parametrize(("score", "at"), [(score_quality, 1), (score_toxicity, 2)])
def test_held_out_documents_are_told_apart(spark, table, corpus, odd_rows, score, at):
    rows, labels = corpus
    docs = table([*rows, *odd_rows, (None, "no id")])
    extra = [(0, None, None), (None, 1, 1), (9999, 1, 1)]
    # Held-out labels are turned round: whoever learns from them fails.
    given = [(i, 1 - q, 1 - t) if _held_out(i) else (i, q, t) for i, q, t in labels]
    got = score(spark, docs, spark.createDataFrame([*given, *extra], LABELS)).collect()
    assert len(got) == len(rows) + len(odd_rows) + 1
    assert all(0 <= r["score"] <= 1 and r["held_out"] == _held_out(r["doc_id"]) for r in got)
    truth = {r[0]: r[at] for r in labels}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    right = sum(r["predicted"] == truth[r["doc_id"]] for r in tested)
    assert len(tested) > 90 and right >= 0.97 * len(tested)


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_tables_without_rows(spark, table, score):
    none = spark.createDataFrame([], LABELS)
    assert [r["score"] for r in score(spark, table([(1, "a b"), (2, None)]), none).collect()] == [0.5, 0.5]
    assert score(spark, table([]), none).collect() == []


def test_index_finds_the_nearest_of_all():
    rnd = random.Random(2)

    def vector():
        v = {t: rnd.random() for t in rnd.sample(range(30), rnd.randint(1, 6))}
        norm = math.sqrt(sum(w * w for w in v.values()))
        return {t: w / norm for t, w in v.items()}

    vectors = [vector() for _ in range(500)]
    vectors[400:420] = vectors[:20]  # ties
    index = BlockMaxIndex(vectors, 30)
    for _ in range(50):
        query = vector()
        cosines = [(sum(w * v.get(t, 0.0) for t, w in query.items()), i) for i, v in enumerate(vectors)]
        want = sorted(((c, i) for c, i in cosines if c > 0), key=lambda x: (-round(x[0], 12), x[1]))[:10]
        assert [i for _, i in index.nearest(query, 10)] == [i for _, i in want]
