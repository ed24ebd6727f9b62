"""Class-based text scores: exact unigram parts, a proper distribution, and classes that are known."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.word_classes import score_texts, transitions

NOUNS, VERBS, JOINS = ([f"{k}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(80)] for k in "nvj")


def _story(seed, words=300):
    """Made-up text in which nouns, verbs and joining words always follow each other.

    Every other word is one of the first five of its kind.
    """
    rnd = random.Random(seed)
    kinds = [(k[:5], k) for k in (NOUNS, VERBS, JOINS)]
    return " ".join(rnd.choice(rnd.choice(kinds[i % 3])) for i in range(words))


def _held_out(i):
    return i is not None and zlib.crc32(str(i).encode()) % 10 == 0


def test_base_scores_and_counts(spark, table, odd_rows):
    rows = [(i, _story(i)) for i in range(40)] + [(50 + i, f"Only{i} Here here HERE") for i in range(12)] + odd_rows
    lines = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    counts = Counter(w for i, line in lines if not _held_out(i) for w in line)
    total = sum(counts.values())
    expected = sorted(
        (i, _held_out(i), len(line), sum(counts[w] > 0 for w in line), total,
         sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in line))
        for i, line in lines
    )
    got = score_texts(spark, table(rows).repartition(3), classes=8, rounds=4, share=1e-3).collect()
    assert len(got) == len(rows) and any(_held_out(i) for i, _ in rows)
    for r, e in zip(sorted(got, key=lambda r: (r["doc_id"], r["n_tokens"])), expected, strict=True):
        assert tuple(r)[:5] == e[:5] and r["base_score"] == pytest.approx(e[5])
        assert r["score"] < 0 and r["perplexity"] == pytest.approx(10 ** (-r["score"] / r["n_tokens"]))


@pytest.mark.parametrize("share", [1e-5, 1e-2])
def test_word_order_is_learned(spark, table, share):
    """With all words exchanged, and with all but the usual ones placed by their neighbours."""
    rows = [(i, _story(i)) for i in range(80)]
    got = [r for r in score_texts(spark, table(rows), classes=6, share=share).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in got) / sum(r["n_known"] for r in got)
    # Knowing which of three kinds comes next is worth about log10(3) per word, if all classes are found.
    assert len(got) > 3 and gain > 0.3


def test_probabilities_add_up_to_one():
    rnd = np.random.default_rng(1)
    matrix, totals, types = rnd.integers(0, 9, (5, 5)).astype(float), rnd.integers(20, 90, 5), rnd.integers(1, 9, 5)
    totals[4] = types[4] = matrix[4] = matrix[:, 4] = 0
    steps = 10 ** transitions(matrix, totals, types)
    known = 1 - np.divide(0.5 * types, totals, out=np.ones(5), where=totals > 0)
    known[4] = 0
    assert steps[:, :5] @ known + steps[:, 5] == pytest.approx(np.ones(6))


def test_nothing_to_learn_from(spark, table):
    assert score_texts(spark, table([])).collect() == []
    held = next(i for i in range(100) if _held_out(i))
    (row,) = score_texts(spark, table([(held, "some words")])).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0, 0)
