"""Near words and forms against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerloom.llm.spelling_variants import LETTERS, acceptor, near_pairs, near_words, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _words(seed, count, letters="abé", lengths=(1, 7)):
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choices(letters, k=rnd.randint(*lengths))) for _ in range(count)})


def test_pairs_are_exactly_the_near_ones():
    words = _words(1, 300)
    pairs = [frozenset((a, b)) for a, b, _ in near_pairs(words)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if a < b and _near(a, b)}
    for a, b, place in near_pairs(words):
        assert a[:place] == b[:place] and a[place : place + 1] != b[place : place + 1]


def test_equal_rests_share_their_states():
    assert len(acceptor(sorted(["walking", "talking", "working", "walked", "talked"]))) < 16
    assert acceptor(["a" * 5000])[-1][0] is False


@pytest.mark.parametrize("bound", [20_000, 5])
def test_near_words_over_partitions(spark, bound):
    words = {w: 1 + i % 7 for i, w in enumerate(_words(2, 500, lengths=(1, 9)))}
    got = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), partition_bound=bound)
    expected = {}
    for w in words:
        near = [(-words[x], x) for x in words if _near(w, x)]
        if near:
            expected[w] = (len(near), min(near)[1], -min(near)[0])
    assert {r["word"]: tuple(r)[1:] for r in got.collect()} == expected


def test_variants_of_a_corpus(spark, table, odd_rows):
    rnd = random.Random(4)
    # Made-up words; each step of the chain below is five times as frequent as the one before.
    chain = ["harbour", "harbours", "harboura", "harbouras", "harbourass"]
    texts = [" ".join([w.title()] * 5 ** (5 - i)) for i, w in enumerate(chain)]
    texts += [" ".join(rnd.choices(_words(5, 250, "aeÉt", (5, 8)), k=400)) for _ in range(20)] + ["x" * 9000 + "-"] * 5
    rows = [*enumerate(texts), *odd_rows]
    counts = Counter(w for _, t in rows for w in LETTERS.findall((t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {}
    for w, n in words.items():
        others = [(-words[x], x) for x in words if abs(len(w) - len(x)) < 2 and _near(w, x)]
        near[w] = len(others)
        form[w] = min(others)[1] if others and -min(others)[0] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark, table(rows).repartition(3)).collect()}
    assert got == {w: (form[w], root(w), n, near[w], words.get(form[w])) for w, n in words.items()}
    assert root("harbourass") == "harbour" and any("É" in w for w in words)
    assert spelling_variants(spark, table([])).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark, table([]), ratio=1)
