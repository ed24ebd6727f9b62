"""Source weights, budgets and passes of a mixed corpus."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.mixing import mix_documents, mixing_plan, solve_exponent, tempered


def _entropy(weights):
    return -sum(w * math.log(w) for w in weights if w) / math.log(len(weights))


def test_exponent_meets_its_target():
    tokens = [9_000_000, 500_000, 20_000, 400]
    found = solve_exponent(tokens, sum(tokens), 0.9, None)
    assert _entropy(tempered(tokens, found)) == pytest.approx(0.9, abs=1e-6)
    found = solve_exponent(tokens, sum(tokens), 0.9, 4.0)
    most = max(w * sum(tokens) / t for w, t in zip(tempered(tokens, found), tokens, strict=True))
    assert most == pytest.approx(4.0, abs=1e-6)
    assert solve_exponent([5, 5], 10, 0.9, None) == 1.0
    assert solve_exponent([5], 10, 0.9, 2.0) == solve_exponent([], 0, 0.9, 2.0) == 1.0


def _docs(prose):
    rows = [(i, prose(i, 20 + i % 60), "en", "big") for i in range(900)]
    return rows + [(2000 + i, prose(i, 30), "en", "small") for i in range(60)]


def test_sources_fill_their_budgets(spark, table, prose):
    docs = table(_docs(prose))
    plan = mixing_plan(spark, docs, entropy=0.7, max_repeats=None).collect()
    tokens = Counter()
    for _, text, _, source in _docs(prose):
        tokens[source] += len(text.split())
    sizes = [tokens["big"], tokens["small"]]
    weights = tempered(sizes, solve_exponent(sizes, sum(sizes), 0.7, None))
    read, passes = Counter(), defaultdict(list)
    for r in plan:
        read[r["source"]] += r["n_tokens"]
        passes[r["doc_id"]].append(r["pass"])
        assert 0 <= r["position"] <= 1
    for source, weight in zip(("big", "small"), weights, strict=True):
        # A source stops at the document that reaches its budget.
        assert 0 <= read[source] - round(weight * sum(sizes)) < 80
    assert all(len(p) == len(set(p)) for p in passes.values())
    repeats = [len(passes[2000 + i]) for i in range(60)]
    assert min(repeats) >= 1 and max(repeats) - min(repeats) <= 1
    again = mixing_plan(spark, docs.repartition(5), entropy=0.7, max_repeats=None).collect()
    assert sorted(again) == sorted(plan)


def test_documents_follow_the_plan(spark, table, prose, odd_rows):
    rows = [*_docs(prose)[:50], *[(i, t, "en", "odd") for i, t in odd_rows], (None, "a b c", "en", None)]
    docs = table(rows).withColumnRenamed("at", "position")
    plan = mixing_plan(spark, docs)
    mixed = mix_documents(spark, docs)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "name", "pass", "position"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in plan.collect())
    assert mixing_plan(spark, table([])).collect() == mix_documents(spark, table([])).collect() == []
