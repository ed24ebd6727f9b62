"""Aligned tokens against a plain alignment byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.token_alignment import Tokenizers, align_documents, id_pairs

FILES = {
    "byte_level": os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json"),
    "pieces": os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"),
}
pytestmark = pytest.mark.skipif(not os.path.exists(FILES["pieces"]), reason="needs the vocabulary files")


def _groups(tokenizers, text):
    """Groups ``(a ids, b ids)`` found by walking over both token lists at once."""
    ids = tokenizers.encode([text or ""])[0]
    if ids is None:
        return []
    a, b = (x.tolist() for x in ids)
    groups, part, i, j, x, y = [], ([], []), 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if x <= y and i < len(a):
            part[0].append(a[i])
            x, i = x + len(tokenizers.a_bytes[a[i]]), i + 1
        else:
            part[1].append(b[j])
            y, j = y + len(tokenizers.b_bytes[b[j]]), j + 1
        if x == y:
            groups.append(part)
            part = ([], [])
    return groups


def test_documents_match_a_plain_alignment(spark, table, odd_rows):
    # Characters of several bytes, some outside both vocabularies; a special token's text; a long
    # run that the two sides hardly cut at the same places; and a text that does not round-trip.
    rows = [
        (1, "The harbour — naïve café, 東京 𓀀𓁀!"), (2, "a <|endoftext|> b </s> <0x41>"), (3, "The harbour"),
        (4, "   two  spaces\n\n\tand tabs "), (5, "▁x"), (6, "zq" * 3000), (7, "=" * 5000 + "é" * 999), *odd_rows,
    ]
    tokenizers = Tokenizers(**FILES)
    plain = [(i, _groups(tokenizers, t)) for i, t in rows]
    documents = Counter()
    for _, groups in plain:
        documents.update({(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    expected = []
    for i, groups in plain:
        links = [documents[x, y] for a, b in groups for x in a for y in b]
        top = sum(documents[x, y] == best[x] for a, b in groups for x in a for y in b)
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sides = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        sha = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        expected.append((i, *sides, len(groups), len(links), top, sum(links), sha))
    docs = table(rows).repartition(3)
    got = align_documents(spark, docs, **FILES)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert expected[4][1:] == (0, 0, 0, 0, 0, 0, "") and expected[0][1] > 0
    pairs = {(r["a"], r["b"]): (r["documents"], r["best"]) for r in id_pairs(spark, docs, **FILES).collect()}
    assert pairs == {(x, y): (n, n == best[x]) for (x, y), n in documents.items()}


def test_both_libraries_find_the_same_ids(prose):
    tokenizers = Tokenizers(**FILES)
    texts = [prose(i, 300) for i in range(20)] + ["It's 12½  ＡＢ\u00a0x\n\n  y <|endoftext|>", " " * 2_000_000 + "x" * 100_000]
    ranked = [tokenizers._a_ids(t).tolist() for t in texts]
    assert tokenizers.ranked
    tokenizers.ranked = None
    assert ranked == [tokenizers._a_ids(t).tolist() for t in texts]


def test_empty_table(spark, table):
    assert align_documents(spark, table([]), **FILES).collect() == []
    assert align_documents(spark, table([(None, None), (1, "")]), **FILES).count() == 2
