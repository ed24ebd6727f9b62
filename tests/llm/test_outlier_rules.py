"""Text counts against their plain definition, and the outlier test on made-up junk."""

from __future__ import annotations

import re

import numpy as np

from ledgerloom.llm.outlier_rules import chi_square, keep_good_documents, quality_verdicts
from ledgerloom.llm.statistics import count_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_counts():
    texts = [None, "", " \n", "#", "a b c a b c", "x x x x", "é   | b\na\na \na\n\n\n", "a b c d a b c\x1c e",
             "line one\nline one\nline two\r\nline two"]
    for text in texts:
        assert count_text(text and text.encode())[:5] == _plain(text), text


def test_junk_goes_and_prose_stays(spark, table, prose, odd_rows):
    good = [(i, prose(i, 60 + i % 200) + ".", "en", f"s{i % 2}") for i in range(600)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i, 90).split()), "en", f"s{i % 2}") for i in range(20)]
    junk += [(1100 + i, prose(i, 90).upper(), "en", f"s{i % 2}") for i in range(20)]
    copies = [(2000 + i, prose(7777, 100), "en", "s0") for i in range(500)]
    docs = table([*good, *junk, *copies, *[(i, t, None, None) for i, t in odd_rows]])
    got = {r["doc_id"]: r for r in quality_verdicts(spark, docs).collect()}
    assert all(got[r[0]]["kept"] for r in good + copies)
    assert not any(got[r[0]]["kept"] for r in junk)
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in (900, 901, 902, 904, 906))
    assert got[903]["kept"] and got[905]["kept"]
    kept = keep_good_documents(spark, docs)
    assert kept.columns == docs.columns
    assert kept.count() == 600 + 500 + 3  # with the long text and both repeated rows


def test_moderate_junk_goes_as_well(spark, table, prose):
    good = [(i, prose(i, 60 + i % 200) + ".") for i in range(600)]
    words = [prose(5000 + i, 100).split() for i in range(20)]
    # Made-up scraps of tables: a bar after every third word.
    junk = [(1000 + i, " ".join(w + " |" * (k % 3 == 1) for k, w in enumerate(ws))) for i, ws in enumerate(words)]
    # Nearly half of the text says the same few words again and again.
    stuck = [(1100 + i, " ".join(ws[:55] + ws[:5] * 9)) for i, ws in enumerate(words)]
    got = {r["doc_id"]: r for r in quality_verdicts(spark, table([*good, *junk, *stuck])).collect()}
    assert all(got[r[0]]["kept"] for r in good)
    assert not any(got[r[0]]["base_failed"] or got[r[0]]["kept"] for r in junk + stuck)


def test_empty_table_and_quantile(spark, table):
    assert quality_verdicts(spark, table([])).collect() == []
    draws = np.sort(np.random.default_rng(1).chisquare(5, 200_000))
    assert abs(chi_square(0.99, 5) - draws[198_000]) < 0.3
