"""Benchmark items in documents against a plain containment count; all texts are made up."""

from __future__ import annotations

from ledgerloom.llm.decontaminate import benchmark_leaks, drop_contaminated, words_of

ITEMS = "item_id long, text string"


def _plain(text, item, size=5):
    words, held = words_of((item or "").encode()), words_of((text or "").encode())
    size = min(size, len(words))
    if not words:
        return 0.0
    whole = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
    return len(whole & {tuple(held[i : i + size]) for i in range(len(held) - size + 1)}) / len(whole)


def test_leaks_equal_a_plain_search(spark, table, prose, odd_rows):
    items = {i: prose(100 + i, 8 + 7 * i) for i in range(12)} | {50: None, 51: " .,", 52: "one two", 53: prose(103, 29)}
    docs = list(odd_rows)
    for i in range(12):
        words = items[i].split()
        docs.append((i, f"{prose(i, 400)} {items[i].replace("a", "A")}! {prose(i + 50, 300)}"))
        for cut in (1, 2, 5):  # a word replaced near the start spoils up to five shingles
            docs.append((100 * cut + i, " ".join([*words[:cut], "zzz", *words[cut + 1 :]])))
    bench = spark.createDataFrame(list(items.items()), ITEMS)
    want = {(d, i) for d, t in docs for i, item in items.items() if _plain(t, item) >= 0.8}
    assert {(i, i) for i in range(12)} < want and any(d >= 100 for d, i in want if i < 12)
    for block_rows in (50_000, 5):
        got = benchmark_leaks(table(docs), bench, block_rows=block_rows).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == want
        kept = drop_contaminated(table(docs), bench, block_rows=block_rows)
        assert kept.columns == table(docs).columns
        leaked = {d for d, _ in want}
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(d for d, _ in docs if d not in leaked)


def test_rows_are_judged_by_their_own_text(spark, table, prose):
    bench = spark.createDataFrame([(1, prose(5, 40))], ITEMS)
    docs = table([(7, prose(5, 40)), (7, "a clean text"), (None, prose(5, 40)), (None, None)])
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in drop_contaminated(docs, bench).collect()) == [
        (0, ""),
        (7, "a clean text"),
    ]


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], ITEMS)
    assert benchmark_leaks(table([(1, "a b")]), none).collect() == []
    assert drop_contaminated(table([(1, "a b")]), none).count() == 1
    assert drop_contaminated(table([]), spark.createDataFrame([(1, "a b")], ITEMS)).collect() == []
