"""Benchmark items that occur inside documents, by MinHash containment search.

A document contains an item if it holds at least ``threshold`` of the item's different word
shingles; the document's own length does not count. Items are partitioned by size, and each
partition keeps as many of an item's smallest shingle hashes as its largest member may miss,
plus one. A document that contains an item therefore shares at least one kept hash with it,
whatever its length: the search loses nothing. Each hit is verified on the exact shingles.

Items are read in blocks of a fixed number of rows; each block's sketches go to all tasks and
every document is read once per block, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .rows import slices
from .shingles import word_runs

#: Letters are compared in lower case; ASCII punctuation and control characters part words.
_FOLD = bytes(
    i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32
    for i in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class Sketches:
    """Smallest shingle hashes of benchmark items, by shingle length."""

    def __init__(self, items: list[tuple], shingle: int, threshold: float) -> None:
        self.threshold = threshold
        self.wanted: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.items: list[tuple] = []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            length = min(shingle, len(words))  # a shorter item is one shingle of all its words
            whole = frozenset(word_runs(words, length))
            largest = 1 << (len(whole) - 1).bit_length()  # of the item's size partition
            keep = math.floor((1 - threshold) * largest + 1e-9) + 1
            for s in sorted(whole, key=xxhash.xxh64_intdigest)[:keep]:
                self.wanted[length][s].append(len(self.items))
            self.items.append((item_id, whole))
        self.wanted = {n: dict(w) for n, w in self.wanted.items()}

    def contained(self, text: bytes | None) -> Iterator[tuple]:
        """``(item_id, shingles, containment)`` of every item that the text contains."""
        words = words_of(text)
        for length, wanted in self.wanted.items():
            held = word_runs(words, length)
            if wanted.keys().isdisjoint(held):
                continue
            held = set(held)
            hits = {i for s in wanted.keys() & held for i in wanted[s]}
            for i in sorted(hits):
                item_id, whole = self.items[i]
                share = len(whole & held) / len(whole)
                if share >= self.threshold:
                    yield item_id, len(whole), share


def sketch_blocks(benchmark: DataFrame, shingle: int, threshold: float, block_rows: int) -> Iterator[Sketches]:
    """Sketches of all items, about ``block_rows`` items at a time; at least one block."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = max(1, math.ceil(items.count() / block_rows))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield Sketches([(r[0], bytes(r[1] or b"")) for r in rows], shingle, threshold)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = 50_000,
) -> DataFrame:
    """``doc_id, item_id, n_shingles, containment`` for each item found in each document.

    Items without words (NULL, empty, punctuation only) are never found; items with fewer than
    ``shingle`` words must occur whole. Equal items are reported each under its own id. An empty
    table on either side gives an empty result.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    out = T.StructType(
        [
            documents.schema["doc_id"],
            benchmark.schema["item_id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )
    arrow = to_arrow_schema(out)

    def one_block(sketches: Sketches) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                found: list[tuple] = []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    found += [(doc_id, *hit) for hit in sketches.contained(text)]
                columns = zip(*found, strict=True) if found else [()] * 4
                arrays = [pa.array(c, t) for c, t in zip(columns, arrow.types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

        return texts.mapInArrow(search, out)

    return reduce(DataFrame.union, map(one_block, sketch_blocks(benchmark, shingle, threshold, block_rows)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = 50_000,
) -> DataFrame:
    """``documents`` without the rows whose text contains a benchmark item.

    Every row is judged by its own text where it lies, whatever its ``doc_id``; nothing is shuffled.
    """

    def without(docs: DataFrame, sketches: Sketches) -> DataFrame:
        def keep_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                yield part.filter(pa.array([next(sketches.contained(t), None) is None for t in texts], pa.bool_()))

        return docs.mapInArrow(keep_clean, docs.schema)

    return reduce(without, sketch_blocks(benchmark, shingle, threshold, block_rows), documents)
