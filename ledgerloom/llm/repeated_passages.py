"""Removing passages that repeat anywhere in a corpus, by distributed prefix doubling.

Every byte is removed that lies in a string of ``length`` bytes which also starts at another
position, in the same document or another. Positions are ranked by ever longer strings, each rank
made from the ranks of two shorter strings at growing offsets, until a position is unique or the
length is reached:

1. Inside a task, ranks are 64-bit names: the name of 2n bytes combines the names of n bytes at
   i and i + n. From ``length / 2`` on Spark takes over, and only at sampled positions: every
   window of ``length`` bytes is led by the smallest name in it, so that equal windows have equal
   leaders at equal distance, and one row stands for all neighbouring windows of one leader.
2. Spark sorts the leaders' names. A leader that no other row shares is unique and its windows are
   done; if the whole string below its windows is found twice, all of them repeat.
3. What is left lies at the edges of repeated passages. Only there each single window is named at
   its full length and sorted once more.

Copies met in the same batch are settled before the shuffle, so large groups of copies do not pile
up under one key, and no group is ever held in memory: rows only look at their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .rows import slices

#: Bytes that are ranked at a time; positions among them fit in ``_PLACE``.
CHUNK = 1 << 16
_PLACE = np.uint64((1 << 20) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of joined strings from the names of their two parts."""
    a, b, shift = _MIX
    name = first * a
    name ^= name >> shift
    name += second
    name *= b
    name ^= name >> shift
    return name


def string_names(text: bytes, length: int) -> np.ndarray:
    """A name for the ``length`` bytes (8 at least) from each position of ``text``, by doubling."""
    names, size = np.ndarray(len(text) - 7, np.uint64, text, 0, (1,)), 8
    while size < length:
        step = min(size, length - size)  # the last two parts may overlap
        names = combine(names[:-step], names[step:])
        size += step
    return names


def smallest_names(names: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of each ``span`` names in a row, the first of equal ones."""
    least, size = (names & ~_PLACE) | np.arange(len(names), dtype=np.uint64), 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & _PLACE).astype(np.int64)


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in chunks of ``(number, offset, bytes)``; long ones are cut with an overlap."""
    chunk, held = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), CHUNK):
            piece = text[at : at + CHUNK + length - 1]
            chunk.append((number, at, piece))
            held += len(piece)
            if held >= CHUNK:
                yield chunk
                chunk, held = [], 0
    if chunk:
        yield chunk


def leaders(texts: list[bytes], length: int) -> np.ndarray:
    """One column per run of windows with the same leader.

    Rows: text number, first window, number of windows, the leader's name and the name of the
    whole string below the windows.
    """
    found = []
    for chunk in _pieces(texts, length):
        buffer = b"".join(p for _, _, p in chunk)
        sizes = np.array([len(p) for _, _, p in chunk])
        starts = np.cumsum(sizes) - sizes
        names = string_names(buffer, length // 2)
        leader = smallest_names(names, length - length // 2 + 1)
        piece = np.repeat(np.arange(len(chunk)), sizes)[: len(leader)]
        place = np.arange(len(leader)) - starts[piece]
        valid = place + length <= sizes[piece]
        fresh = np.ones(len(leader) + 1, bool)
        fresh[1:-1] = (leader[1:] != leader[:-1]) | (piece[1:] != piece[:-1]) | (valid[1:] != valid[:-1])
        edges = np.flatnonzero(fresh)
        first, after = edges[:-1], edges[1:]
        first, after = first[valid[first]], after[valid[first]]
        whole = [
            xxhash.xxh3_64_intdigest(buffer[a : b + length - 1])
            for a, b in zip(first.tolist(), after.tolist(), strict=True)
        ]
        number = np.array([n for n, _, _ in chunk])[piece[first]]
        offset = np.array([at for _, at, _ in chunk])[piece[first]]
        found.append(
            np.array(
                [
                    number,
                    place[first] + offset,
                    after - first,
                    names[leader[first]].view(np.int64),
                    np.array(whole, np.uint64).view(np.int64),
                ],
                np.int64,
            )
        )
    return np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)


def _rank(length: int):
    """Arrow function: texts to leader rows, copies within a batch settled."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            number, at, n, name, whole = leaders(texts, length)
            same = np.stack([name, whole], axis=1)
            _, first, group, count = np.unique(
                same, axis=0, return_index=True, return_inverse=True, return_counts=True
            )
            group = group.reshape(-1)
            settled = count[group] > 1
            spare = settled & (first[group] != np.arange(len(group)))
            # Spare copies need no further comparison: a name of their own spreads them.
            own = combine(keys[number].view(np.uint64), at.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[number]),
                    pa.array(at),
                    pa.array(n),
                    pa.array(np.where(spare, own, name)),
                    pa.array(whole),
                    pa.array(settled),
                ],
                names=["key", "at", "n", "name", "whole", "settled"],
            )

    return work


def _name_windows(length: int):
    """Arrow function: the full names of all windows in the marked runs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, places, names, checks = [], [], [], []
            for key, _, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run in runs:
                    for at in range(run["at"], run["at"] + run["n"]):
                        name = xxhash.xxh3_128_intdigest(text[at : at + length])
                        keys.append(key)
                        places.append(at)
                        names.append((name & (2**64 - 1)) - 2**63)
                        checks.append(name >> 104)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (keys, places, names, checks)],
                names=["key", "at", "name", "check"],
            )

    return work


def cut_spans(text: bytes, windows: list[tuple[int, int]], length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """Text without the bytes below runs ``(first, count)`` of windows, and the removed spans."""
    spans: list[list[int]] = []
    for at, n in sorted(windows):
        if spans and at <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], at + n - 1 + length)
        else:
            spans.append([at, at + n - 1 + length])
    edges = [0, *(x for span in spans for x in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, [(a, b) for a, b in spans]


def remove_repeats(spark: SparkSession, documents: DataFrame, *, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept`` for every row of ``documents``.

    Texts are UTF-8 bytes, NULL counts as empty. ``spans`` are the removed runs ``(start, end)``, end
    exclusive, judged on the input; ``kept`` are the remaining bytes. Texts shorter than ``length``
    (16 at least) lose nothing. Repeated rows are copies of each other, also if they share a
    ``doc_id``, and a text of ``length`` bytes or more that occurs twice is removed whole each time.
    An empty table gives an empty result.
    """
    checkpoint_dir(spark)
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("binary").alias("text")
    )
    ranked = texts.select("key", "text").mapInArrow(
        _rank(length), "key long, at long, n long, name long, whole long, settled boolean"
    )
    beside = Window.partitionBy("name").orderBy("whole")
    before, after, whole = F.lag("whole").over(beside), F.lead("whole").over(beside), F.col("whole")
    runs = (
        ranked.withColumns({"before": before, "after": after})
        .select(
            "key",
            F.struct(
                "at",
                "n",
                (F.col("settled") | F.coalesce(whole == F.col("before"), F.lit(False))
                 | F.coalesce(whole == F.col("after"), F.lit(False))).alias("repeats"),
                (F.coalesce(whole != F.col("before"), F.lit(False))
                 | F.coalesce(whole != F.col("after"), F.lit(False))).alias("open"),
            ).alias("run"),
        )
        .where("run.repeats or run.open")
        .groupBy("key")
        .agg(F.collect_list("run").alias("runs"))
        .checkpoint()
    )
    # Both joins below need the same columns, so that they read the same shuffled texts.
    dealt = texts.repartition("key")
    open_runs = F.filter("runs", lambda r: r["open"])
    named = (
        dealt.join(runs.where(F.exists("runs", lambda r: r["open"])), "key")
        .select("key", "doc_id", "text", open_runs.alias("runs"))
        .mapInArrow(_name_windows(length), "key long, at long, name long, check long")
    )
    same = Window.partitionBy("name", "check").orderBy("key", "at")
    single = (
        named.withColumns({"b": F.lag("at").over(same), "a": F.lead("at").over(same)})
        .where("a is not null or b is not null")
        .groupBy("key")
        .agg(F.collect_set("at").alias("single"))
    )
    whole_runs = F.filter("runs", lambda r: r["repeats"])
    marked = (
        dealt.join(runs.select("key", whole_runs.alias("runs")), "key", "left")
        .join(single, "key", "left")
        .select("doc_id", "text", "runs.at", "runs.n", "single")
    )
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            made = []
            for text, at, n, single in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                windows = [*zip(at or (), n or (), strict=True), *((i, 1) for i in single or ())]
                made.append((text or b"", *cut_spans(text or b"", windows, length)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t, _, _ in made], pa.int64()),
                    pa.array([len(t) - len(k) for t, k, _ in made], pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in s] for _, _, s in made], pairs),
                    pa.array([k for _, k, _ in made], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"],
            )

    return marked.mapInArrow(
        cut,
        f"doc_id {kind}, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )
