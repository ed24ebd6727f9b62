"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is set if it is set in more than half of the hashes of the
text's word shingles. Two documents are linked if their fingerprints differ in at most
``radius`` bits, and a component is everything reachable over links.

Links are searched in BK-trees, whose children are keyed by their Hamming distance to the
parent, so that a search follows only edges within the radius. One tree over a whole corpus
would grow with it, so fingerprints are dealt to shards and each shard gets its own tree: cut
into ``radius + 2`` blocks, two fingerprints within the radius agree on at least two blocks, and
there is one shard per pair of blocks and their values. A shard with too many fingerprints is
cut again over its remaining bits, where at most 2**16 different fingerprints can be left.

Equal fingerprints are one tree entry. Each shard returns a spanning forest of its links, never
all pairs, so a large group of near copies costs as many rows as it has fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..operators.components import connected_components
from ..session import checkpoint_dir
from .rows import replace_column
from .shingles import word_runs

#: Shards above this many fingerprints are cut again.
SHARD_BOUND = 4096
#: The eight bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest, runs = xxhash.xxh64_intdigest, word_runs(words, min(shingle, len(words)))
    hashes = np.fromiter((digest(r, 42) for r in runs), np.uint64, len(runs)).view(np.uint8).reshape(-1, 8)
    # How often each byte value occurs at each place tells how often each bit is set.
    counts = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS for i in range(8)])
    set_bits = np.packbits(counts * 2 > len(runs), bitorder="little")
    return int(set_bits.view(np.int64)[0])


def fingerprints(documents: DataFrame, *more: Column, shingle: int = 3) -> DataFrame:
    """``doc_id``, the columns ``more`` and ``fingerprint`` (signed long) of every document."""
    texts = documents.select("doc_id", *more, F.col("text").cast("binary").alias("text"))
    return replace_column(texts, "text", lambda t: (fingerprint(t, shingle),), "fingerprint long")


class HammingTree:
    """BK-tree over integers: a child hangs below its parent's edge of their distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            distance = (value ^ self.values[at]).bit_count()
            below = self.children[at].setdefault(distance, new)
            if below == new:
                return
            at = below

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Insertion numbers of all entries at most ``radius`` bits away."""
        open_ = [0] if self.values else []
        while open_:
            at = open_.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_.append(children[edge])


def _forest(values: list[int], nodes: list, radius: int) -> Iterator[tuple]:
    """Links within the radius that join parts of one shard not joined before."""
    tree, parent = HammingTree(), list(range(len(values)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                yield nodes[i], nodes[j]
        tree.add(value)


def _blocks(value: Column, width: int, radius: int, path: Column) -> Column:
    """One ``(shard, rest)`` per pair of blocks of the low ``width`` bits of ``value``.

    The bits that a pair does not fix are moved together to the low end of ``rest``, for a
    later cut. ``path`` tells the shards of earlier cuts apart.
    """
    n, made = radius + 2, []
    edges = [width * i // n for i in range(n + 1)]
    part = [
        F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        for a, b in zip(edges, edges[1:], strict=False)
    ]
    sizes = [b - a for a, b in zip(edges, edges[1:], strict=False)]
    for i, j in combinations(range(n), 2):
        rest, at = F.lit(0).cast("long"), 0
        for k in range(n):
            if k not in (i, j):
                rest = rest.bitwiseOR(F.shiftleft(part[k], at))
                at += sizes[k]
        key = F.xxhash64(path, F.lit(i), F.lit(j), part[i], part[j])
        made.append(F.struct(key.alias("shard"), rest.alias("rest")))
    return F.array(*made)


def near_links(distinct: DataFrame, *, radius: int = 2, shard_bound: int = SHARD_BOUND) -> DataFrame:
    """Links ``(a, b)`` that span every component of ``(fingerprint, node)`` rows.

    Fingerprints must be different from row to row.
    """
    base = distinct.select("fingerprint", "node")
    cut = base.select(
        "*", F.explode(_blocks(F.col("fingerprint"), 64, radius, F.lit(0))).alias("s")
    ).select("fingerprint", "node", "s.*")
    sizes = cut.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut.join(sizes, "shard")
    small = shared.where(F.col("n") <= shard_bound).select("shard", "fingerprint", "node")
    # Half of the bits are fixed now; the other half is cut in the same way.
    again = _blocks(F.col("rest"), 64 - 2 * (64 // (radius + 2)), radius, F.col("shard"))
    large = (
        shared.where(F.col("n") > shard_bound)
        .select("fingerprint", "node", F.explode(again).alias("s"))
        .select("s.shard", "fingerprint", "node")
    )
    node = distinct.schema["node"].dataType
    kind = to_arrow_type(node)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values, nodes = None, [], []
        for batch in batches:
            found: list[tuple] = []
            for s, v, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if s != shard:
                    found.extend(_forest(values, nodes, radius))
                    shard, values, nodes = s, [], []
                values.append(v & (2**64 - 1))
                nodes.append(n)
            yield _links(found, kind)
        yield _links(list(_forest(values, nodes, radius)), kind)

    dealt = small.union(large).repartition("shard").sortWithinPartitions("shard", "fingerprint")
    return dealt.mapInArrow(search, f"a {node.simpleString()}, b {node.simpleString()}")


def _links(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])


def near_duplicates(
    spark: SparkSession, documents: DataFrame, *, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is written as 16 lowercase hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document itself included. Documents without words (NULL
    or blank text) have fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they come; rows with a NULL ``doc_id`` join their component but never
    name it (it is NULL if nobody else is in it). An empty table gives an empty result.
    """
    checkpoint_dir(spark)
    marks = fingerprints(documents, shingle=shingle).checkpoint()
    first = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    components = _components(spark, marks, radius)
    grouped = first.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(spark: SparkSession, marks: DataFrame, radius: int) -> DataFrame:
    """``fingerprint, component`` of all fingerprints that are linked to another one.

    Fingerprints themselves are linked, so texts without a ``doc_id`` connect others like any text.
    """
    nodes = marks.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    return connected_components(spark, near_links(nodes, radius=radius)).withColumnRenamed("node", "fingerprint")


def keep_one_per_group(
    spark: SparkSession, documents: DataFrame, *, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row of ``documents`` per group of texts that are linked to each other.

    Rows are grouped by their own text, whatever their ``doc_id``: the row with the smallest
    ``doc_id`` stays, one without a ``doc_id`` only if the group has no other. Of rows that are the
    same in every column one stays.
    """
    checkpoint_dir(spark)
    marks = fingerprints(documents, _row_hash(documents).alias("row_hash"), shingle=shingle)
    marks = marks.groupBy("fingerprint", "doc_id", "row_hash").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    first = marks.groupBy("fingerprint").agg(F.min(order).alias("first"))
    components = _components(spark, marks, radius)
    chosen = (
        first.join(components, "fingerprint", "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("component"))
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("chosen_id"), F.col("first.row_hash").alias("chosen_hash"))
    )
    same = F.col("chosen_id").eqNullSafe(F.col("doc_id")) & (F.col("chosen_hash") == F.col("row_hash"))
    rows = marks.join(chosen, same, "left").select(
        F.col("doc_id").alias("mark_id"), F.col("row_hash").alias("mark_hash"), "copies",
        F.col("chosen_hash").isNotNull().alias("stays"),
    ).checkpoint()
    # Most rows stay as they are; only those that go or come several times are looked up.
    own = rows["mark_id"].eqNullSafe(documents["doc_id"]) & (rows["mark_hash"] == _row_hash(documents))
    single = documents.join(rows.where("not stays or copies > 1"), own, "left_anti")
    repeated = documents.join(rows.where("stays and copies > 1"), own, "left_semi")
    return single.union(repeated.dropDuplicates())


def _row_hash(documents: DataFrame) -> Column:
    # A NULL leaves a hash as it was, so which of the columns are NULL is hashed too.
    used = [documents[c] for c in documents.columns]
    return F.xxhash64(*used, *[c.isNull() for c in used])
