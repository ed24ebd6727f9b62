"""Toxicity by the nearest labelled examples.

Documents and examples are TF-IDF vectors over the terms that tell toxic examples from others
(a likelihood-ratio test over the examples picks them; document frequencies are counted over the
whole corpus). For each document the examples with the highest cosine are found exactly in an
inverted index whose postings are cut into blocks: the largest weight per term and block bounds
every cosine in it, and blocks whose bound cannot reach the current neighbours are skipped.

Neighbours vote with a weight that falls with their distance, against a prior of the examples' toxic share, which keeps the
score a calibrated probability when few or only distant examples are found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .folds import held_out, labelled_sample
from .rows import replace_column

#: Letters in lower case, ASCII punctuation as white space.
_FOLD = bytes(
    i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32
    for i in range(256)
)
BLOCK = 64


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def telling_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Terms that toxic examples hold more often than others do, beyond chance.

    ``examples`` has ``y`` and ``text``. The test's limit grows with the number of terms, so that
    about none passes by accident; the ``max_terms`` clearest are kept.
    """
    words = replace_column(
        examples.select("y", F.col("text").cast("binary").alias("text")),
        "text",
        lambda t: ([w.decode("utf-8", "replace") for w in set(terms_of(t))],),
        "words array<string>",
    )
    toxic, clean = examples.agg(F.sum("y"), F.sum(1 - F.col("y"))).first()
    if not toxic or not clean:
        return []
    counts = words.select("y", F.explode("words").alias("term")).groupBy("term").agg(
        F.sum("y").alias("a"), F.sum(1 - F.col("y")).alias("b")
    )
    n = counts.count()
    share = (F.col("a") + F.col("b")) / (toxic + clean)

    def part(k: str, size: float):
        k = F.col(k)
        return F.when(k > 0, k * F.log(k / (size * share))).otherwise(0.0) + F.when(
            k < size, (size - k) * F.log((size - k) / (size * (1 - share)))
        ).otherwise(0.0)

    ratio = 2 * (part("a", toxic) + part("b", clean))
    # A telling term's documents are nearer to all toxic than to the usual share.
    apart = F.col("a") / (F.col("a") + F.col("b")) >= (1 + toxic / (toxic + clean)) / 2
    picked = counts.where((share < 1) & apart).withColumn("g", ratio)
    rows = picked.where(F.col("g") > 2 * math.log(max(n, 2)) + 3).orderBy(F.desc("g"), "term").limit(max_terms)
    return [r["term"] for r in rows.collect()]


class BlockMaxIndex:
    """Exact top-k cosine search over sparse vectors of unit length."""

    def __init__(self, vectors: list[dict[int, float]], n_terms: int) -> None:
        self.size = len(vectors)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(n_terms)]
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings[term].append((i, weight))
        self.rows = [np.array([i for i, _ in p], np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.blocks = -(-self.size // BLOCK)
        self.most = []  # per term: block numbers, their largest weights, and where they start
        for rows, weights in zip(self.rows, self.weights, strict=True):
            numbers, starts = np.unique(rows // BLOCK, return_index=True)
            most = np.maximum.reduceat(weights, starts) if len(rows) else weights
            self.most.append((numbers, most, np.append(starts, len(rows))))

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """``(cosine, position)`` of the k nearest, by cosine and position; zero cosines left out."""
        bound = np.zeros(self.blocks)
        for term, weight in query.items():
            numbers, most, _ = self.most[term]
            bound[numbers] += weight * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or (len(best) == k and bound[block] < best[-1][0] - 1e-12):
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                numbers, _, starts = self.most[term]
                at = np.searchsorted(numbers, block)
                if at < len(numbers) and numbers[at] == block:
                    part = slice(starts[at], starts[at + 1])
                    scores[self.rows[term][part] - block * BLOCK] += weight * self.weights[term][part]
            found = [(round(float(scores[i]), 12), block * BLOCK + i) for i in np.flatnonzero(scores).tolist()]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:k]
        return best


def unit(counts: dict[int, int], idf: list[float]) -> dict[int, float]:
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in counts.items()}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in weights.items()}


def score_toxicity(
    spark: SparkSession,
    documents: DataFrame,
    labels: DataFrame,
    *,
    cutoff: float = 0.5,
    neighbours: int = 25,
    prior: float = 0.5,
    sample_rows: int = 20_000,
    max_terms: int = 2_000,
) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` for every row of ``documents``.

    Examples are at most ``sample_rows`` labelled documents outside the held-out fifth. ``evidence``
    lists the three nearest with their cosine and label; a document is never its own example.
    A text without any telling term (NULL and empty texts too) has no neighbours: its score is the
    toxic share of such examples. Without labels every score is 0.5. Repeated rows each get the
    same score.
    """
    checkpoint_dir(spark)
    sample = labelled_sample(labels, "toxic", sample_rows).checkpoint()
    terms = telling_terms(documents.join(F.broadcast(sample), "doc_id").select("y", "text"), max_terms)
    number = {t.encode(): i for i, t in enumerate(terms)}

    def count_terms(text: bytes | None) -> tuple[list[int], list[int], int]:
        words = terms_of(text)
        counts = Counter(number[w] for w in words if w in number)
        return list(counts), list(counts.values()), len(words)

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    vectors = replace_column(texts, "text", count_terms, "terms array<int>, counts array<int>, n_words int").checkpoint()
    total = vectors.count()
    uses = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    idf = [math.log((1 + total) / (1 + uses.get(i, 0))) + 1 for i in range(len(terms))]
    examples = vectors.join(F.broadcast(sample), "doc_id").select("doc_id", "terms", "counts", "y").collect()
    plain = [r["y"] for r in examples if not r["terms"]]
    told = sorted((r for r in examples if r["terms"]), key=lambda r: r["doc_id"])
    share = sum(r["y"] for r in examples) / len(examples) if examples else 0.5
    without = (sum(plain) + share) / (len(plain) + 1)
    ids, votes = [r["doc_id"] for r in told], [r["y"] for r in told]
    index = BlockMaxIndex([unit(dict(zip(r["terms"], r["counts"], strict=True)), idf) for r in told], len(terms))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            for doc_id, used, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                near = []
                if used:
                    query = unit(dict(zip(used, counts, strict=True)), idf)
                    near = [n for n in index.nearest(query, neighbours + 1) if ids[n[1]] != doc_id][:neighbours]
                weights = [1 / (1.05 - c) for c, _ in near]
                weight = sum(weights)
                vote = sum(w * votes[i] for w, (_, i) in zip(weights, near, strict=True))
                scores.append((vote + prior * share) / (weight + prior) if near else without)
                evidence.append([{"doc_id": ids[i], "cosine": c, "toxic": int(votes[i])} for c, i in near[:3]])
            kinds = pa.struct([("doc_id", batch.schema.types[0]), ("cosine", pa.float64()), ("toxic", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(kinds))],
                names=["doc_id", "score", "evidence"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    judged = vectors.select("doc_id", "terms", "counts").mapInArrow(
        judge,
        f"doc_id {kind}, score double, evidence array<struct<doc_id: {kind}, cosine: double, toxic: int>>",
    )
    return judged.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"), "evidence"
    )
