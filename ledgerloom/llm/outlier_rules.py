"""Quality rules: fixed limits, then robust outliers per language and source.

A document is first held against two fixed limits (too few words, too many words in repeated
windows). The others are described by a vector of transformed statistics. For each language and
source the minimum-covariance-determinant method estimates the centre and spread of its cleanest
part, and a document whose squared Mahalanobis distance exceeds the limit is rejected.

The estimates come from concentration steps, each a pair of Spark aggregations over all rows: the
quantile of the distances, then the moments of the rows below it. Equal vectors count once, so a
large group of copies does not pass for the norm. Groups too small to be estimated share one
estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .statistics import ratio, text_statistics

#: Transformed statistics, each with the spread that ordinary text may always have.
VECTOR = {
    "marks": (lambda: F.asin(F.sqrt(F.least(ratio("n_marks", "word_chars"), F.lit(1.0)))), 0.05),
    "symbols": (lambda: F.asin(F.sqrt(F.least(ratio("n_symbols", "word_chars"), F.lit(1.0)))), 0.05),
    "upper": (lambda: F.asin(F.sqrt(F.least(ratio("n_upper", "word_chars"), F.lit(1.0)))), 0.05),
    "length": (lambda: F.log(F.greatest(ratio("word_chars", "n_words"), F.lit(1.0))), 0.08),
    "repeats": (lambda: F.asin(F.sqrt(ratio("n_repeat_words", "n_words"))), 0.15),
}


#: Parts into which the rows of a group are dealt when they meet the group's estimate.
PARTS = 32


def chi_square(probability: float, freedom: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    k = 2 / (9 * freedom)
    return freedom * (1 - k + NormalDist().inv_cdf(probability) * k**0.5) ** 3


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the columns ``names`` from ``centre`` under ``inverse``."""
    d = len(names)
    off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    total = F.lit(0.0)
    for i in range(d):
        for j in range(i, d):
            total += F.col("inverse")[i * d + j] * off[i] * off[j] * (1 if i == j else 2)
    return total


def robust_estimates(
    rows: DataFrame, names: list[str], floors: list[float], *, coverage: float = 0.75, steps: int = 3
) -> DataFrame:
    """``grp, centre, inverse`` per group from ``(grp, *names)`` rows.

    ``inverse`` is the inverse covariance of the most concentrated ``coverage`` of a group's rows,
    scaled so that the median distance is that of a normal distribution; ``floors`` are added to the
    variances, so that a statistic that never varies does not make every other value an outlier.
    A large group is spread over ``PARTS`` parts and summed up within each before they meet.
    """
    d = len(names)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(PARTS)))

    def measured(values: DataFrame) -> DataFrame:
        each = values.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
        return rows.join(each, ["grp", "part"]).withColumn("far", distance(names))

    floor = np.diag(np.square(floors))
    start = rows.groupBy("grp").agg(*[F.percentile_approx(n, 0.5, 1000).alias(n) for n in names])
    start = start.select(
        "grp",
        F.array(*names).alias("centre"),
        F.array(*[F.lit(float(x)) for x in np.linalg.inv(floor).ravel()]).alias("inverse"),
    ).checkpoint()

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            centre, inverse = [], []
            for n, sums, products in zip(b["n"], b["sums"], b["products"], strict=True):
                mean = np.array(sums) / n
                square = np.zeros((d, d))
                square[np.triu_indices(d)] = np.array(products) / n
                square = square + np.triu(square, 1).T - np.outer(mean, mean)
                centre.append(mean.tolist())
                inverse.append(np.linalg.inv(square + floor).ravel().tolist())
            yield pd.DataFrame({"grp": b["grp"], "centre": centre, "inverse": inverse})

    estimates = start
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    for _ in range(steps):
        cut = measured(estimates).groupBy("grp").agg(F.percentile_approx("far", coverage, 1000).alias("cut"))
        moments = (
            measured(estimates.join(cut, "grp"))
            .where("far <= cut")
            .groupBy("grp")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.array(*[F.sum(n) for n in names]).alias("sums"),
                F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"),
            )
        )
        estimates = moments.mapInPandas(
            invert, "grp string, centre array<double>, inverse array<double>"
        ).checkpoint()
    middle = measured(estimates).groupBy("grp").agg(F.percentile_approx("far", 0.5, 1000).alias("middle"))
    factor = F.least(F.lit(chi_square(0.5, d)) / F.col("middle"), F.lit(1.0))
    return estimates.join(middle, "grp").select(
        "grp", "centre", F.transform("inverse", lambda x: x * F.coalesce(factor, F.lit(1.0))).alias("inverse")
    )


def _judged(
    spark: SparkSession,
    documents: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail: float = 1e-4,
    min_group: int = 200,
) -> DataFrame:
    """One row per document with its verdict and ``row_hash``, a hash of all that it depends on."""
    checkpoint_dir(spark)
    names = list(VECTOR)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    own = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("lang", "source")])
    stats = (
        text_statistics(documents, "lang", "source", _row_hash(documents).alias("row_hash"))
        .select("*", own.alias("own"), failed.alias("base_failed"), *[f().alias(n) for n, (f, _) in VECTOR.items()])
        .checkpoint()
    )
    vectors = stats.where("not base_failed").select("own", *names).distinct()
    sizes = vectors.groupBy("own").agg(F.count(F.lit(1)).alias("size"))
    group = F.when(F.col("size") >= min_group, F.col("own")).otherwise(F.lit("")).alias("grp")
    groups = sizes.select("own", group).checkpoint()
    rows = vectors.join(groups, "own").select("grp", *names).checkpoint()
    estimates = robust_estimates(rows, names, [f for _, f in VECTOR.values()])
    judged = stats.join(groups.join(estimates, "grp"), "own", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), distance(names))
    )
    limit = chi_square(1 - tail, len(names))
    return judged.select(
        "doc_id", "row_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"),
        "distance",
    )


def quality_verdicts(spark: SparkSession, documents: DataFrame, **options: float) -> DataFrame:
    """``doc_id``, the counts of the fixed rules, ``base_failed``, ``kept`` and ``distance``.

    ``kept`` is false if a fixed limit is broken (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows) or if the squared distance lies in the upper
    ``tail`` of the chi-square distribution. NULL languages and sources are values of their own;
    groups under ``min_group`` different vectors are estimated together. NULL and blank texts have
    no words and fail the fixed limit, with a NULL ``distance``. Repeated rows each get the same
    verdict. An empty table gives an empty result.
    """
    return _judged(spark, documents, **options).drop("row_hash")


def keep_good_documents(spark: SparkSession, documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` without the rejected rows; rows that share a ``doc_id`` are judged one by one."""
    bad = _judged(spark, documents, **options).where("not kept")
    bad = bad.select(F.col("doc_id").alias("bad_id"), F.col("row_hash").alias("bad_hash")).distinct()
    same = bad["bad_id"].eqNullSafe(documents["doc_id"]) & (bad["bad_hash"] == _row_hash(documents))
    return documents.join(bad, same, "left_anti")


def _row_hash(documents: DataFrame) -> Column:
    # A NULL leaves a hash as it was, so which of the columns are NULL is hashed too.
    used = [documents[c] for c in ("lang", "source", "text")]
    return F.xxhash64(*used, *[c.isNull() for c in used])
