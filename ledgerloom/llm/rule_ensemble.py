"""Text quality by a sparse ensemble of rules.

Shallow random-forest trees over text statistics supply candidate rules: the conjunction of the
tests on the way to each of their nodes. A logistic regression with a lasso penalty keeps few of
them, and the kept rules are compiled into one Spark column expression, so that scoring runs
inside the query plan and needs no model at run time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .folds import held_out, labelled_sample
from .statistics import ratio, text_statistics

FEATURES = {
    "words": lambda: F.log1p(F.col("n_words").cast("double")),
    "word_length": lambda: ratio("word_chars", "n_words"),
    "symbols": lambda: ratio("n_symbols", "word_chars"),
    "marks": lambda: ratio("n_marks", "word_chars"),
    "upper": lambda: ratio("n_upper", "word_chars"),
    "digits": lambda: ratio("n_digits", "word_chars"),
    "repeats": lambda: ratio("n_repeat_words", "n_words"),
    "distinct": lambda: ratio("n_distinct", "n_words"),
    "top_word": lambda: ratio("top_words", "n_words"),
    "same_lines": lambda: ratio("n_dup_lines", "n_lines"),
}


class Rule(NamedTuple):
    """True where every feature lies above its lower and at most at its upper bound."""

    bounds: tuple[tuple[int, float, float], ...]

    def column(self) -> Column:
        names, test = list(FEATURES), F.lit(True)
        for feature, low, high in self.bounds:
            value = F.col(names[feature])
            if low > float("-inf"):
                test &= value > low
            if high < float("inf"):
                test &= value <= high
        return test.cast("double")


def tree_rules(root) -> set[Rule]:
    """One rule per node below the root of a fitted Spark decision tree."""
    found, open_ = set(), [(root, {})]
    while open_:
        node, bounds = open_.pop()
        if bounds:
            found.add(Rule(tuple((f, *b) for f, b in sorted(bounds.items()))))
        if node.getClass().getSimpleName() == "InternalNode":
            feature, cut = node.split().featureIndex(), node.split().threshold()
            low, high = bounds.get(feature, (float("-inf"), float("inf")))
            open_.append((node.leftChild(), bounds | {feature: (low, min(high, cut))}))
            open_.append((node.rightChild(), bounds | {feature: (max(low, cut), high)}))
    return found


def fit_rules(
    examples: DataFrame, *, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 42
) -> Column:
    """Score column, 0 to 1, learned from rows with the features and a 0/1 label ``y``.

    Without examples the score is 0.5; if all have one label, their smoothed share.
    """
    count, ones = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if ones in (0, count):
        return F.lit((ones + 1) / (count + 2))
    data = examples.select("y", array_to_vector(F.array(*FEATURES)).alias("features"), *FEATURES)
    forest = RandomForestClassifier(
        labelCol="y", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5", minInstancesPerNode=5
    ).fit(data)
    rules = sorted(set().union(*(tree_rules(t._call_java("rootNode")) for t in forest.trees)))
    if not rules:
        return F.lit(ones / count)
    held = data.select("y", array_to_vector(F.array(*[r.column() for r in rules])).alias("features")).checkpoint()
    lasso = LogisticRegression(
        labelCol="y", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(held)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist(), strict=True):
        if weight:
            total += F.lit(weight) * rule.column()
    return 1 / (1 + F.exp(-total))


def score_quality(
    spark: SparkSession,
    documents: DataFrame,
    labels: DataFrame,
    *,
    cutoff: float = 0.3,
    sample_rows: int = 20_000,
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    The rules are learned from at most ``sample_rows`` labelled documents outside the held-out fifth.
    Only text statistics enter the score; NULL, empty and blank texts are scored as texts without
    words. Repeated rows each get the same score.
    """
    checkpoint_dir(spark)
    stats = (
        text_statistics(documents).select("doc_id", *[f().alias(n) for n, f in FEATURES.items()]).checkpoint()
    )
    sample = labelled_sample(labels, "quality", sample_rows)
    # The sample is bounded: few partitions keep the many small training jobs short.
    examples = stats.join(F.broadcast(sample), "doc_id").coalesce(4).checkpoint()
    score = fit_rules(examples)
    return stats.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= cutoff).cast("int")
    )
