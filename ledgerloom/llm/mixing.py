"""Mixing sources to target weights by temperature, with a budget of tokens.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (as found), normalised. The exponent is found by bisection: the largest that
reaches the wanted entropy, or the smallest that repeats no source more often than allowed.

Each source then fills its part of the budget with passes over its documents. A pass is a
permutation of blocks (documents dealt by hash), and within a block of documents, drawn anew for
every pass. The last pass stops at the document that reaches the source's budget. Only sums per
block and the one block in which the budget ends are ordered; no source is gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Blocks per source and pass.
BLOCKS = 4096


def source_name(source: Column) -> Column:
    return F.coalesce(source.cast("string"), F.lit(""))


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered(tokens: list[int], exponent: float) -> list[float]:
    """Normalised weights ``share ** exponent``; sources without tokens weigh nothing."""
    total = sum(tokens) or 1
    raised = [(t / total) ** exponent if t else 0.0 for t in tokens]
    return [r / (sum(raised) or 1.0) for r in raised]


def solve_exponent(
    tokens: list[int], budget: float, entropy: float | None, max_repeats: float | None
) -> float:
    """Exponent whose weights meet the target.

    ``entropy`` is a share of the largest possible entropy, 0 to 1: the largest exponent that
    reaches it is taken. With ``max_repeats`` the smallest exponent is taken at which no source
    is read more often. If both are given the repetition limit wins. A target that even exponent
    1 misses gives 1 for repetition, and one that exponent 0 misses gives 0 for entropy.
    """
    live = sum(t > 0 for t in tokens)

    def spread(x: float) -> float:
        return -sum(w * math.log(w) for w in tempered(tokens, x) if w) / math.log(live)

    def repeats(x: float) -> float:
        return max(w * budget / t for w, t in zip(tempered(tokens, x), tokens, strict=True) if t)

    def bisect(low_side) -> float:
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if low_side(middle) else (low, middle)
        return (low + high) / 2

    if live < 2:
        return 1.0
    found = 1.0
    if entropy is not None and spread(1.0) < entropy:
        found = bisect(lambda x: spread(x) >= entropy)
    if max_repeats is not None and repeats(found) > max_repeats:
        found = 1.0 if repeats(1.0) > max_repeats else bisect(lambda x: repeats(x) > max_repeats)
    return found


def source_weights(
    sizes: DataFrame, *, budget: int | None, entropy: float | None, max_repeats: float | None
) -> DataFrame:
    """``source, tokens, weight, budget`` per source from ``(source, tokens)`` rows."""
    spark = sizes.sparkSession
    rows = sizes.collect()  # one row per source
    tokens = [r["tokens"] for r in rows]
    total = sum(tokens) if budget is None else budget
    weights = tempered(tokens, solve_exponent(tokens, total, entropy, max_repeats))
    return spark.createDataFrame(
        [(r["source"], r["tokens"], w, round(w * total)) for r, w in zip(rows, weights, strict=True)],
        "source string, tokens long, weight double, budget long",
    )


def mixing_plan(
    spark: SparkSession,
    documents: DataFrame,
    *,
    budget: int | None = None,
    entropy: float | None = 0.97,
    max_repeats: float | None = 4.0,
    seed: int = 42,
) -> DataFrame:
    """``doc_id, source, n_tokens, pass, position`` for every time a document is to be read.

    Tokens are words. ``budget`` is the number of tokens of the mixed corpus, by default as many
    as the documents hold. ``position`` lies between 0 and 1: sorted by it, all sources are read
    evenly side by side, each in the order of its passes. A document appears at most once per
    pass; one may be missing if its source is cut below a full pass.

    Documents without words and those without a source (NULL is a source of its own, named "")
    are treated like any other, so a wordless document follows its block. Repeated rows are
    separate documents. An empty table gives an empty plan.
    """
    checkpoint_dir(spark)
    sized = documents.select(
        "doc_id",
        source_name(F.col("source")).alias("source"),
        token_count(F.col("text")).alias("n_tokens"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    targets = source_weights(sizes, budget=budget, entropy=entropy, max_repeats=max_repeats)
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("budget") / F.col("tokens")) - 1, F.lit(0)).cast("int"))
    # A few rows per source, made from a list of this size on the driver.
    plan = F.broadcast(
        targets.where("tokens > 0").select("source", "tokens", "budget", F.explode(passes).alias("pass"))
    )
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))
    drawn = sized.withColumn("block", block).join(plan, "source").withColumn(
        "block_key", F.xxhash64(F.lit(seed), "pass", "block")
    )
    per_block = drawn.groupBy("source", "pass", "tokens", "budget", "block_key").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    in_order = Window.partitionBy("source", "pass").orderBy("block_key")
    starts = per_block.select(
        "source",
        "pass",
        "block_key",
        "block_tokens",
        (F.col("pass") * F.col("tokens") + F.sum("block_tokens").over(in_order) - F.col("block_tokens")).alias("start"),
    ).where(F.col("start") < F.col("budget"))
    read = drawn.join(starts, ["source", "pass", "block_key"]).withColumn(
        "doc_key", F.xxhash64(F.lit(seed), "pass", "doc_id", "n_tokens")
    )
    whole = F.col("start") + F.col("block_tokens") <= F.col("budget")
    inside = Window.partitionBy("source", "pass", "block_key").orderBy("doc_key", "doc_id")
    last = read.where(~whole).withColumn("before", F.sum("n_tokens").over(inside) - F.col("n_tokens"))
    kept = read.where(whole).unionByName(
        last.where(F.col("start") + F.col("before") < F.col("budget")).drop("before")
    )
    # Documents of a block share its stretch of the budget, in the order of their keys.
    within = (F.col("doc_key").cast("double") / F.lit(2.0**64) + 0.5) * F.col("block_tokens")
    return kept.select(
        "doc_id",
        "source",
        "n_tokens",
        "pass",
        F.least((F.col("start") + within) / F.col("budget"), F.lit(1.0)).alias("position"),
    )


def mix_documents(spark: SparkSession, documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` as often as the plan reads them, with ``pass`` and ``position`` appended.

    Columns of these names that the documents already have are replaced. Repeated rows are read
    equally often, each at the same positions.
    """
    plan = mixing_plan(spark, documents, **options).distinct()
    plan = plan.withColumnsRenamed({"doc_id": "read_id", "source": "read_source", "n_tokens": "read_tokens"})
    own = documents.drop("pass", "position")
    same = (
        plan["read_id"].eqNullSafe(own["doc_id"])
        & (plan["read_source"] == source_name(own["source"]))
        & (plan["read_tokens"] == token_count(own["text"]))
    )
    # Told apart by table, since the documents may have columns of the same names.
    return own.join(plan, same).select(*[own[c] for c in own.columns], plan["pass"], plan["position"])
