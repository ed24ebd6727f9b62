"""Connected components of an undirected graph given as rows of links.

Each round replaces links by shorter ones without joining or parting any component: a
*large star* links every larger neighbour of a node to the smallest node around it, a *small
star* does the same for the smaller neighbours and the node itself. After about log2(diameter)
rounds every node links straight to the smallest node of its component.

Neighbourhoods are reduced to their minimum by partial aggregation and never gathered, so a
node with very many links costs a split join, not one large task. Each round is checkpointed to
the shared checkpoint folder: lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "m").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(least, "high").where(F.col("low") > F.col("m")).select("low", "m")
    return moved.union(least).toDF("high", "low").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that some link names.

    ``links`` has two columns of one orderable type; direction, repeats and links of a node to
    itself do not matter, and a link with a NULL end is left out. ``component`` is the smallest
    node of the component. Nodes without a link are not returned: they are their own component.
    """
    checkpoint_dir(spark)
    a, b = (F.col(c) for c in links.toDF("a", "b").columns)
    state = (
        links.toDF("a", "b")
        .where(a != b)
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        # Stars do not change any more once the links of two rounds are the same set.
        digest = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            break
        seen = digest
        state = _small_star(_large_star(state)).checkpoint()
    roots = state.select(F.col("low").alias("node")).distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
