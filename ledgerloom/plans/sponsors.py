"""The legacy sponsor tree: depth and root of each account, and volume over whole downlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CENTS
from ..operators.graph import cycle_labels, forest_nodes, subtree_totals, walk_to_roots


def sponsor_nodes(distributors: DataFrame) -> DataFrame:
    """``(id, parent)``: a sponsor that is NULL, the account itself or unknown makes a root."""
    return forest_nodes(distributors, "distributor_id", "sponsor_id")


def tree_depth(spark: SparkSession, distributors: DataFrame) -> DataFrame:
    """Depth, root and cycle flag of each legacy account."""
    w = walk_to_roots(spark, sponsor_nodes(distributors))
    return w.select(
        F.col("id").alias("distributor_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("root_id").cast("long").alias("root_id"),
        F.col("ptr").isNotNull().alias("in_cycle"),
    )


def downline_volume(spark: SparkSession, distributors: DataFrame, monthly_volume: DataFrame) -> DataFrame:
    """Downline size and group volume of each legacy account.

    The downline of an account is itself plus every account whose sponsor chain reaches it.
    Each sponsor cycle is contracted to one node first (every account on a cycle has the same
    downline: the whole cycle and everything hanging from it), which leaves a forest whose
    subtree totals are summed in about log2(depth) rounds.
    """
    nodes = sponsor_nodes(distributors)
    walked = walk_to_roots(spark, nodes)
    personal = monthly_volume.groupBy(F.col("distributor_id").alias("id")).agg(
        F.sum("volume_cents").alias("vol")
    )
    labels = cycle_labels(spark, walked)
    has_cycles = labels.limit(1).count() > 0
    if has_cycles:
        lab = labels.select(F.col("id").alias("m_id"), "label")
        plab = labels.select(F.col("id").alias("p_id"), F.col("label").alias("p_label"))
        mapped = (
            nodes.join(lab, nodes["id"] == lab["m_id"], "left")
            .join(plab, nodes["parent"] == plab["p_id"], "left")
            .select(
                "id",
                F.coalesce("label", "id").alias("cid"),
                F.when(F.col("label").isNull(), F.coalesce("p_label", "parent")).alias("cparent"),
            )
        )
        forest_in = mapped.groupBy("cid").agg(
            F.max("cparent").alias("parent"), F.count(F.lit(1)).alias("n")
        ).withColumnRenamed("cid", "id")
        walked_c = walk_to_roots(spark, forest_in.select("id", "parent"))
        forest = walked_c.select("id", "parent", "depth").join(forest_in.select("id", "n"), "id", "inner")
        vol = mapped.join(personal, "id", "left").groupBy(F.col("cid").alias("id")).agg(
            F.sum(F.coalesce("vol", F.lit(0))).alias("vol")
        )
        forest = forest.join(vol, "id", "left")
        members = mapped.select("id", "cid")
    else:
        forest = walked.select("id", "parent", "depth").withColumn("n", F.lit(1).cast("long"))
        forest = forest.join(personal, "id", "left")
        members = nodes.select("id", F.col("id").alias("cid"))
    forest = forest.withColumn("vol", F.coalesce(F.col("vol"), F.lit(0)).cast(CENTS))
    totals = subtree_totals(spark, forest, ["vol", "n"])
    out = members.join(totals.withColumnRenamed("id", "cid"), "cid", "inner")
    return out.select(
        F.col("id").alias("distributor_id"),
        F.col("n").cast("long").alias("downline_size"),
        F.col("vol").cast(CENTS).alias("group_volume_cents"),
    )
