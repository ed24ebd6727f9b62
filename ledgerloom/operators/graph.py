"""Walks over the sponsor forest: roots and depths by pointer jumping, and subtree totals.

Each account links to its sponsor, so accounts form a forest whose roots have no (known)
sponsor, except where dirty data closes a cycle. Both walks are distributed DataFrame jobs:

* ``walk_to_roots`` doubles the length of every unresolved pointer per round (pointer
  jumping), so it needs about log2(depth) rounds; an account still unresolved once its pointer
  spans more links than there are accounts can only be caught in, or hanging from, a cycle.
* ``subtree_totals`` sums values bottom-up with the same doubling: partial sums are added up per
  receiving account before they move, so an account with very many others below it is no hot key.

Rounds are driven by small scalar counts on the driver; each round's state is checkpointed to
the shared checkpoint folder so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the shared checkpoint folder (reliable checkpoint)."""
    return df.checkpoint(eager=True)


def forest_nodes(edges: DataFrame, node: str = "id", link: str = "parent") -> DataFrame:
    """Normalise ``(node, link)`` rows: a link to itself or to an unknown node becomes NULL."""
    ids = edges.select(F.col(node).alias("_known")).distinct()
    e = edges.select(F.col(node).alias("id"), F.col(link).alias("parent"))
    j = e.join(ids, e["parent"] == ids["_known"], "left")
    return j.select(
        "id",
        F.when(F.col("_known").isNotNull() & (F.col("parent") != F.col("id")), F.col("parent")).alias(
            "parent"
        ),
    )


def walk_to_roots(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Root and depth of every node of ``(id, parent)``; NULL parent marks a root.

    Returns ``id, parent, root_id, depth, ptr``: ``ptr`` is NULL once the node reached its root.
    Nodes whose chain never reaches a root keep a non-NULL ``ptr`` that lies on their cycle and
    get NULL ``root_id`` and ``depth``.
    """
    checkpoint_dir(spark)
    n = nodes.count()
    state = _cut(
        nodes.select(
            "id",
            "parent",
            F.col("parent").alias("ptr"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
            F.when(F.col("parent").isNull(), F.col("id")).alias("root"),
        )
    )
    span = 1
    while True:
        open_ = state.where(F.col("ptr").isNotNull())
        if open_.limit(1).count() == 0 or span >= max(n, 1):
            break
        anc = state.select(
            F.col("id").alias("a_id"),
            F.col("ptr").alias("a_ptr"),
            F.col("dist").alias("a_dist"),
            F.col("root").alias("a_root"),
        )
        step = open_.join(anc, open_["ptr"] == anc["a_id"], "inner").select(
            "id",
            "parent",
            F.col("a_ptr").alias("ptr"),
            (F.col("dist") + F.col("a_dist")).alias("dist"),
            F.when(F.col("a_ptr").isNull(), F.col("a_root")).alias("root"),
        )
        state = _cut(state.where(F.col("ptr").isNull()).unionByName(step))
        span *= 2
    resolved = F.col("ptr").isNull()
    return state.select(
        "id",
        "parent",
        F.when(resolved, F.col("root")).alias("root_id"),
        F.when(resolved, F.col("dist")).alias("depth"),
        "ptr",
    )


def cycle_labels(spark: SparkSession, walked: DataFrame) -> DataFrame:
    """``(id, label)`` for every node on a cycle; ``label`` is the smallest id on that cycle.

    After ``walk_to_roots`` the pointer of every unresolved node lies on its cycle, and the
    pointers of a cycle's own nodes cover that cycle, so the distinct pointers are exactly the
    cycle nodes. Their minimum is found by doubling again, over cycle nodes only.
    """
    members = walked.where(F.col("ptr").isNotNull()).select(F.col("ptr").alias("id")).distinct()
    links = walked.select("id", "parent").join(members, "id", "left_semi")
    size = links.count()
    state = _cut(links.select("id", F.col("parent").alias("ptr"), F.least("id", "parent").alias("m")))
    span = 1
    while span < max(size, 1):
        nxt = state.select(F.col("id").alias("n_id"), F.col("ptr").alias("n_ptr"), F.col("m").alias("n_m"))
        state = _cut(
            state.join(nxt, state["ptr"] == nxt["n_id"], "inner").select(
                "id", F.col("n_ptr").alias("ptr"), F.least("m", "n_m").alias("m")
            )
        )
        span *= 2
    return state.select("id", F.col("m").alias("label"))


def subtree_totals(spark: SparkSession, forest: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` and count nodes over each node's subtree (the node included).

    ``forest`` holds ``id, parent, depth`` (every node resolved) and the value columns, whose types
    the sums keep. Before round k a node holds the sum over its descendants fewer than 2^k links
    below; it adds this to the node 2^k links above, so about log2(depth) rounds reach the roots.
    """
    checkpoint_dir(spark)
    sums = {v: forest.schema[v].dataType for v in values} | {"size": LongType()}
    first = _cut(forest.withColumn("size", F.lit(1).cast("long")).select("id", "parent", "depth", *sums))
    deepest = first.agg(F.max("depth")).first()[0] or 0
    state = first.select("id", F.col("parent").alias("ptr"), *sums)
    for _ in range(int(deepest).bit_length()):
        live = state.where(F.col("ptr").isNotNull())
        carried = live.groupBy(F.col("ptr").alias("to")).agg(*[F.sum(v).alias(f"c_{v}") for v in sums])
        above = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"))
        moved = live.join(above, "ptr").drop("ptr").withColumnRenamed("next", "ptr")
        pointed = moved.unionByName(state.where(F.col("ptr").isNull()))
        state = _cut(
            pointed.join(carried, F.col("id") == F.col("to"), "left").select(
                "id",
                "ptr",
                *[(F.col(v) + F.coalesce(f"c_{v}", F.lit(0))).cast(t).alias(v) for v, t in sums.items()],
            )
        )
    return state.select("id", "size", *values)
