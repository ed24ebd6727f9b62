"""Products that storefront customers are most likely to buy next.

A product scores with its share of all buyers, raised by what the customer has bought before: each of
those products adds how much more often its buyers also buy the scored one than other customers do.
Only associations that chance does not explain count, and only the ``neighbours`` strongest per
product, so the work grows with the purchases and not with customers times products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``customer_id, sku``: what each known customer has bought, once per product."""
    placed = orders.where("customer_id is not null").select(F.col("id").alias("order_id"), "customer_id")
    bought = lines.where("sku is not null").select("order_id", "sku")
    return bought.join(placed, "order_id").select("customer_id", "sku").distinct()


def associations(bought: DataFrame, *, neighbours: int = 50, doubt: float = 4.0) -> DataFrame:
    """``sku, other, gain``: by how much having bought ``sku`` raises the chance to buy ``other``.

    Only what exceeds chance by more than ``doubt`` standard deviations is a gain.
    """
    buyers = bought.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    customers = bought.select(F.countDistinct("customer_id")).scalar()
    both = (
        bought.join(bought.withColumnRenamed("sku", "other"), "customer_id")
        .where("sku <> other")
        .groupBy("sku", "other")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    expected = F.col("n") * F.col("other_n") / customers
    # As many as may well buy both by chance; rare products need many joint buyers to pass it.
    likely = expected + doubt * F.sqrt(expected + 1)
    gained = (
        both.join(buyers, "sku")
        .join(buyers.select(F.col("sku").alias("other"), F.col("n").alias("other_n")), "other")
        .select("sku", "other", ((F.col("together") - likely) / F.col("n")).alias("gain"))
        .where("gain > 0")
    )
    strongest = Window.partitionBy("sku").orderBy(F.desc("gain"), "other")
    return gained.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= neighbours).drop("place")


def recommendations(bought: DataFrame, *, count: int = 10, neighbours: int = 50) -> DataFrame:
    """``customer_id, rank, sku, score``: the ``count`` best products that a customer has not bought.

    Fewer are returned only if fewer exist. Equal scores are ranked by SKU. Candidates are all
    associated products and as many of the most bought ones as are sure to leave enough new ones.
    """
    buyers = bought.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket"))
    share = buyers.select("sku", (F.col("n") / customers.select(F.count(F.lit(1))).scalar()).alias("share"))
    # One row per product, so this window is as small as the catalog.
    usual = share.withColumn("place", F.row_number().over(Window.orderBy(F.desc("share"), "sku")))
    common = (
        customers.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("basket").cast("int") + count)).alias("place"))
        .join(usual, "place")
        .select("customer_id", "sku", F.lit(0.0).alias("gain"))
    )
    linked = (
        bought.join(associations(bought, neighbours=neighbours), "sku")
        .join(customers, "customer_id")
        .select("customer_id", F.col("other").alias("sku"), (F.col("gain") / F.sqrt("basket")).alias("gain"))
    )
    new = common.unionByName(linked).groupBy("customer_id", "sku").agg(F.sum("gain").alias("gain"))
    scored = (
        new.join(bought, ["customer_id", "sku"], "left_anti")
        .join(share, "sku")
        .select("customer_id", "sku", F.round(F.col("share") + F.col("gain"), 12).alias("score"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("customer_id", "rank", "sku", "score")
