"""The legacy product catalog: SKU rows point at products or bundles through a two-part key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CENTS


def catalog_items(skus: DataFrame, products: DataFrame, bundles: DataFrame) -> DataFrame:
    """Products and bundles behind every SKU, padded to one shape.

    One row per distinct (sku, skuable_type, item_id); a SKU row pointing at a missing item
    gives no row, and repeated SKU rows for one item collapse. The catalog tables are small
    and fixed in size, so these joins are broadcast by the planner's size estimate.
    """
    s = skus.select(
        F.col("name").alias("sku"), "skuable_type", F.col("skuable_id").alias("item_id")
    )
    prod = products.select(
        F.col("id").alias("item_id"),
        "name",
        "price",
        "pv",
        "category",
        "sub_category",
        "style",
    )
    bund = bundles.select(
        F.col("id").alias("item_id"),
        "name",
        "price",
        "pv",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("sub_category"),
        F.lit(None).cast("string").alias("style"),
    )
    p = s.where(F.col("skuable_type") == "Product").join(prod, "item_id", "inner")
    b = s.where(F.col("skuable_type") == "Bundle").join(bund, "item_id", "inner")
    return (
        p.unionByName(b)
        .select(
            "sku", "skuable_type", "item_id", "name", "price", "pv", "category", "sub_category", "style"
        )
        .distinct()
    )


def sku_index(skus: DataFrame, items: DataFrame) -> DataFrame:
    """One row per SKU code of the catalog: name, catalog price and type of the item it names.

    Every code listed in ``catalog_skus`` is known, even when its item is missing; a known code
    whose item has no price is priced 0. A code listed for several items keeps the greatest
    value of each field, so looking a line up never multiplies it.
    """
    codes = skus.select(F.col("name").alias("sku"), "skuable_type").distinct()
    found = items.select("sku", "skuable_type", "name", "price", "item_id")
    return (
        codes.join(found, ["sku", "skuable_type"], "left")
        .groupBy("sku")
        .agg(
            F.max("name").alias("catalog_name"),
            F.max(F.coalesce(F.col("price"), F.lit(0).cast(CENTS))).alias("catalog_price"),
            F.max("skuable_type").alias("catalog_type"),
            F.max("item_id").alias("catalog_item_id"),
        )
    )


def sku_conflicts(skus: DataFrame, products: DataFrame, bundles: DataFrame) -> DataFrame:
    """SKU codes listed more than once, how many distinct items they name and how many are missing."""
    targets = (
        products.select(F.lit("Product").alias("skuable_type"), F.col("id").alias("skuable_id"))
        .unionByName(
            bundles.select(F.lit("Bundle").alias("skuable_type"), F.col("id").alias("skuable_id"))
        )
        .distinct()
        .withColumn("_exists", F.lit(True))
    )
    s = skus.select(F.col("name").alias("sku"), "skuable_type", "skuable_id")
    flagged = s.join(targets, ["skuable_type", "skuable_id"], "left")
    return (
        flagged.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("skuable_type", "skuable_id").alias("items"),
            F.sum(F.when(F.col("_exists").isNull(), 1).otherwise(0)).cast("long").alias("missing"),
        )
        .where(F.col("rows") > 1)
    )


def dimension(df: DataFrame) -> DataFrame:
    """Mark a lookup derived only from the fixed-size catalog tables for broadcast.

    The legacy catalog, the storefront products and the price rules do not grow with order
    volume, so their lookups have a proven size bound. Broadcasting them keeps line tables
    from being shuffled by SKU, where the best-selling SKU alone would fill one partition.
    """
    return F.broadcast(df)
