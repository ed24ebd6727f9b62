"""Bringing stored marts up to date with the order change feeds by rebuilding only the orders concerned.

An order of one system can change rows of other orders: a refund header changes its sale, and a storefront
note removes the legacy order it names. ``touched_orders`` lists all orders whose mart rows may differ,
``order_inputs`` the raw rows that decide them. The marts built from those few rows then take the place of
the stored rows of the touched orders; every other row is copied as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import trimmed_long
from ..sources.sinks import mart_path, write_mart
from .marts import LEGACY, STOREFRONT
from .refresh import CURRENT_MARTS, SUBJECT
from .storefront import legacy_references

KEYS = ["order_source", "order_id"]

#: Marts with rows of single orders; the others do not read the order tables.
ORDER_MARTS = (
    "orders_mart",
    "processed_orders_mart",
    "order_lines_mart",
    "order_line_refunds_mart",
    "refunds_mart",
    "order_discounts_mart",
    "host_credits_mart",
    "bundle_purchases_mart",
)

#: Per table: its key, and the columns that order the versions of a row before and after their origin.
VERSIONS = {
    "store_orders": ("id", ("updated_at", "synced_at"), ("financial_status", "deleted", "created_at")),
    "ordermaster": (
        "order_number",
        ("last_update_time",),
        ("cast(order_status as string)", "total_invoice", "deleted", "entry_date"),
    ),
}


def current_rows(table: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    """``table`` with the newest version of every order that ``feed`` holds; new orders are added.

    Of versions with the same time the one synced last counts, then the one from the feed. Changes without
    an order id belong to no order and are left out.
    """
    key, when, then = VERSIONS[name]
    changes = feed.where(F.col(key).isNotNull())
    changed = changes.select(key).distinct()
    versions = table.join(changed, key, "left_semi").withColumn("_changed", F.lit(False)).unionByName(
        changes.withColumn("_changed", F.lit(True))
    )
    order = F.struct(*map(F.expr, (*when, "_changed", *then)), F.xxhash64(*table.columns))
    newest = versions.groupBy(key).agg(F.max_by(F.struct(*table.columns), order).alias("_row")).select("_row.*")
    return table.join(changed, key, "left_anti").unionByName(newest)


def touched_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """``order_source, order_id`` of all orders whose mart rows the change feeds may alter."""
    store = tables["store_order_changes"].select("id").distinct()
    notes = [tables["store_order_changes"], tables["store_orders"].join(store, "id", "left_semi")]
    named = [legacy_references(rows).select(trimmed_long("legacy_reference").alias("order_id")) for rows in notes]
    changes = tables["ordermaster_changes"]
    before = tables["ordermaster"].join(changes.select("order_number"), "order_number", "left_semi")
    numbers = F.explode(F.array("order_number", "original_order")).alias("order_id")
    sales = [rows.select(numbers) for rows in (changes, before)]
    legacy = reduce(DataFrame.unionByName, [*named, *sales]).select(F.lit(LEGACY).alias("order_source"), "order_id")
    both = legacy.unionByName(store.select(F.lit(STOREFRONT).alias("order_source"), F.col("id").alias("order_id")))
    return both.where("order_id is not null").distinct()


def order_inputs(tables: dict[str, DataFrame], touched: DataFrame) -> dict[str, DataFrame]:
    """The current raw rows that decide the mart rows of the touched orders, by table name.

    Storefront orders that only name a touched legacy order are among them, and all refunds of a touched sale.
    """
    store = touched.where(F.col("order_source") == STOREFRONT).select("order_id")
    legacy = touched.where(F.col("order_source") == LEGACY).select("order_id")
    orders = current_rows(tables["store_orders"], tables["store_order_changes"], "store_orders")
    headers = current_rows(tables["ordermaster"], tables["ordermaster_changes"], "ordermaster")
    naming = legacy_references(orders).select("order_id", trimmed_long("legacy_reference").alias("number"))
    naming = naming.join(legacy, naming["number"] == legacy["order_id"], "left_semi").select("order_id")
    wanted = store.union(naming).distinct().withColumnRenamed("order_id", "id")
    sales = legacy.withColumnRenamed("order_id", "order_number")
    refunds = headers.join(sales, "order_number", "left_anti").join(
        legacy.withColumnRenamed("order_id", "original_order"), "original_order", "left_semi"
    )
    headers = headers.join(sales, "order_number", "left_semi").unionByName(refunds)
    return {
        "store_orders": orders.join(wanted, "id", "left_semi"),
        "store_order_lines": tables["store_order_lines"].join(store, "order_id", "left_semi"),
        "store_transactions": tables["store_transactions"].join(store, "order_id", "left_semi"),
        "ordermaster": headers,
        "orderlines": tables["orderlines"].join(headers.select("order_number"), "order_number", "left_semi"),
    }


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``rows_added, rows_removed``: whole rows that only one side has, repeats counted."""
    sides = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    rows = sides.groupBy(*new.columns).agg(F.sum("_n").alias("_n"))
    return rows.agg(
        F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("rows_removed"),
    )


def replace_orders(spark: SparkSession, stored: str, rebuilt: str, touched: DataFrame, target: str) -> DataFrame:
    """Write the marts of ``stored`` to ``target`` with the touched orders as in ``rebuilt``; report changes.

    ``stored`` is only read, so a run that stopped can start again, and applying the same changes to its
    result gives the same marts. Returns ``mart_name, rows_added, rows_removed, row_count``.
    """
    report = []
    for mart in CURRENT_MARTS:
        old = spark.read.parquet(mart_path(stored, SUBJECT, mart))
        if mart in ORDER_MARTS:
            new = spark.read.parquet(mart_path(rebuilt, SUBJECT, mart)).join(touched, KEYS, "left_semi")
            changes = _differences(old.join(touched, KEYS, "left_semi"), new)
            path = write_mart(old.join(touched, KEYS, "left_anti").unionByName(new), target, SUBJECT, mart)
        else:
            changes = None
            path = write_mart(old, target, SUBJECT, mart)
        total = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        report += [part.withColumn("mart_name", F.lit(mart)) for part in (changes, total) if part is not None]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), report)
    return parts.groupBy("mart_name").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows_added", "rows_removed", "row_count"))
    )
