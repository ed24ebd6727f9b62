"""Every version of each order, with the time span in which it held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import CENTS, cents, wall_clock
from ..operators.rows import not_true
from ..settings import DEFAULT, Settings
from .marts import LEGACY, STOREFRONT


def order_versions(
    store_orders: DataFrame, store_changes: DataFrame, headers: DataFrame, header_changes: DataFrame
) -> DataFrame:
    """Published columns of ``order_states``."""
    states = order_states(store_orders, store_changes, headers, header_changes)
    return states.drop("created_at", "is_open")


def order_states(
    store_orders: DataFrame,
    store_changes: DataFrame,
    headers: DataFrame,
    header_changes: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Order versions of both systems from their tables and change feeds, in any order of delivery.

    ``created_at`` is the order's creation and ``is_open`` tells whether it waited to be shipped then.

    All orders count, deleted ones, test orders and refund headers too. Of versions with the same time
    the one synced last remains, then the one from the change feed. Versions without a time come first.
    """

    waiting = (
        (F.col("deleted") == F.lit(False))
        & not_true("test")
        & F.col("cancelled_at").isNull()
        & ~F.col("financial_status").isin("refunded", "voided")
        & ~F.col("fulfillment_status").eqNullSafe("fulfilled")
    )
    unshipped = (
        (F.col("deleted") == F.lit(False))
        & (F.col("order_source") != settings.refund_source)
        & (F.col("order_status") == settings.unfulfilled_status)
    )

    def storefront(rows: DataFrame, changed: bool) -> DataFrame:
        return rows.select(
            F.lit(STOREFRONT).alias("order_source"),
            F.col("id").alias("order_id"),
            wall_clock("updated_at", "UTC").alias("valid_from"),
            F.struct(
                "synced_at",
                F.lit(changed).alias("changed"),
                F.col("financial_status").alias("status"),
                F.lit(None).cast(CENTS).alias("invoice_cents"),
                "deleted",
                wall_clock("created_at", "UTC").alias("created_at"),
                F.coalesce(waiting, F.lit(False)).alias("is_open"),
            ).alias("v"),
        )

    def legacy(rows: DataFrame, changed: bool) -> DataFrame:
        return rows.select(
            F.lit(LEGACY).alias("order_source"),
            F.col("order_number").alias("order_id"),
            F.col("last_update_time").alias("valid_from"),
            F.struct(
                F.lit(None).cast("timestamp").alias("synced_at"),
                F.lit(changed).alias("changed"),
                F.col("order_status").cast("string").alias("status"),
                cents("total_invoice").alias("invoice_cents"),
                "deleted",
                F.col("entry_date").cast("timestamp_ntz").alias("created_at"),
                F.coalesce(unshipped, F.lit(False)).alias("is_open"),
            ).alias("v"),
        )

    feeds = [
        storefront(store_orders, False),
        storefront(store_changes, True),
        legacy(headers, False),
        legacy(header_changes, True),
    ]
    order = ["order_source", "order_id"]
    # Dealt by order once: the aggregation and the window both keep that layout.
    versions = reduce(DataFrame.unionByName, feeds).repartition(*order)
    single = versions.groupBy(*order, "valid_from").agg(F.max("v").alias("v"))
    in_time = Window.partitionBy(*order).orderBy(F.col("valid_from").asc_nulls_first())
    return single.select(
        *order,
        F.row_number().over(in_time).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(in_time).alias("is_current"),
        "v.status",
        "v.invoice_cents",
        "v.deleted",
        "v.created_at",
        "v.is_open",
    )
