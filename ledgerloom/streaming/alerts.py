"""Alerts for orders that nobody paid in time, from the order and payment streams.

A stream join with a watermark would drop whatever arrives later than the watermark allows. Both
streams are landed instead, batch by batch and reduced to what the alert needs, and orders are judged
once all available input is in: only those whose time was up at the latest transaction known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rows import not_true
from ..sources.schemas import simple_schema
from .merge import land_batches, read_batches
from .queries import Locations, read_stream

ORDER = "order_id long, customer_id long, created_at timestamp"


def unpaid_orders(spark: SparkSession, root: str, where: Locations, wait: str = "1 hour") -> DataFrame:
    """``order_id, customer_id, created_at`` of each order without a successful payment after ``wait``.

    Every run writes the alerts that no earlier run wrote, in a folder named after the latest
    transaction; a run repeated after a stop writes the same folder again. An order whose payment turns
    out to have been in time, although it was delivered after the alert, is not returned any more.
    """
    orders = (
        read_stream(spark, root, "store_orders")
        .where((F.col("deleted") == F.lit(False)) & not_true("test") & F.col("cancelled_at").isNull())
        .select(F.col("id").alias("order_id"), "customer_id", "created_at")
    )
    land_batches(orders, f"{where.target}/orders", f"{where.checkpoint}/orders", lambda batch: batch)

    paid = F.col("kind").isin("sale", "capture") & (F.col("status") == "success")
    payments = read_stream(spark, root, "store_transactions").select("order_id", "created_at", paid.alias("paid"))
    land_batches(
        payments,
        f"{where.target}/payments",
        f"{where.checkpoint}/payments",
        # One row per order and batch, so an order with very many attempts is never gathered.
        lambda batch: batch.groupBy("order_id").agg(
            F.min(F.when(F.col("paid"), F.col("created_at"))).alias("paid_at"), F.max("created_at").alias("latest")
        ),
    )
    landed = read_batches(
        spark, f"{where.target}/payments", simple_schema("order_id long, paid_at timestamp, latest timestamp")
    )
    first_paid = landed.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    latest = landed.agg(F.unix_micros(F.max("latest"))).first()[0]
    due = F.col("created_at") + F.expr(f"interval {wait}")
    in_time = first_paid.where("paid_at is not null")

    def unpaid(rows: DataFrame) -> DataFrame:
        kept = rows.join(in_time, "order_id", "left").where(F.col("paid_at").isNull() | (F.col("paid_at") > due))
        return kept.select("order_id", "customer_id", "created_at")

    alerts = f"{where.target}/alerts"
    if latest is not None:
        placed = read_batches(spark, f"{where.target}/orders", simple_schema(ORDER)).dropDuplicates(["order_id"])
        told = read_batches(spark, alerts, simple_schema(f"{ORDER}, upto long")).where(F.col("upto") != latest)
        new = unpaid(placed.where(F.unix_micros(due) <= latest)).join(told.select("order_id"), "order_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{alerts}/upto={latest}")
    return unpaid(read_batches(spark, alerts, simple_schema(ORDER)))
