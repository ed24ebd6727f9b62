"""How long orders take: waiting to be shipped, and until they are refunded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_orders_by_day(versions: DataFrame) -> DataFrame:
    """``order_source, day, open_orders, oldest_created_on`` for every day from the first order on.

    ``versions`` are order versions with ``created_at`` and ``is_open``. An order counts on a day if it was
    created before the day's end and the version that held then was open; a version that starts at
    midnight belongs to the new day. The last day is that of the latest version of the system.

    Versions become a start and an end per creation date, so all that is ordered or spread over days
    is as large as the square of the number of days, whatever the number of orders.
    """
    created = F.first("created_at").over(Window.partitionBy("order_source", "order_id").orderBy("version"))
    held = versions.withColumn("created_on", F.to_date(created)).select(
        "order_source",
        "created_on",
        "is_open",
        F.to_date("valid_from").alias("changed_on"),
        F.when(F.col("version") == 1, F.col("created_on"))
        .otherwise(F.greatest(F.to_date("valid_from"), "created_on"))
        .alias("start"),
        F.to_date("valid_to").alias("end"),
        F.col("valid_to").isNull().alias("current"),
    )
    span = held.groupBy("order_source").agg(
        F.min("created_on").alias("first_day"), F.max(F.coalesce("changed_on", "created_on")).alias("last_day")
    )
    # Each system's first and last day: one row per system.
    span = F.broadcast(span)
    days = span.select("order_source", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    runs = (
        held.where("is_open")
        .groupBy("order_source", "created_on", "start", "current", "end")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(span, "order_source")
        .withColumn("stop", F.when(F.col("current"), F.date_add("last_day", 1)).otherwise(F.col("end")))
        .where("start < stop")
    )
    edges = runs.select(
        "order_source",
        "created_on",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("day"), F.col("n").alias("change")),
                F.struct(F.col("stop").alias("day"), (-F.col("n")).alias("change")),
            )
        ).alias("e"),
    )
    cohort = Window.partitionBy("order_source", "created_on").orderBy("day")
    waiting = (
        edges.groupBy("order_source", "created_on", "e.day")
        .agg(F.sum("e.change").alias("change"))
        .select(
            "order_source",
            "created_on",
            "day",
            F.sum("change").over(cohort).alias("n"),
            F.lead("day").over(cohort).alias("until"),
        )
        .where("n > 0")
    )
    each_day = waiting.select(
        "order_source", "created_on", "n", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day")
    )
    counted = each_day.groupBy("order_source", "day").agg(
        F.sum("n").alias("open_orders"), F.min("created_on").alias("oldest_created_on")
    )
    return days.join(counted, ["order_source", "day"], "left").select(
        "order_source", "day", F.coalesce("open_orders", F.lit(0)).cast("long").alias("open_orders"), "oldest_created_on"
    )


def refund_curve(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of orders refunded within so many days, by ``distributor_status``.

    ``orders`` has ``order_id, created_at, distributor_status``. Orders without a refund are observed until
    the latest transaction and leave the orders at risk then (a product-limit estimate), so recent
    orders count only for as long as they could have been refunded.
    """
    refunded = (
        transactions.where("kind = 'refund' and status = 'success'")
        .groupBy("order_id")
        .agg(F.min("created_at").alias("refunded_at"))
    )
    observed_until = transactions.select(F.max("created_at")).scalar()
    until = F.unix_micros(F.coalesce("refunded_at", observed_until)) - F.unix_micros("created_at")
    day = F.greatest(F.floor(until / F.lit(86_400_000_000)), F.lit(0)).cast("int")
    durations = (
        orders.join(refunded, "order_id", "left")
        .groupBy("distributor_status", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count("refunded_at").alias("refunded"))
    )
    # One row per status and day from here on.
    later = Window.partitionBy("distributor_status").orderBy(F.desc("day"))
    so_far = Window.partitionBy("distributor_status").orderBy("day")
    at_risk = durations.withColumn("at_risk", F.sum("orders").over(later)).where("refunded > 0")
    # Logarithms add up where a product is wanted; once all are refunded, nothing is left.
    kept = F.sum(F.when(F.col("refunded") < F.col("at_risk"), F.log1p(-F.col("refunded") / F.col("at_risk")))).over(so_far)
    everyone = F.max(F.col("refunded") == F.col("at_risk")).over(so_far)
    share = F.when(everyone, F.lit(1.0)).otherwise(-F.expm1(kept))
    return at_risk.select("distributor_status", "day", "at_risk", "refunded", share.alias("refunded_share"))
