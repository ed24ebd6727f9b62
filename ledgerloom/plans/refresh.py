"""Full refresh of every current mart from the raw tables, in dependency order.

Each mart is written by full overwrite. Wide intermediate tables that several marts share
(the orders model, legacy lines and their kit allocation, bundle and product variants) are written
to a staging folder of the run and read back, which keeps each later plan short and lets a lost
executor recompute from the last written table instead of from the raw sources. Bundle purchases
are put together from the published order lines.

A run records each finished mart in a manifest folder named by its run id. Rerunning with a
new run id rebuilds everything; resuming with the same run id skips marts already recorded,
whose files the earlier attempt finished writing. Either way each mart holds exactly the rows
of one complete build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import path_exists, remove_own_folder, write_mart

SUBJECT = "marts"

# Current marts in the order they are built; later marts read earlier results.
CURRENT_MARTS = (
    "bundle_variants_mart",
    "product_variants_mart",
    "orders_mart",
    "processed_orders_mart",
    "order_lines_mart",
    "order_line_refunds_mart",
    "refunds_mart",
    "order_discounts_mart",
    "distributors_mart",
    "promotions_mart",
    "host_credits_mart",
    "bundle_purchases_mart",
)

# Shared intermediate tables written once per run and read back by the marts above and by each other.
STAGED = ("bundle_variants", "product_variants", "orders", "sale_lines", "kit_allocation", "refund_lines")

# The columns that marts read of a staged table, where they do not read all.
STAGED_COLUMNS = {
    "orders": (
        "order_source",
        "order_id",
        "order_number",
        "financial_status",
        "fulfillment_status",
        "order_invoice_amount_cents",
        "order_refund_amount_cents",
        "total_order_amount_cents",
        "created_at",
        "bonus_period",
        "buyer_status",
    ),
}


def refresh_marts(
    spark: SparkSession,
    root: str,
    target: str,
    *,
    run_id: str | None = None,
    builders=None,
    model_factory=None,
    names: tuple[str, ...] = CURRENT_MARTS,
) -> DataFrame:
    """Rebuild the current marts under ``target``; return ``(mart_name, row_count)``.

    ``builders`` maps a mart name to its job ``(spark, root, model) -> DataFrame``;
    ``model_factory(spark, root)`` gives the shared intermediate tables of one run;
    ``names`` are the marts to build.
    """
    run = run_id or uuid.uuid4().hex
    base = target.rstrip("/")
    model = model_factory(spark, root)
    stage = f"{base}/_stage/{run}"
    for name in STAGED:
        path = f"{stage}/{name}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            table = getattr(model, name).select(*STAGED_COLUMNS.get(name, "*"))
            table.write.mode("overwrite").parquet(path)
        model._memo[name] = spark.read.parquet(path)
    counts = []
    for mart in names:
        done = f"{base}/_runs/{run}/{mart}"
        path = f"{base}/{SUBJECT}/{mart}"
        if not path_exists(spark, f"{done}/_SUCCESS"):
            write_mart(builders[mart](spark, root, model), base, SUBJECT, mart)
            n = spark.read.parquet(path).count()
            spark.range(1).select(F.lit(mart).alias("mart_name"), F.lit(n).alias("row_count")).write.mode(
                "overwrite"
            ).json(done)
        if mart == "order_lines_mart":
            model.read_order_lines(spark.read.parquet(path))
        counts.append(spark.read.json(done).select("mart_name", F.col("row_count").cast("long")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    # The staged intermediates were written by this run and no mart reads them any more.
    remove_own_folder(spark, stage)
    return out
