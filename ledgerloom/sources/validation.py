"""Validation of the raw tables: declared schemas, orphaned references and quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import DEFAULT, Settings
from .reader import Sources


@dataclass(frozen=True)
class Check:
    table: str
    name: str


CHECKS = (
    Check("orderlines", "orphan_line"),
    Check("ordermaster", "orphan_refund"),
    Check("store_order_lines", "orphan_line"),
    Check("store_transactions", "orphan_transaction"),
)


def _flagged(src: Sources, check: Check, settings: Settings) -> DataFrame:
    """The table with a boolean ``_failed`` column for its check (deleted flags ignored)."""
    if check.table == "orderlines":
        keys = src.ordermaster.select(F.col("order_number").alias("_k")).distinct()
        t = src.orderlines
        j = t.join(keys.withColumn("_hit", F.lit(True)), t["order_number"] == keys["_k"], "left")
    elif check.table == "ordermaster":
        om = src.ordermaster
        keys = (
            om.where(F.col("order_source") != settings.refund_source)
            .select(F.col("order_number").alias("_k"))
            .distinct()
        )
        j = om.join(keys.withColumn("_hit", F.lit(True)), om["original_order"] == keys["_k"], "left")
        is_refund = F.col("order_source") == settings.refund_source
        return j.withColumn("_failed", is_refund & F.col("_hit").isNull()).drop("_k", "_hit")
    else:
        keys = src.store_orders.select(F.col("id").alias("_k")).distinct()
        t = src.table(check.table)
        j = t.join(keys.withColumn("_hit", F.lit(True)), t["order_id"] == keys["_k"], "left")
    return j.withColumn("_failed", F.col("_hit").isNull()).drop("_k", "_hit")


def validate_sources(
    spark: SparkSession, root: str, quarantine: str, settings: Settings = DEFAULT
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Check every raw table against its declared schema, then count and set aside orphans.

    A file whose schema differs from the declaration raises ``SchemaMismatch`` before any row
    is read. Failing rows of each check are written (full overwrite) to
    ``quarantine/<table>``; the returned clean tables hold the other rows unchanged. The report
    has one row per check with the rows read (repeats counted) and the rows that failed.
    """
    src = Sources(spark, root, validate=True)
    for name in src.names:
        src.table(name)
    report = []
    clean: dict[str, DataFrame] = {}
    for check in CHECKS:
        flagged = _flagged(src, check, settings)
        target = f"{quarantine.rstrip('/')}/{check.table}"
        flagged.where(F.col("_failed")).drop("_failed").write.mode("overwrite").parquet(target)
        failed = spark.read.parquet(target)
        report.append(
            src.table(check.table)
            .agg(F.count(F.lit(1)).alias("rows_read"))
            .select(
                F.lit(check.table).alias("table_name"),
                F.lit(check.name).alias("check_name"),
                "rows_read",
                failed.select(F.count(F.lit(1))).scalar().alias("rows_failed"),
            )
        )
        clean[check.table] = flagged.where(~F.col("_failed")).drop("_failed")
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out, clean
