"""Streaming jobs over the raw tables read as file streams.

Each job reads its tables with ``readStream`` (declared schemas), lands every micro-batch in a
folder of its own and, once the available input is consumed, returns the table put together from
them. Restarting from the same checkpoint neither loses nor repeats input; running again with no
new files leaves the table unchanged. Late rows count whatever their delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import CENTS, sum_cents, zero
from ..plans import legacy
from ..settings import DEFAULT, Settings
from ..sources.reader import table_path
from ..sources.schemas import SCHEMAS, simple_schema


def read_stream(spark: SparkSession, root: str, table: str, files_per_batch: int = 16) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    A table stored as a folder of parts is streamed from that folder; a table stored as one
    file is streamed from the root folder, filtered to that file name.
    """
    path = table_path(root, table)
    r = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(root)


class Locations:
    """Table and checkpoint folders of one streaming job."""

    def __init__(self, tables: str, checkpoints: str, name: str):
        self.target = f"{tables}/{name}/table"
        self.checkpoint = f"{checkpoints}/{name}"


TRANSACTION_COLUMNS = ["id", "order_id", "refund_id", "amount", "kind", "status", "gateway", "test", "created_at"]


def _order_events(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and transactions as one stream of order-keyed events."""
    base = {
        "order_id": "long", "src": "string", "updated_at": "timestamp", "synced_at": "timestamp",
        "deleted": "boolean", "line_id": "long", "line_subtotal": "decimal(38,2)", "txn_id": "long",
        "kind": "string", "status": "string", "amount": "decimal(18,2)",
    }

    def shape(df: DataFrame, **cols) -> DataFrame:
        return df.select(*[(cols[c] if c in cols else F.lit(None)).cast(t).alias(c) for c, t in base.items()])

    o = shape(
        read_stream(spark, root, "store_orders"),
        order_id=F.col("id"), src=F.lit("order"), updated_at=F.col("updated_at"),
        synced_at=F.col("synced_at"), deleted=F.col("deleted"),
    )
    ln = shape(
        read_stream(spark, root, "store_order_lines"),
        order_id=F.col("order_id"), src=F.lit("line"), line_id=F.col("id"),
        line_subtotal=(F.col("price") * F.col("quantity") - F.col("total_discount")) * 100,
    )
    t = shape(
        read_stream(spark, root, "store_transactions"),
        order_id=F.col("order_id"), src=F.lit("txn"), txn_id=F.col("id"), kind=F.col("kind"),
        status=F.col("status"), amount=F.col("amount"),
    )
    return o.unionByName(ln).unionByName(t)


ORDER_TOTALS_SCHEMA = simple_schema(
    "order_id long, updated_at timestamp, order_invoice_amount_cents decimal(38,2), "
    "order_refund_amount_cents decimal(38,2), total_order_amount_cents decimal(38,2), "
    "subtotal_amount_cents decimal(38,2)"
)


LEGACY_NETTED_SCHEMA = simple_schema(
    "order_number long, order_source int, financial_status string, "
    "refund_invoice_cents decimal(38,2), total_order_amount_cents decimal(38,2)"
)
