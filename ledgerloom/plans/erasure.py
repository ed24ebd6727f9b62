"""Erasing the personal data of deleted customers from every table that repeats it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import kv_lookup, trimmed_long

_ORDER = (
    "shipping_address_name", "shipping_address_address_1", "shipping_address_city", "shipping_address_province_code",
    "shipping_address_zip", "shipping_address_latitude", "shipping_address_longitude", "browser_ip", "note",
    "note_attributes", "user_agent", "refunds",
)
_HEADER = (
    "email_address", "ship_to_name", "ship_to_addr_1", "ship_to_city", "ship_to_state", "ship_to_zip", "ship_to_country"
)

#: Per table: the key of a record, the column that names its customer or legacy account, personal columns.
PERSONAL = {
    "store_customers": ("id", None, ("email", "first_name", "last_name", "phone", "note", "tags", "addresses")),
    "store_orders": ("id", "customer_id", _ORDER),
    "store_order_changes": ("id", "customer_id", _ORDER),
    "distributors": ("distributor_id", "distributor_id", ("distributor_name", "email_address")),
    "ordermaster": ("order_number", "distributor_id", _HEADER),
    "ordermaster_changes": ("order_number", "distributor_id", _HEADER),
}


def _emptied(df: DataFrame, column: str) -> Column:
    """``column`` without its personal content, in its own type."""
    kind = df.schema[column].dataType
    if column == "refunds":  # amounts stay, only what was written about them goes
        return F.transform(column, lambda r: r.withField("note", F.lit(None).cast("string")))
    if kind.typeName() == "array":
        return F.slice(column, 1, 0)
    return F.lit(None).cast(kind)


def deleted_accounts(customers: DataFrame) -> DataFrame:
    """``distributor_id`` of legacy accounts that only deleted customers name as theirs."""
    named = customers.select(
        trimmed_long(kv_lookup("metafields", "LegacyID")).alias("distributor_id"),
        F.coalesce("deleted", F.lit(False)).alias("deleted"),
    )
    owners = named.where("distributor_id is not null").groupBy("distributor_id")
    return owners.agg(F.every("deleted").alias("all_deleted")).where("all_deleted").select("distributor_id")


def mark_erased(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table of ``PERSONAL`` with a column ``_erase``: whether a row is about a deleted customer.

    Orders without a customer, and customers and accounts without an id, belong to nobody else's record.
    """
    customers = tables["store_customers"]
    gone = customers.where("deleted and id is not null")
    owners = {
        "customer_id": gone.select(F.col("id").alias("customer_id")).distinct(),
        "distributor_id": deleted_accounts(customers),
    }
    marked = {}
    for name, (_, owner, _) in PERSONAL.items():
        if owner is None:
            marked[name] = tables[name].withColumn("_erase", F.coalesce("deleted", F.lit(False)))
            continue
        owned = owners[owner].select(F.col(owner).alias("_owner"))
        joined = tables[name].join(owned, F.col(owner) == F.col("_owner"), "left")
        marked[name] = joined.withColumn("_erase", F.col("_owner").isNotNull()).drop("_owner")
    return marked


def cleaned(marked: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The table with ``columns`` emptied in the marked rows and every other value as it was."""
    return marked.withColumns(
        {c: F.when(F.col("_erase"), _emptied(marked, c)).otherwise(F.col(c)) for c in columns}
    ).drop("_erase")


def erased_records(marked: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_id, row_count`` of the records about deleted customers."""
    counts = [
        marked[name].where("_erase").groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "record_id", "row_count")
        for name, (key, _, _) in PERSONAL.items()
    ]
    return reduce(DataFrame.unionByName, counts)
