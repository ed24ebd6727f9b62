"""Build small raw tables for tests from partial rows; absent columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def header(order_number, **kw) -> dict:
    """A live legacy sale header with zero money unless given."""
    row = {
        "order_number": order_number,
        "order_source": 901,
        "order_status": 5,
        "bonus_period": 202101,
        "entry_date": dt.date(2021, 1, 5),
        "entry_time": 10000000,
        "total_invoice": money(0),
        "price_1": money(0),
        "price_2": money(0),
        "sales_tax": money(0),
        "discount_amount": money(0),
        "freight_amount": money(0),
        "last_update_time": dt.datetime(2021, 1, 5),
        "deleted": False,
    }
    row.update(kw)
    return row


def line(id_, order_number, order_line, item_code, price_1, **kw) -> dict:
    row = {
        "id": id_,
        "order_number": order_number,
        "order_line": order_line,
        "kit_line": 0,
        "item_code": item_code,
        "item_name_1": f"ITEM {item_code}",
        "flag_2": "",
        "promo_id": None,
        "quantity_ordered": 1,
        "quantity_returned": 0,
        "sales_price": money(price_1),
        "price_1": money(price_1),
        "last_update_time": dt.datetime(2021, 1, 5),
        "deleted": False,
    }
    row.update(kw)
    return row
