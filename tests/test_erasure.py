"""Personal data of deleted customers; all people are made up for the tests."""

from __future__ import annotations

import pyarrow.parquet as pq
from builders import header, money, table

from ledgerloom import jobs
from ledgerloom.plans.erasure import PERSONAL, cleaned, erased_records, mark_erased
from ledgerloom.sources.schemas import CHANGE_FEEDS, SCHEMAS


def _customer(id_, deleted, legacy_id=None):
    fields = [("LegacyID", legacy_id)] if legacy_id else []
    return {"id": id_, "deleted": deleted, "email": f"c{id_}@example.org", "metafields": fields, "tags": ["vip"]}


def _tables(spark):
    refund = (7, None, None, "Ann was unhappy", True, [(1, 1, "return", money(5), money(0))])
    order = {"browser_ip": "192.0.2.1", "shipping_address_zip": "12345", "tags": ["party"], "refunds": [refund]}
    paid = {"email_address": "a@example.org", "total_invoice": money(9)}
    headers = [header(i, distributor_id=100 + i, **paid) for i in range(5)]
    rows = {
        "store_customers": [
            _customer(1, True, " 101 "), _customer(2, False, "102"), _customer(3, None, "103"),
            _customer(4, True, "102"), _customer(5, True, "x7"), _customer(None, True), _customer(1, True, "101"),
        ],
        "store_orders": [{"id": 10 + i, "customer_id": c, **order} for i, c in enumerate([1, 2, 3, 4, None])],
        "distributors": [{"distributor_id": 100 + i, "distributor_name": "Ann"} for i in range(5)],
        "ordermaster": [*headers, headers[1], header(9)],
    }
    made = {name: table(spark, name, r) for name, r in rows.items()}
    return made | {"store_order_changes": made["store_orders"].limit(0), "ordermaster_changes": made["ordermaster"]}


def test_only_records_of_deleted_customers_are_emptied(spark):
    tables = _tables(spark)
    marked = mark_erased(tables)
    records = sorted(map(tuple, erased_records(marked).collect()), key=str)
    assert records == sorted([
        ("store_customers", 1, 2), ("store_customers", 4, 1), ("store_customers", 5, 1), ("store_customers", None, 1),
        ("store_orders", 10, 1), ("store_orders", 13, 1), ("distributors", 101, 1), ("ordermaster", 1, 2),
        ("ordermaster_changes", 1, 2),
    ], key=str)
    clean = {name: cleaned(marked[name], columns) for name, (_, _, columns) in PERSONAL.items()}
    orders = {r["id"]: r for r in clean["store_orders"].collect()}
    assert orders[10]["browser_ip"] is None and orders[10]["shipping_address_zip"] is None
    assert orders[10]["tags"] == ["party"] and orders[10]["refunds"][0]["note"] is None
    assert orders[10]["refunds"][0]["refund_line_items"][0]["subtotal"] == money(5)
    assert orders[14]["browser_ip"] == orders[11]["browser_ip"] == "192.0.2.1"
    assert orders[11]["refunds"][0]["note"] == "Ann was unhappy"
    people = {r["id"]: r for r in clean["store_customers"].collect()}
    assert people[1]["email"] is None and people[1]["tags"] == [] and people[3]["tags"] == ["vip"]
    assert people[1]["metafields"][0]["value"].strip() == "101"
    again = mark_erased(clean)
    for name, (_, _, columns) in PERSONAL.items():
        assert clean[name].schema.simpleString() == tables[name].schema.simpleString()
        twice = cleaned(again[name], columns)
        assert sorted(map(str, twice.collect())) == sorted(map(str, clean[name].collect()))


def test_written_copies_hold_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = jobs.erase_deleted_customers(spark, root)
    copies = f"{spark.conf.get('spark.sql.warehouse.dir')}/ledgerloom/erased/{jobs._root_key(root)}"
    for name, (_, _, columns) in PERSONAL.items():
        raw = spark.read.parquet(f"{root}/{name}.parquet")
        copy = spark.read.parquet(f"{copies}/{name}.parquet")
        assert set((SCHEMAS | CHANGE_FEEDS)[name].names) == set(pq.read_schema(f"{root}/{name}.parquet").names)
        kept = [c for c in raw.columns if c not in columns]
        assert raw.select(kept).exceptAll(copy.select(kept)).isEmpty() and raw.count() == copy.count()
    again = jobs.erase_deleted_customers(spark, copies)
    assert sorted(map(str, again.collect())) == sorted(map(str, report.collect())) != []
