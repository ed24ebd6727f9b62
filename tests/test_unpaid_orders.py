"""Alerts over several deliveries of made-up orders and payments."""

from __future__ import annotations

from builders import money, table, utc
from ledgerloom.streaming.alerts import unpaid_orders
from ledgerloom.streaming.queries import Locations


def _order(id_, hour, **more):
    return {"id": id_, "customer_id": id_ * 10, "created_at": utc(2024, 1, 1, hour), "deleted": False, "test": False} | more


def _payment(id_, order_id, hour, minute=0, status="success", kind="sale"):
    at = utc(2024, 1, 1, hour, minute)
    return {"id": id_, "order_id": order_id, "amount": money(5), "kind": kind, "status": status, "created_at": at}


def test_each_alert_is_written_once(spark, scratch_dir):
    root, where = f"{scratch_dir}/raw", Locations(f"{scratch_dir}/tables", f"{scratch_dir}/ck", "alerts")

    def deliver(orders, payments):
        for name, rows in (("store_orders", orders), ("store_transactions", payments)):
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        return run()

    def run():
        return sorted(r["order_id"] for r in unpaid_orders(spark, root, where).collect())

    def written():
        return sorted(r["order_id"] for r in spark.read.parquet(f"{where.target}/alerts").collect())

    # Paid after exactly an hour, too late, only by a failed attempt, never; and three that do not count.
    orders = [_order(i, 1) for i in (1, 2, 3, 4)] + [_order(9, 5)]
    orders += [_order(5, 1, test=True), _order(6, 1, deleted=True), _order(7, 1, cancelled_at=utc(2024, 1, 1, 2))]
    payments = [_payment(1, 1, 2), _payment(2, 2, 2, 1), _payment(3, 3, 1, 5, "failure"), _payment(4, 2, 5, 30)]
    assert deliver(orders, payments) == [2, 3, 4]
    assert run() == written() == [2, 3, 4]
    # Order 9 is due now. The payment of order 4 was in time but comes after its alert.
    assert deliver([_order(10, 8)], [_payment(5, 4, 1, 30, kind="capture"), _payment(6, 99, 8, 59)]) == [2, 3, 9]
    assert run() == [2, 3, 9] and written() == [2, 3, 4, 9]
