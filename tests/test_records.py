"""People across systems, refund rates by month, mart checks, SQL views, retired tables, segments."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerloom import jobs
from ledgerloom.plans.identity import identity_groups


def _rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


def test_people_are_followed_over_any_number_of_links(spark):
    # Made-up people: a shared address, a stored id, and one that leads on from there.
    customers = spark.createDataFrame(
        [(1, " A@x.org"), (2, "a@X.org\t"), (3, None), (4, " "), (5, None)], "customer_id long, email string"
    )
    accounts = spark.createDataFrame(
        [(70, "a@x.org"), (71, "b@x.org"), (72, "B@x.org"), (73, "")], "distributor_id long, email_address string"
    )
    links = spark.createDataFrame([(3, 71), (2, 72), (4, 99), (5, None)], "customer_id long, distributor_id long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in identity_groups(spark, customers, accounts, links).collect()}
    one = ("legacy:70", 6)
    assert got == {
        **{("storefront", i): one for i in (1, 2, 3)},
        **{("legacy", i): one for i in (70, 71, 72)},
        ("storefront", 4): ("storefront:4", 1),
        ("storefront", 5): ("storefront:5", 1),
        ("legacy", 73): ("legacy:73", 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_refund_rates_add_up(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    months = jobs.refund_rate_by_month(spark, root).fillna("-", "sku").toPandas()
    assert not months.duplicated(["order_source", "month", "sku"]).any()
    units = ["units_sold", "units_refunded"]
    store = months[months.order_source == "storefront"].groupby("sku")[units].sum()
    store = {k: tuple(v) for k, v in store[store.units_sold > 0].iterrows()}
    product = jobs.refund_rate_by_product(spark, root).fillna("-", "sku").toPandas().set_index("sku")[units]
    assert Counter(map(str, store.items())) == Counter(str((k, tuple(v))) for k, v in product.iterrows())

    orders = jobs.orders_mart(spark, root).toPandas()
    sales = set(orders[orders.order_source == "legacy"].order_id)
    sold = jobs.legacy_order_lines_priced(spark, root).toPandas()
    back = jobs.legacy_line_refunds(spark, root).toPandas()
    legacy = months[months.order_source == "legacy"]
    assert legacy.units_sold.sum() == sold[sold.order_id.isin(sales)].quantity_ordered.sum()
    assert legacy.units_refunded.sum() == back[back.order_id.isin(sales)].quantity.sum()


def test_mart_checks_set_failing_rows_aside(spark, data_dir):
    report = jobs.mart_quality_checks(spark, f"{data_dir}/odd").collect()
    assert len(report) == 7 and all(0 <= r["rows_failed"] <= r["rows_checked"] for r in report)
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerloom/failed"
    for r in report:
        assert spark.read.parquet(f"{folder}/{r['mart_name']}/{r['check_name']}").count() == r["rows_failed"]


def test_mart_checks_read_published_bundle_purchases(spark, data_dir, monkeypatch):
    checked = {}
    monkeypatch.setattr(jobs.mart_checks, "check_marts", lambda tables, *_: checked.update(tables))
    jobs.mart_quality_checks(spark, f"{data_dir}/sf0.001")
    assert len(checked) == 8
    for name, table in checked.items():
        assert all(f"/ledgerloom/marts/{name}/" in file for file in table.inputFiles()), name


def test_intermediate_results_can_be_read_in_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r["view_name"]: r["row_count"] for r in jobs.intermediate_result_views(spark, root).collect()}
    assert len(counts) == 21
    for name in ("catalog_items", "legacy_distributors"):
        assert _rows(spark.sql(f"SELECT * FROM {name}")) == _rows(getattr(jobs, name)(spark, root))
        assert spark.table(name).count() == counts[name]


@pytest.mark.parametrize(
    ("retired", "current"),
    [
        ("retired_bundle_variants", "bundle_variants_mart"),
        ("retired_product_variants", "product_variants_mart"),
        ("retired_order_line_refunds", "order_line_refunds_mart"),
        ("retired_refunds", "refunds_mart"),
        ("retired_promotions", "promotions_mart"),
    ],
)
def test_retired_tables_hold_the_current_rows(spark, data_dir, retired, current):
    root = f"{data_dir}/sf0.001"
    old, new = getattr(jobs, retired)(spark, root), getattr(jobs, current)(spark, root)
    assert old.columns == new.columns and _rows(old) == _rows(new)


def test_retired_lines_belong_to_retired_orders(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    keys = ["order_source", "order_id"]
    orders = jobs.retired_orders_mart(spark, root)
    lines = jobs.retired_order_lines(spark, root)
    assert lines.join(orders, keys, "left_anti").count() == 0
    current = jobs.order_lines_mart(spark, root).select(*keys, "order_line_id")
    assert current.join(lines, [*keys, "order_line_id"], "left_anti").count() == 0
    assert jobs.retired_bundle_purchases(spark, root).join(orders, keys, "left_anti").count() == 0


def test_every_buyer_has_one_segment(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    segments = jobs.customer_segments(spark, root)
    assert segments.count() == segments.select("customer_id").distinct().count() > 0
    assert segments.where("segment is null").count() == 0
