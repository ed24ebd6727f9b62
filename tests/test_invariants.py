"""Laws the published tables must satisfy on the sample data, and the shape of their plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_orders_unique_per_system(spark, root):
    o = jobs.orders_mart(spark, root)
    dup = o.groupBy("order_source", "order_id").count().where("count > 1").count()
    assert dup == 0


def test_net_is_invoice_minus_refund(spark, root):
    o = jobs.orders_mart(spark, root)
    bad = o.where(
        F.col("total_order_amount_cents")
        != F.col("order_invoice_amount_cents") - F.col("order_refund_amount_cents")
    ).count()
    assert bad == 0


def test_every_line_has_an_order(spark, root):
    lines = jobs.order_lines_mart(spark, root)
    orders = jobs.orders_mart(spark, root)
    assert lines.join(orders, ["order_source", "order_id"], "left_anti").count() == 0


def test_storefront_lines_keep_their_variant_and_position(spark, root):
    lines = jobs.order_lines_mart(spark, root).where("order_source = 'storefront'")
    raw = spark.read.parquet(f"{root}/store_order_lines.parquet").select(
        F.col("id").alias("order_line_id"), "variant_id", "product_id", F.col("index").alias("line_position")
    )
    keys = ["order_line_id", "variant_id", "product_id", "line_position"]
    assert lines.select(keys).exceptAll(raw).count() == 0
    assert lines.where("catalog_id is not null and catalog_type is not null").count() > 0


def test_processed_is_subset_without_cancelled(spark, root):
    p = jobs.processed_orders_mart(spark, root)
    o = jobs.orders_mart(spark, root)
    assert p.join(o, ["order_source", "order_id"], "left_anti").count() == 0
    assert p.where(F.col("fulfillment_status").isin("cancelled", "unfulfilled")).count() == 0


def test_single_kits_allocate_back_to_their_price(spark, root):
    """With one header and every component priced, allocations add up within rounding.

    A header that carries no revenue has none to share: its components get exactly 0.
    """
    m = jobs.Model(spark, root)
    a = m.kit_allocation
    comps = a.where(~F.col("is_header"))
    groups = comps.groupBy("order_number", "header_sku", "promo_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("allocated_revenue_cents").alias("alloc"),
        F.max("header_total_cents").alias("h"),
        F.min("denominator_cents").alias("d"),
        F.count("weight_cents").alias("priced"),
        F.count_distinct("header_line_id").alias("headers"),
    )
    single = groups.where("headers = 1 AND priced = n AND d > 0")
    free = F.col("header_sku") == m.settings.zero_priced_header
    assert single.where(free).count() > 0 and single.where(~free).count() > 0
    expected = F.when(free, F.lit(0)).otherwise(F.col("h"))
    allowed = F.when(free, F.lit(0)).otherwise(F.col("n") * 0.005)
    assert single.where(F.abs(F.col("alloc") - expected) > allowed).count() == 0


def test_legacy_net_law(spark, root):
    r = jobs.monthly_net_revenue_by_status(spark, root)
    assert r.where(F.col("net_cents") != F.col("invoice_cents") - F.col("refund_cents")).count() == 0


def test_cohort_month_zero_is_whole_cohort(spark, root):
    r = jobs.customer_cohort_retention(spark, root)
    assert r.where((F.col("months_since") == 0) & (F.col("active_customers") != F.col("cohort_size"))).count() == 0


def test_result_does_not_depend_on_partition_count(spark, root):
    def rows():
        return Counter(tuple(r) for r in jobs.orders_mart(spark, root).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


BATCH_JOBS = [
    "orders_mart",
    "order_lines_mart",
    "storefront_order_lines",
    "legacy_bundle_allocation",
    "bundle_purchases_mart",
    "host_credits_mart",
    "product_sales_by_month",
    "customer_cohort_retention",
    "sku_copurchase_pairs",
    "distributor_monthly_volume",
    "discount_code_usage",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_python_or_global_window(spark, root, name):
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    # No window function runs over a single partition holding all rows.
    assert not ("Window [" in plan and "Exchange SinglePartition" in plan)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sku_shuffles_of_lines(node) -> list[str]:
    """Hash exchanges keyed on a SKU column whose input scans a line table."""
    found = []
    if node.nodeName() == "Exchange":
        text = node.simpleString(400)
        below = node.toString()
        keyed_by_sku = "hashpartitioning(item_code#" in text or "hashpartitioning(sku#" in text
        if keyed_by_sku and ("orderlines.parquet" in below or "store_order_lines.parquet" in below):
            found.append(text)
    children = node.children().iterator()
    while children.hasNext():
        found += _sku_shuffles_of_lines(children.next())
    return found


def test_filters_and_column_pruning_reach_the_scans(spark, root):
    plan = _plan(jobs.storefront_orders(spark, root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    txn = next(s for s in scans if "store_transactions" in s)
    assert "EqualTo(status,success)" in txn
    assert "gateway" not in txn.split("ReadSchema:")[1] and "currency" not in txn.split("ReadSchema:")[1]
    orders = next(s for s in scans if "store_orders" in s)
    assert "deleted" in orders.split("PushedFilters:")[1]


@pytest.mark.parametrize("name", ["legacy_bundle_allocation", "storefront_order_lines", "unmatched_sku_lines"])
def test_lines_are_never_shuffled_by_sku(spark, root, name):
    """Catalog lookups are broadcast by their fixed size, even with automatic broadcast off."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan_root = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not _sku_shuffles_of_lines(plan_root)
