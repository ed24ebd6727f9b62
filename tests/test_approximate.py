"""Approximate and learned reports checked against exact computations on the sample data."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.functions.columns import utc_month
from ledgerloom.plans.analytics import frequent_values
from ledgerloom.sources import Sources


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_distinct_buyers_within_five_percent(spark, root):
    est = {r["month"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers_by_month(spark, root).collect()}
    o = Sources(spark, root).store_orders.where(
        (F.col("deleted") == F.lit(False))
        & (F.coalesce("test", F.lit(False)) == F.lit(False))
        & F.col("customer_id").isNotNull()
    )
    exact = {
        r["m"]: r["n"]
        for r in o.groupBy(utc_month("created_at").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)


def test_quantiles_within_one_percent_of_rank(spark, root):
    q = {r["order_source"]: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    orders = jobs.orders_mart(spark, root)
    for src, r in q.items():
        vals = sorted(x[0] for x in orders.where(F.col("order_source") == src).select("total_order_amount_cents").collect())
        n = len(vals)
        assert r["orders"] == n
        for name, p in (("p50_cents", 0.5), ("p90_cents", 0.9), ("p99_cents", 0.99)):
            want = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * n, (src, name)


def test_heavy_hitters_bounds(spark, root):
    lines = Sources(spark, root).store_order_lines
    n = lines.count()
    exact = Counter(r["sku"] for r in lines.select("sku").collect() if r["sku"] is not None)
    got = {r["sku"]: r["estimated_lines"] for r in jobs.heavy_hitter_skus(spark, root).collect()}
    for sku, c in exact.items():
        if c >= 0.01 * n:
            assert sku in got
    for sku, e in got.items():
        assert exact[sku] >= 0.009 * n
        assert abs(e - exact[sku]) <= 0.001 * n


def test_heavy_hitters_with_a_small_summary(spark):
    # Made-up skewed values: one value on a third of the rows, many rare ones.
    rows = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "sku string").repartition(4)
    got = {r["sku"]: r["estimated_lines"] for r in frequent_values(df, "sku", 0.05).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 9000 / 2100


def test_refund_model_is_calibrated(spark, root):
    scores = jobs.refund_likelihood_model(spark, root)
    m = jobs.Model(spark, root)
    store = m.orders.where(F.col("order_source") == "storefront")
    assert scores.count() == store.count()
    assert scores.join(store, "order_id", "left_anti").count() == 0
    stats = scores.agg(F.avg("refund_probability"), F.min("refund_probability"), F.max("refund_probability"), F.count(F.when(F.col("refund_probability").isNull(), 1))).first()
    share = m.store_totals.join(store.select("order_id"), "order_id").agg(F.avg(F.col("has_refund").cast("double"))).first()[0]
    assert abs(stats[0] - share) <= 0.02
    assert 0.0 <= stats[1] and stats[2] <= 1.0 and stats[3] == 0


def test_forecast_continues_each_history(spark, root):
    f = jobs.monthly_sales_forecast(spark, root).collect()
    assert sorted(Counter(r["order_source"] for r in f).values()) == [3, 3]
    assert all(r["lower_cents"] <= r["forecast_net_cents"] <= r["upper_cents"] for r in f)
