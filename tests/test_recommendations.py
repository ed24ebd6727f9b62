"""Recommendations on made-up purchases, and their hit rate on orders that were left out."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.rows import live_rows, not_true
from ledgerloom.plans.recommendations import purchases, recommendations


def test_what_similar_buyers_bought_comes_first(spark):
    # Tea and cups go together; soap is bought most, but by others.
    rows = [(i, s) for i in range(60) for s in ("tea", "cup")] + [(i, "soap") for i in range(100, 180)]
    rows += [(500, "tea"), (501, "soap"), (502, "tea"), (502, "cup"), (502, "soap")]
    got = recommendations(spark.createDataFrame(rows, "customer_id long, sku string")).collect()
    best = {(r["customer_id"], r["rank"]): r["sku"] for r in got}
    assert best[500, 1] == "cup" and best[500, 2] == "soap" and (500, 3) not in best
    assert best[501, 1] == "tea" and not any(c == 502 for c, _ in best)
    assert len(best) == len(got) == 60 + 80 * 2 + 2 + 2
    assert recommendations(spark.createDataFrame([], "customer_id long, sku string")).collect() == []


def test_hit_rate_on_left_out_orders(spark, data_dir):
    """The latest order of each customer with several is left out; popularity alone is the yardstick."""
    root = f"{data_dir}/sf0.1"
    orders = live_rows(spark.read.parquet(f"{root}/store_orders.parquet")).where(not_true("test"))
    lines = spark.read.parquet(f"{root}/store_order_lines.parquet").where("sku is not null")
    own = Window.partitionBy("customer_id")
    latest = F.row_number().over(own.orderBy(F.desc("created_at"), F.desc("id"))) == 1
    marked = orders.where("customer_id is not null").select(
        "id", "customer_id", (latest & (F.count(F.lit(1)).over(own) > 1)).alias("out")
    )
    known = marked.where("not out")
    bought = purchases(known, lines).cache()
    wanted = lines.join(marked.where("out").withColumnRenamed("id", "order_id"), "order_id").cache()

    def hits(found):
        return wanted.join(found, ["customer_id", "sku"]).select("order_id").distinct().count()

    sold = lines.join(known.withColumnRenamed("id", "order_id"), "order_id").groupBy("sku").count()
    top = [r["sku"] for r in sold.orderBy(F.desc("count"), "sku").collect()]
    baskets = {r[0]: set(r[1]) for r in bought.groupBy("customer_id").agg(F.collect_set("sku")).collect()}
    popular = [(c, s) for c, basket in baskets.items() for s in [x for x in top if x not in basket][:10]]
    assert wanted.select("order_id").distinct().count() > 1000
    yardstick = hits(spark.createDataFrame(popular, "customer_id long, sku string"))
    assert hits(recommendations(bought)) >= 0.9 * yardstick
