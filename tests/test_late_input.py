"""Input that arrives late, is nearly empty or hard to read: nothing of it may get lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import table
from ledgerloom.functions.columns import trimmed_long
from ledgerloom.operators.rows import drop_mirrored


def test_long_ids_survive(spark):
    df = spark.createDataFrame([(" 9000000000000000001 ",), ("000000000000000000012",), ("99999999999999999999",), ("x",)], "t string")
    assert [r[0] for r in df.select(trimmed_long("t")).collect()] == [9000000000000000001, 12, None, None]


def test_a_later_file_is_read(spark, data_dir, scratch_dir):
    from ledgerloom import jobs

    source = spark.read.parquet(f"{data_dir}/sf0.001/store_transactions.parquet")
    folder = f"{scratch_dir}/store_transactions.parquet"
    source.dropDuplicates(["id"]).write.parquet(folder)
    assert jobs.duplicate_transaction_report(spark, scratch_dir).count() == 0
    source.limit(1).write.mode("append").parquet(folder)
    assert jobs.duplicate_transaction_report(spark, scratch_dir).count() == 1


def test_empty_references_do_not_enter_the_join(spark):
    orders = spark.createDataFrame([(1,), (2,)], "id long")
    refs = spark.createDataFrame([("",)] * 50 + [("2",)] * 3 + [(None,)], "r string")
    assert [r[0] for r in drop_mirrored(orders, "id", refs, "r").collect()] == [1]


def test_a_published_table_is_written_once(spark, data_dir):
    from ledgerloom import jobs

    root = f"{data_dir}/sf0.001"
    first = jobs.promotions_mart(spark, root).count()
    again = jobs.promotions_mart(spark, root)
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerloom/marts/promotions_mart"
    assert spark.read.parquet(folder).count() == again.count() == first > 0
    assert again.select(F.input_file_name()).first()[0].find("promotions_mart") > 0
