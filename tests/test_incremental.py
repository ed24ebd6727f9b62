"""Marts brought up to date with the change feeds equal a rebuild from the current orders."""

from __future__ import annotations

import pytest

from ledgerloom import jobs
from ledgerloom.plans import incremental, refresh
from ledgerloom.sources.sinks import mart_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changed_marts_equal_a_full_rebuild(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    if not (data_dir / folder).exists():
        pytest.skip(f"{root} not present")
    report = {r["mart_name"]: r for r in jobs.incremental_refresh_all_marts(spark, root).collect()}
    assert set(report) == set(refresh.CURRENT_MARTS)
    model = jobs.Model(spark, root)
    src = model.src
    model.src.replace({
        "store_orders": incremental.current_rows(src.store_orders, src.store_order_changes, "store_orders"),
        "ordermaster": incremental.current_rows(src.ordermaster, src.ordermaster_changes, "ordermaster"),
    })
    base = f"{jobs._warehouse(spark)}/incremental/{jobs._root_key(root)}"
    wrong = []
    for mart, row in report.items():
        want = getattr(jobs, mart)(spark, root, model=model)
        before = spark.read.parquet(mart_path(f"{base}/before", "marts", mart))
        after = spark.read.parquet(mart_path(f"{base}/after", "marts", mart))
        counts = incremental._differences(after, want).first()
        changed = incremental._differences(before, after).first()
        if tuple(counts) != (0, 0) or tuple(changed) != (row["rows_added"], row["rows_removed"]):
            wrong.append((mart, tuple(counts), tuple(changed), row))
    assert wrong == []
    assert report["orders_mart"]["rows_added"] > 0 and report["promotions_mart"]["rows_added"] == 0
    # The same changes applied to the result alter nothing.
    touched = spark.read.parquet(f"{base}/changes/touched_orders")
    again = incremental.replace_orders(spark, f"{base}/after", f"{base}/changes", touched, f"{base}/again")
    assert all((r["rows_added"], r["rows_removed"]) == (0, 0) for r in again.collect())
