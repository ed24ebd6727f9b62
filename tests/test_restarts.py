"""Refresh reruns and resumes, and stream restarts, leave results exactly as one clean run."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from builders import  table, utc
from ledgerloom import jobs
from ledgerloom.plans import refresh
from ledgerloom.sources.schemas import SCHEMAS


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small_root(data_dir):
    return str(data_dir / "sf0.001")


def _builders():
    return {
        name: (lambda f: lambda s, r, m: f(s, r, model=m))(getattr(jobs, name))
        for name in refresh.CURRENT_MARTS
    }


def test_refresh_rerun_and_resume(spark, small_root, scratch_dir):
    target = f"{scratch_dir}/wh"
    clean = {r["mart_name"]: r["row_count"] for r in refresh.refresh_marts(
        spark, small_root, target, run_id="first", builders=_builders(), model_factory=jobs.Model
    ).collect()}
    assert set(clean) == set(refresh.CURRENT_MARTS)

    # A run that stops half way, then is resumed under the same run id.
    stop_at = refresh.CURRENT_MARTS[5]
    failing = dict(_builders())

    def boom(s, r, m):
        raise RuntimeError("stopped")

    failing[stop_at] = boom
    with pytest.raises(RuntimeError):
        refresh.refresh_marts(spark, small_root, target, run_id="second", builders=failing, model_factory=jobs.Model)
    resumed = {r["mart_name"]: r["row_count"] for r in refresh.refresh_marts(
        spark, small_root, target, run_id="second", builders=_builders(), model_factory=jobs.Model
    ).collect()}
    assert resumed == clean
    written = spark.read.parquet(f"{target}/marts/orders_mart")
    assert _rows(written) == _rows(jobs.orders_mart(spark, small_root))


def test_refresh_puts_bundle_purchases_together_from_the_published_lines(spark, small_root, scratch_dir):
    read = {}

    def noted(name, build):
        def run(s, r, m):
            made = build(s, r, m)
            read[name] = {Path(f).parent.name for f in made.inputFiles()} | {Path(f).name for f in made.inputFiles()}
            return made

        return run

    builders = {name: noted(name, build) for name, build in _builders().items()}
    target = f"{scratch_dir}/lines"
    refresh.refresh_marts(
        spark, small_root, target, builders=builders, model_factory=jobs.Model,
        names=("order_lines_mart", "bundle_purchases_mart"),
    )
    raw = {f"{t}.parquet" for t in SCHEMAS}
    assert "order_lines_mart" in read["bundle_purchases_mart"] and not raw & read["bundle_purchases_mart"]
    written = spark.read.parquet(f"{target}/marts/bundle_purchases_mart")
    assert _rows(written.drop("component_skus")) == _rows(
        jobs.bundle_purchases_mart(spark, small_root).drop("component_skus")
    )


def _write_part(spark, folder, name, rows):
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_validation_rejects_a_file_with_another_schema(spark, small_root, scratch_dir):
    from ledgerloom.sources import SchemaMismatch
    from ledgerloom.sources.validation import validate_sources

    import os
    import shutil

    root = f"{scratch_dir}/raw_bad"
    os.makedirs(root)
    for name in SCHEMAS:
        if name != "distributors":
            shutil.copy(f"{small_root}/{name}.parquet", f"{root}/{name}.parquet")
    # A distributors table whose id column arrives as text.
    spark.createDataFrame([("1", 2)], "distributor_id string, sponsor_id long").coalesce(1).write.parquet(
        f"{root}/distributors.parquet"
    )
    with pytest.raises(SchemaMismatch):
        validate_sources(spark, root, f"{scratch_dir}/quarantine")


def test_validation_quarantines_orphans(spark, small_root, scratch_dir):
    from ledgerloom.sources.validation import validate_sources

    report, clean = validate_sources(spark, small_root, f"{scratch_dir}/quarantine")
    rows = {(r["table_name"], r["check_name"]): (r["rows_read"], r["rows_failed"]) for r in report.collect()}
    read, failed = rows[("orderlines", "orphan_line")]
    assert spark.read.parquet(f"{scratch_dir}/quarantine/orderlines").count() == failed
    assert clean["orderlines"].count() == read - failed
