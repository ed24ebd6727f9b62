"""Splitting labelled documents into a part to learn from and a held-out part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` rows ``doc_id, y`` to learn from, drawn by hash; one per document.

    Rows whose label is neither 0 nor 1 are left out; of contradictory labels the larger counts.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    single = usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("y"))
    return single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
