"""Row-level table operators: live-row filters, labelled unions, mirror removal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def live_rows(df: DataFrame, flag: str = "deleted") -> DataFrame:
    """Rows whose delete flag is exactly false; a NULL flag counts as deleted."""
    return df.where(F.col(flag) == F.lit(False))


def not_true(c: str) -> F.Column:
    """Predicate: the boolean column is false or NULL."""
    return F.coalesce(F.col(c), F.lit(False)) == F.lit(False)


def union_sources(parts: Mapping[str, DataFrame], label: str = "order_source") -> DataFrame:
    """Union-all by column name, NULL-filling columns a part lacks, with a literal origin label.

    The label is a literal per part, so it never depends on relation names.
    """
    out: DataFrame | None = None
    for name, df in parts.items():
        tagged = df.withColumn(label, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one part")
    return out


def drop_mirrored(
    df: DataFrame, key: str, references: DataFrame, ref_col: str, *, null_aware: bool = False
) -> DataFrame:
    """Remove rows of ``df`` whose ``key`` (as text) is named by ``references.ref_col``.

    A plain anti join: a NULL or empty reference mirrors nothing. References are made distinct
    first, so that a value named by very many rows is one row of the join. With ``null_aware`` the SQL
    ``NOT IN`` rule applies instead, where a single NULL reference removes every row.
    """
    refs = references.select(F.col(ref_col).alias("_ref"))
    keyed = df.withColumn("_key_text", F.col(key).cast("string"))
    kept = keyed.join(
        refs.where(F.col("_ref") != "").distinct(), keyed["_key_text"] == refs["_ref"], "left_anti"
    ).drop("_key_text")
    if not null_aware:
        return kept
    # One scalar subquery: does any reference hold NULL?
    any_null = refs.where(F.col("_ref").isNull()).select((F.count(F.lit(1)) > 0)).scalar()
    return kept.where(~any_null)
