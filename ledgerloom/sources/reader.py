"""Scans of the raw source tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import CHANGE_FEEDS, SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file does not carry the columns and types its table declares."""


def table_path(root: str, table: str) -> str:
    """Location of one raw table: ``<root>/<table>.parquet`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def _simple(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Compare the file footer with the declared schema; raise ``SchemaMismatch`` if they differ.

    Only the footer is read, so the check costs one small file read whatever the table size.
    """
    found = _simple(spark.read.parquet(path).schema)
    wanted = _simple(declared)
    missing = sorted(set(wanted) - set(found))
    wrong = sorted(c for c in wanted if c in found and found[c] != wanted[c])
    if missing or wrong:
        detail = [f"missing {missing}"] if missing else []
        detail += [f"{c}: file {found[c]}, declared {wanted[c]}" for c in wrong]
        raise SchemaMismatch(f"{path}: " + "; ".join(detail))


def read_source(
    spark: SparkSession, root: str, table: str, *, validate: bool = False
) -> DataFrame:
    """Scan one raw table with its declared schema.

    Reading with an explicit schema skips inference and gives Catalyst exact types, so column
    pruning and filter pushdown reach the Parquet scan. ``validate`` first checks the footer.
    """
    schema = SCHEMAS.get(table) or CHANGE_FEEDS[table]
    path = table_path(root, table)
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Sources:
    """Lazily opened raw tables under one root folder; each table is scanned by name."""

    def __init__(self, spark: SparkSession, root: str, *, validate: bool = False):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._scans: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        # A DataFrame is an immutable plan, so one scan per table serves every use in a run.
        if name not in self._scans:
            self._scans[name] = read_source(self.spark, self.root, name, validate=self.validate)
        return self._scans[name]

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Use ``tables`` in place of the raw tables of the same names."""
        self._scans.update(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in CHANGE_FEEDS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)
