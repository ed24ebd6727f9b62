"""Merge one record from two systems: for each field, the first non-NULL source wins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_precedence(df: DataFrame, fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each output field as the coalesce of its source columns, in precedence order.

    ``df`` is the result of a join of the two systems (any join type); the caller picks the
    join so that unmatched records of either side survive when they should.
    """
    return df.withColumns({out: F.coalesce(*[F.col(c) for c in cols]) for out, cols in fields.items()})
