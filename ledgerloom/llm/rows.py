"""Running a plain Python function over one text column, Arrow batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that are held as Python objects at a time.
SLICE = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE``."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            yield batch.slice(at, SLICE)


def replace_column(df: DataFrame, column: str, function: Callable, fields: str) -> DataFrame:
    """``df`` with ``column`` replaced by the columns ``fields`` that ``function`` computes.

    ``function`` takes one value (None for NULL) and returns a tuple, one item per field of the
    DDL string ``fields``. All other columns pass through untouched.
    """
    kept = [c for c in df.columns if c != column]
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = zip(*map(function, part.column(column).to_pylist()), strict=True)
            types = arrow.types[len(kept) :]
            arrays = [pa.array(v, t) for v, t in zip(made, types, strict=True)]
            old = [part.column(c).cast(t) for c, t in zip(kept, arrow.types, strict=False)]
            yield pa.RecordBatch.from_arrays(old + arrays, schema=arrow)

    return df.mapInArrow(work, schema)
