"""Looking up values for the entries of many texts without moving every entry.

A table of values per word, or per pair of tokens, grows with the corpus and is never broadcast. Texts
are cut into blocks instead: all different keys of a block are asked for once, the answers are joined
in, and they meet the rows of their block again. What moves is one row per block and key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .rows import slices


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers below 2**32 in few bytes: equal places of all numbers lie together."""
    places = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(places.T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    places = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(places.T).view("<u4").ravel().astype(np.int64)


def in_blocks(rows: DataFrame, encode: Callable, schema: str, *, bound: int = 1 << 24) -> DataFrame:
    """``encode(batches)`` applied to blocks of ``rows``, with the block's number in front.

    A block ends when its ``text`` (binary) columns hold ``bound`` bytes or more together. ``encode``
    takes the block's Arrow batches and returns one dictionary of columns, as the DDL ``schema`` names
    them; columns shorter than the longest one are filled up with NULLs.
    """
    made = StructType.fromDDL(f"block long, {schema}")
    arrow = to_arrow_schema(made)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, size = [], 0
        for part in slices(batches):
            held.append(part)
            size += part.column("text").nbytes
            if size >= bound:
                yield held
                held, size = [], 0
        if held:
            yield held

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, held in enumerate(cut(batches)):
            columns = encode(held)
            length = max(map(len, columns.values()))
            columns["block"] = np.full(length, first + number)
            arrays = []
            for field in arrow:
                array = pa.array(columns[field.name], field.type)
                arrays.append(pa.concat_arrays([array, pa.nulls(length - len(array), field.type)]))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(work, made)


def with_answers(blocks: DataFrame, answers: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """``finish(block, answers)`` for the rows of each block and the answers with its number.

    Both are Arrow tables in no particular order; the result is a dictionary of columns.
    """
    made = StructType.fromDDL(schema)
    arrow = to_arrow_schema(made)

    def work(rows: pa.Table, found: pa.Table) -> pa.Table:
        return pa.table(finish(rows, found), schema=arrow)

    # Renamed, since both may come from the same table.
    found = answers.withColumnRenamed("block", "asked_by").groupBy("asked_by")
    return blocks.groupBy("block").cogroup(found).applyInArrow(work, made)
