"""Intermediate tables and batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from starmart.session import work_path
from starmart.sinks import fs

_temporary: ContextVar[list | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Deletes the tables that ``stored`` writes inside, but for the lasting ones.

    Also a decorator: what the function returns may then only read its
    arguments and lasting tables.
    """
    tables: list = []
    token = _temporary.set(tables)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in tables:
            fs.delete_own(spark, path)


def stored(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read back.

    It cuts the lineage: a lost executor costs the tasks it was running, not
    the stages before. Inside ``temporary_tables`` only a ``lasting`` table
    outlives the block.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    if not lasting and _temporary.get() is not None:
        _temporary.get().append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """The bytes of a text, empty for null: what the Python stages read."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds a Python worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def pieces_by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``limit`` bytes together, or one row if it is longer."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        of = sizes.cumsum() // limit
        starts = [0, *(i for i in range(1, len(of)) if of[i] != of[i - 1]), len(of)]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
