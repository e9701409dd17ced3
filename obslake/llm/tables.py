"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from obslake.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then reuse the stored rows instead of computing them again, also after an
    executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; null gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def give_back_memory() -> None:
    """Return what is free in this process to the system. Python workers outlive their tasks, and many share a machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def whole_partition(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition as one table; None if there are none."""
    give_back_memory()
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept) if kept else None


def released(step, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``step`` makes of a partition. The memory that it took goes back as soon as it has ended."""
    yield from step(batches)
    give_back_memory()


def sliced(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        parts = max(1, min(batch.num_rows, batch.column(column).nbytes // limit + 1))
        step = -(-batch.num_rows // parts) or 1
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
        give_back_memory()


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
