"""What the operators share: reading documents and cutting Arrow batches into pieces of bounded size."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 8_000_000
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def share_package(df: DataFrame) -> DataFrame:
    """In local mode, let the Python workers import this package from where the driver did.

    On a cluster the package is installed or sent along (``--py-files``) like any other.
    """
    context = df.sparkSession.sparkContext
    known = context.environment.get("PYTHONPATH", "")
    if context.master.startswith("local[") and PACKAGE_ROOT not in known.split(os.pathsep):
        context.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (PACKAGE_ROOT, known)))
    return df


def documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of ``df``: null texts become empty, rows without an id go."""
    return share_package(df).select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(F.col("doc_id").isNotNull())


def hand_back_memory() -> None:
    """Return freed memory to the system.

    Spark uses Python workers again for later tasks, so what each of them holds on to adds up on an executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` at most, or a single longer row."""
    for batch in batches:
        pieces = min(batch.num_rows, -(-batch.nbytes // max_bytes)) if batch.num_rows else 0
        step = -(-batch.num_rows // pieces) if pieces else 1
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            if part.nbytes > 2 * max_bytes and part.num_rows > 1:
                half = part.num_rows // 2
                yield from slices(iter((part.slice(0, half), part.slice(half))), max_bytes)
            else:
                yield part
    hand_back_memory()
