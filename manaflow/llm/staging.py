"""Writing intermediate results to the shared folder, and even-sized Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from manaflow.session import new_run_folder

#: Folders written by ``stage`` for a result of ``stage_result`` that isn't written yet.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)

BATCH_ROWS, MOST_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within, tasks hand rows to Python ``MOST_ROWS`` at a time at most, as ten thousand texts take much memory."""
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(int(usual) if 0 < int(usual) < MOST_ROWS else MOST_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)


def stage(spark: SparkSession, rows: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to the session's shared folder as Parquet and read them back.

    What was written doesn't change when an executor is lost, and later steps
    don't compute it again.
    """
    path = new_run_folder(spark, purpose)
    with small_batches(spark):
        rows.write.parquet(path, compression=compression)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_result(spark: SparkSession, make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage what ``make`` returns, then remove the folders that were staged to make it.

    ``make`` must not hand on any other rows that read them.
    """
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        rows = make()
    finally:
        _passing.reset(outer)
    result = stage(spark, rows, purpose)
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20, max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of ``max_rows`` whose ``column`` holds about ``max_bytes`` at most.

    A single longer value gets a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1
            to = min(max(to, at + 1), at + max_rows, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings joined, and the n + 1 offsets of the n strings; null is empty."""
    large = pa.large_binary() if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type) \
        else pa.large_string()
    values = values.cast(large)
    if values.null_count:
        values = values.fill_null(b"" if large == pa.large_binary() else "")
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]
