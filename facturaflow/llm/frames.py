"""Helpers shared by the operators: Arrow batches cut to a bounded size, output batches,
and the number of groups that a shuffled step is split into."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Text bytes that one vectorised step works on; work arrays take some 50 times as much.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` bytes in each.

    A longer value stays whole, in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = raw(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def raw(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls' content, and row offsets."""
    if array.null_count:
        array = array.fill_null("" if pa.types.is_string(array.type)
                                or pa.types.is_large_string(array.type) else b"")
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[array.offset:array.offset + len(array) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups(spark: SparkSession, per_partition: int = 4) -> int:
    """Number of groups for a grouped step: a few for each shuffle partition, so that
    groups shrink as the session is set up for more data."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType(list(df.schema)).add(name, kind)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written and no longer needs."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps whose results are stored.

    They do so once the driver's collectors find that no plan refers to them, which may
    otherwise be long after the disk was needed.
    """
    gc.collect()
    spark._jvm.System.gc()
