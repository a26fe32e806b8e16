"""Moving many small entries between tasks in few rows.

Operators that compare every word window of a corpus make billions of entries
of a few bytes. As rows of their own they would cost several times their size
in a shuffle. Here the entries of an Arrow batch that go to the same bucket
form one row of packed columns; Spark shuffles, spills and retries those rows
like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes per bucket: a task holds the entries of one bucket at a time.
BUCKET_BYTES = 16 << 20


def schema_of(rows: DataFrame, carried: str, added: str) -> StructType:
    """The column ``carried`` of ``rows``, whatever its fields are called, and
    the ``added`` columns, written as for a table."""
    return StructType([rows.schema[carried], *StructType.fromDDL(added).fields])


def bucket_count(docs: DataFrame) -> int:
    """Buckets for a corpus, in proportion to its size."""
    size = docs.select(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    return size // BUCKET_BYTES + 1


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Even buckets by the upper half of 64-bit hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the bytes of its entries' columns. A column
    without entries stays empty."""
    small = buckets.max(initial=0) < 1 << 16
    order = np.argsort(buckets.astype(np.uint16) if small else buckets, kind="stable")
    dealt = buckets[order]
    heads = np.flatnonzero(np.diff(dealt, prepend=-1))
    ends = np.append(heads[1:], len(dealt)).astype(np.int64)
    packed = [pa.array(dealt[heads].astype(np.int32))]
    for values in columns.values():
        offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
        if len(values):
            data = np.ascontiguousarray(values[order])
        else:
            data, offsets = values, np.zeros_like(offsets)
        packed.append(
            pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            ).cast(pa.binary())
        )
    return pa.RecordBatch.from_arrays(packed, names=["bucket", *columns])


def unpack(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """All entries of a packed column."""
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)
