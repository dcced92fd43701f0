"""Pack many small records into binary columns as NumPy arrays to avoid per-row overhead.

A table has a ``bucket`` column and one binary column per record type. Each row holds records of one
type for one bucket, so grouping by ``bucket`` co-locates records that must be processed together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.support.frames import union_by_name

# Spark and Parquet buffer defaults assume small rows, so limit the buffers by bytes instead.
LONG_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 << 20),
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# The low 18 hash bits select three bits in a Bloom filter word; the rest select the word and bucket.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18
_SPARK_TYPES = {"int32": "int", "int64": "long", "float64": "double"}


class RecordType:
    """Schema of a packed record: its column ``name`` and its fields with their NumPy dtypes."""

    def __init__(self, name: str, **fields: str):
        self.name = name
        self.dtype = np.dtype(list(fields.items()))

    def make(self, like: np.ndarray | None = None, **fields) -> np.ndarray:
        """Build records from ``fields``. Missing fields are copied from ``like`` or default to zero."""
        if like is not None:
            fields = {name: like[name] for name in like.dtype.names} | fields
        records = np.zeros(len(next(iter(fields.values()))), self.dtype)
        for name in fields.keys() & self.dtype.names:
            records[name] = fields[name]
        return records

    def deal(self, records: np.ndarray, bucket: np.ndarray | int = 0) -> pa.Table:
        """Partition records by ``bucket`` and pack them into one row per non-empty bucket."""
        bucket = np.broadcast_to(bucket, len(records))
        order = bucket.astype(np.min_scalar_type(bucket.max(initial=0))).argsort(
            kind="stable"
        )
        counts = np.bincount(bucket)
        nonempty_buckets = np.flatnonzero(counts)
        boundaries = (
            np.concatenate([[0], np.cumsum(counts[nonempty_buckets])])
            * self.dtype.itemsize
        )
        offsets = pa.array(boundaries, pa.int32()).buffers()[1]
        data = pa.py_buffer(records.take(order).view(np.uint8))
        packed = pa.Array.from_buffers(
            pa.binary(), len(nonempty_buckets), [None, offsets, data]
        )
        return pa.table({"bucket": nonempty_buckets, self.name: packed})

    def read(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialise all records of this type. Returns an empty array if the column is missing."""
        if self.name not in rows.column_names:
            return np.zeros(0, self.dtype)
        packed = rows[self.name].to_numpy(zero_copy_only=False)
        return np.frombuffer(b"".join(filter(None, packed)), self.dtype)

    def of(self, df: DataFrame) -> DataFrame:
        """Select the rows that contain this record type."""
        return df.select("bucket", self.name).where(F.isnotnull(self.name))

    def collect(self, df: DataFrame) -> np.ndarray:
        """Collect all records of this type to the driver. Use only for small results."""
        return np.frombuffer(
            b"".join(row[1] for row in self.of(df).collect()), self.dtype
        )

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Unpack records of this type into one row per record."""
        names = self.dtype.names

        def unpack(batches):
            for records in map(self.read, batches):
                yield pa.record_batch({name: records[name].copy() for name in names})

        columns = (f"{name} {_SPARK_TYPES[self.dtype[name].name]}" for name in names)
        return self.of(df).mapInArrow(unpack, ", ".join(columns))


class BloomFilter:
    """A Bloom filter of about ``size`` words over the ``key`` field. False positives are possible.

    Records must be partitioned with :func:`assign_buckets`, since each bucket builds its own words.
    """

    def __init__(
        self, df: DataFrame, kind: RecordType, key: str, buckets: int, size: int
    ):
        words_per_bucket = max(1, size // buckets)

        def build_bucket_words(rows: pa.Table) -> pa.Table:
            words = np.zeros(words_per_bucket, np.int64)
            keys = kind.read(rows)[key]
            masks = np.bitwise_or.reduce(
                [1 << (keys >> shift & 63) for shift in _BIT_SHIFTS]
            )
            np.bitwise_or.at(
                words,
                assign_buckets(keys, words_per_bucket * buckets) // buckets,
                masks,
            )
            return pa.table({"bucket": rows["bucket"][:1], "words": [words.tobytes()]})

        self._words = np.zeros(words_per_bucket * buckets, np.int64)
        for bucket, words in apply_by_bucket(
            build_bucket_words, "bucket long, words binary", kind.of(df)
        ).collect():
            self._words[bucket::buckets] = np.frombuffer(words, np.int64)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self._words.take(assign_buckets(hashes, len(self._words)))
        hits = 1
        for shift in _BIT_SHIFTS:
            hits &= words >> (hashes >> shift & 63)
        return hits.astype(bool)


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    high_bits = hashes >> _WORD_SHIFT
    return high_bits - high_bits // buckets * buckets


def build_record_schema(*record_types: RecordType) -> str:
    return ", ".join(
        ["bucket long", *(f"{record_type.name} binary" for record_type in record_types)]
    )


def union_tables(*tables: pa.Table) -> pa.Table:
    """Concatenate Arrow tables, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default")


def apply_by_bucket(
    func: Callable[[pa.Table], pa.Table], schema: str, *dfs: DataFrame
) -> DataFrame:
    """Union the DataFrames and apply ``func`` to each bucket's rows."""
    return union_by_name(*dfs).groupBy("bucket").applyInArrow(func, schema)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise ``keys``, returning each key's code and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(np.ascontiguousarray(keys))
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def find(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each key in ``lookup_keys``, or -1 if it is missing."""
    _, unique_idx = distinct(lookup_keys)
    return np.append(unique_idx, -1)[
        pd.Index(lookup_keys[unique_idx]).get_indexer(np.ascontiguousarray(keys))
    ]


@contextmanager
def lent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the duration of a ``with`` block and destroy the broadcast on exit.

    A large value captured in a closure would instead be copied several times and stay in memory
    for as long as any query plan references the function.
    """
    broadcast = spark.sparkContext.broadcast(value)
    del value
    try:
        yield broadcast
    finally:
        broadcast.destroy()
