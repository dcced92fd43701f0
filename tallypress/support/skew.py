"""Detect hot keys (keys with too many rows for one task) and salt them to avoid skewed joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
nothing downstream reuses the join's partitioning. Most joins here have an aggregate on one side,
so they salt their hot keys explicitly. Other keys are joined as usual, with no extra cost.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallypress.support.frames import get_shuffle_partitions

# When set on the session, every key that exceeds this row count is split.
TASK_ROWS_SETTING = "spark.tallypress.skew.taskRows"
DEFAULT_TASK_ROWS = 100_000

# A key outside the top MAX_HOT_KEYS holds less than 1 / MAX_HOT_KEYS of the table and is not
# salted. These limits only affect partitioning, never the results.
MAX_HOT_KEYS = 4096
MIN_PARTS, MAX_PARTS = 32, 16_384

_ALWAYS_HOT_ROWS = 2_000_000
_SAMPLES_PER_TASK = 32
_STORED_BYTES_PER_VALUE = 2
_SMALL_TASKS = 3


def task_rows(rows: DataFrame) -> int:
    """Return the target number of rows per task for a hot key."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_num_splits(row_count: int, rows_per_task: int) -> int:
    """Return the split count, at least MIN_PARTS since a few splits often hash to the same task."""
    return min(MAX_PARTS, max(MIN_PARTS, math.ceil(row_count / rows_per_task)))


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of a table's hot keys, indexed by key hash."""

    fields: Sequence[StructField]
    rows_by_hash: Mapping[int, int]
    task_rows: int

    @classmethod
    def none(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Return an empty instance for a table that is known to have no hot keys."""
        return cls([rows.schema[key] for key in keys], {}, task_rows(rows))

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns of ``rows``, skipping small tables by default.

        Joins that fan out pass a lower ``limit`` on a key's rows per task.
        """
        if limit is None and is_small(rows):
            return cls.none(rows, keys)
        fields = [rows.schema[key] for key in keys]
        rows_per_task = limit or task_rows(rows)
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        # PySpark ignores the seed keyword unless fraction is also passed by keyword.
        estimates = dict(
            rows.selectExpr(f"{_key_hash_sql(fields)} AS key_hash")
            .sample(fraction=fraction, seed=0)
            .rollup("key_hash")
            .agg((F.count("*") / fraction).cast("long").alias("estimate"))
            .filter(F.col("estimate") > rows_per_task)
            .orderBy(F.desc("estimate"))
            .take(MAX_HOT_KEYS + 1)
        )
        total_rows = estimates.pop(None, 0)
        threshold = 0 if limit else _compute_skew_threshold(rows, total_rows)
        return cls(
            fields,
            {key: n for key, n in estimates.items() if n > threshold},
            rows_per_task,
        )

    @classmethod
    def for_join(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> HotKeys:
        """Detect the hot keys of ``left``, unless it is small or ``right`` can be broadcast."""
        if is_small(left) or _can_broadcast(right):
            return cls.none(left, keys)
        return cls.find(left, keys)

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def is_hot(self) -> Column:
        return self._is_among(self.rows_by_hash)

    def parts(self) -> Column:
        """Return the number of salt buckets for a row's key: a power of two if hot, otherwise 1."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, estimate in self.rows_by_hash.items():
            num_buckets = (
                1 << (compute_num_splits(estimate, self.task_rows) - 1).bit_length()
            )
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = [
            F.when(self._is_among(hashes), n)
            for n, hashes in hashes_by_bucket_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Hashing the partition ID spreads out duplicate rows. Unlike a random salt it is stable
        across task retries, so losing an executor cannot drop or duplicate rows.
        """
        if not self:
            return rows
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), self.parts())
        return rows.withColumn("_part", salt.cast("int"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self:
            return rows
        return rows.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), self.parts() - 1))
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [field.name for field in self.fields] + (["_part"] if self else [])

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted inner, left, semi or anti join, with ``left`` as the skewed side."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted {how} join would repeat unmatched right rows.")
        return (
            self.scatter(left)
            .join(self.replicate(right), self.join_keys, how)
            .drop("_part")
        )

    def per_key(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a ``transform`` that aggregates several times, always within a key.

        Non-hot keys are shuffled only once. Hot keys are partially aggregated before each shuffle.
        """
        non_hot_df = rows.filter(~self.is_hot()) if self else rows
        result_df = transform(
            non_hot_df.repartition(*[field.name for field in self.fields])
        )
        return (
            result_df.unionByName(transform(rows.filter(self.is_hot())))
            if self
            else result_df
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return F.expr(f"{_key_hash_sql(self.fields)} IN ({hash_literals})")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting any hot keys on the left side.

    If ``left`` is expensive to compute, pass a cheaper table with the same hot keys as ``like``.
    """
    return HotKeys.for_join(left if like is None else like, right, keys).join(
        left, right, how
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``right``. Both sides may have hot keys."""
    distinct_keys_df = right.select(*keys).distinct()
    return skew_join(rows, distinct_keys_df, keys, "left_semi").select(rows.columns)


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``right``. Both sides may have hot keys."""
    distinct_keys_df = right.select(*keys).distinct()
    return skew_join(rows, distinct_keys_df, keys, "left_anti").select(rows.columns)


def _false_if_unknown(
    estimate: Callable[[DataFrame], bool],
) -> Callable[[DataFrame], bool]:
    """Treat a table as large if Spark's size estimates (a private API) are unavailable."""

    @wraps(estimate)
    def wrapper(rows: DataFrame) -> bool:
        try:
            return estimate(rows)
        except (AttributeError, Py4JError):
            return False

    return wrapper


@_false_if_unknown
def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in a few tasks, based on the size of its source files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    bytes_per_column = sum(
        _estimate_plan_bytes(scan) / max(1, scan.output().size()) for scan in sources
    )
    return bytes_per_column / _STORED_BYTES_PER_VALUE <= _SMALL_TASKS * task_rows(rows)


def _compute_skew_threshold(rows: DataFrame, total_rows: int) -> float:
    """Return the row count above which a key is worth salting.

    For keys up to half an average shuffle partition, the overhead outweighs the benefit.
    """
    if rows.sparkSession.conf.get(TASK_ROWS_SETTING, None):
        return 0
    return min(total_rows / (2 * get_shuffle_partitions(rows)), _ALWAYS_HOT_ROWS)


@_false_if_unknown
def _can_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the auto-broadcast threshold, which makes skew harmless."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())


def _key_hash_sql(fields: Sequence[StructField]) -> str:
    # Cast so that int and bigint keys that match in a join also have the same hash.
    keys = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in fields
    ]
    return f"xxhash64({', '.join(keys)})"
