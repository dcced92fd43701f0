"""Skew-aware running totals and forward fills per key.

A plain window sorts each key's rows in a single task. Here the rows of hot keys are
range-partitioned into slices of roughly equal size. Each slice is its own window partition, and a
second window over one partial aggregate per slice carries in the result of the preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallypress.support.skew import HotKeys, is_small, compute_num_splits, task_rows

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose partial results can be combined across slices."""

    value: Column | str
    accumulate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    order_matters: bool = False
    include_own_row: bool = True

    def within(self, window: WindowSpec) -> Column:
        end = Window.currentRow if self.include_own_row else -1
        return self.accumulate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    def slice_summary(self, sort_key: Column) -> Column:
        if self.order_matters:
            return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))
        return self.accumulate(self.value)


def total(value: Column | str) -> RunningAggregate:
    """Return the running sum up to and including the current row."""
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def smallest(value: Column | str) -> RunningAggregate:
    """Return the running minimum up to and including the current row."""
    return RunningAggregate(value, F.min, F.least)


def latest(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        order_matters=True,
    )


def previous(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return replace(latest(value), include_own_row=False)


class _RangeBoundaries:
    """Sampled sort key boundaries that range-partition rows into slices of roughly equal size."""

    def __init__(self, sort_keys_df: DataFrame, estimated_rows: int):
        num_slices = compute_num_splits(estimated_rows, task_rows(sort_keys_df))
        target_sample_size = num_slices * _SAMPLES_PER_SLICE
        sample = (
            sort_keys_df.sample(
                fraction=min(1.0, target_sample_size / estimated_rows), seed=0
            )
            .orderBy(sort_keys_df.columns)
            .select(F.to_json(F.struct("*")))
            .take(4 * target_sample_size)
        )
        stride = max(1, math.ceil(len(sample) / num_slices))
        self._as_json = list(
            dict.fromkeys(boundary for (boundary,) in sample[stride::stride])
        )
        self._type = sort_keys_df.schema

    def __len__(self) -> int:
        return len(self._as_json)

    def passed(self) -> Column:
        """Count the boundaries at or before a row's sort key, using binary search."""
        sort_key = F.struct(self._type.names)
        boundaries = F.from_json(
            F.lit(f"[{','.join(self._as_json)}]"), ArrayType(self._type)
        )
        step_sizes = [
            1 << bit for bit in reversed(range(max(1, len(self).bit_length())))
        ]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(boundaries, index + step - 1) <= sort_key
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(F.lit(step_sizes), F.lit(0), advance)


class Timeline:
    """An ascending window over non-null partition keys, with range boundaries for hot keys.

    ``like`` is sampled to find hot keys and boundaries. It can be any cheap table whose key and
    order columns are distributed like the input's; it affects partition balance, not results.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self.hot = HotKeys.find(like, keys)
        self._cuts = None
        if self.hot:
            sort_keys_df = like.filter(self.hot.is_hot()).select(*order_by)
            self._cuts = _RangeBoundaries(
                sort_keys_df, sum(self.hot.rows_by_hash.values())
            )

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    def slice_number(self) -> Column:
        """Return the slice index: non-decreasing in sort order, and always 0 for non-hot keys."""
        if not self._cuts:
            return F.lit(0)
        return F.when(self.hot.is_hot(), self._cuts.passed()).otherwise(0)

    def add(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add or replace one column per measure."""
        if not self._cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: m.within(window) for name, m in measures.items()}
            )

        slice_keys = [*self._keys, "_slice"]
        sliced_df = df.withColumn("_slice", self.slice_number())
        window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        result_columns = {
            name: measure.combine(F.col("_before")[name], measure.within(window))
            for name, measure in measures.items()
        }
        return (
            sliced_df.join(
                self._earlier_slices(sliced_df, measures), slice_keys, "left"
            )
            .withColumns(result_columns)
            .select(*dict.fromkeys([*df.columns, *measures]))
        )

    def _earlier_slices(
        self, sliced_df: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate each measure over the slices (at most MAX_PARTS) before each hot key slice."""
        sort_key = F.struct(*self._order)
        partials_df = (
            sliced_df.filter(self.hot.is_hot())
            .groupBy(*self._keys, "_slice")
            .agg(
                *[m.slice_summary(sort_key).alias(name) for name, m in measures.items()]
            )
        )
        window = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            m.accumulate(name).over(window).alias(name) for name, m in measures.items()
        ]
        return partials_df.select(
            *self._keys, "_slice", F.struct(*prefix_aggs).alias("_before")
        )


def with_global_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: str,
    like: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Add an integer running total over the whole table; return the DataFrame and the grand total.

    The table is always sliced. One sum per slice (at most MAX_PARTS) is collected to the driver to
    compute each slice's offset. See :class:`Timeline` for ``like``.
    """
    sort_keys_df = (df if like is None else like).select(order_by)
    limit = task_rows(df)
    boundaries = _RangeBoundaries(
        sort_keys_df,
        limit if is_small(sort_keys_df) else max(limit, sort_keys_df.count()),
    )
    sliced_df = df.withColumns(
        {"_slice": boundaries.passed(), output_col: F.zeroifnull(value)}
    )
    sums = dict(
        sliced_df.filter(F.col(output_col) != 0)
        .groupBy("_slice")
        .sum(output_col)
        .collect()
    )
    offsets = list(
        accumulate((sums.get(i, 0) for i in range(len(boundaries) + 1)), initial=0)
    )
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_slice")]
    running_total = total(output_col).within(
        Window.partitionBy("_slice").orderBy(order_by)
    )
    return (
        sliced_df.withColumn(output_col, offset + running_total).drop("_slice"),
        offsets[-1],
    )


def with_row_numbers(
    df: DataFrame, output_col: str, order_by: str, row_count: int
) -> DataFrame:
    """Add 1-based row numbers, ordered by the non-null ``order_by`` column.

    The table is sliced only if ``row_count`` is too large for a single task.
    """
    if row_count > task_rows(df):
        return with_global_running_total(df, output_col, F.lit(1), order_by)[0]
    # Partition by a constant key: Spark warns about unpartitioned windows even on tiny inputs.
    window = Window.partitionBy(F.isnull(order_by)).orderBy(order_by)
    return df.coalesce(1).withColumn(
        output_col, F.row_number().over(window).cast("long")
    )
