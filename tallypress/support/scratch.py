"""Materialize intermediate tables on the shared storage configured by ``spark.checkpoint.dir``.

A materialized table truncates lineage and survives executor loss. Unlike caching, it also gives
Spark accurate sizes for join planning, and allows column pruning and predicate pushdown.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallypress.support.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new temporary folder on shared storage."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"tallypress-{label}")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created within the block and delete them on exit.

    DataFrames that read those folders must not be used afterwards.
    """
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using session ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _store(spark, rows, create_scratch_folder(spark, label), {})[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _store(
        rows.sparkSession,
        rows,
        create_scratch_folder(rows.sparkSession, label),
        measures,
    )


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, label, n=F.count("*"))
    return materialized_df, metrics["n"]


def materialize_partitioned(
    rows: DataFrame, label: str, partition_col: str
) -> DataFrame:
    """Like :func:`materialize`, but partition by ``partition_col`` to enable partition pruning."""
    location = create_scratch_folder(rows.sparkSession, label).location
    rows.hint("rebalance", partition_col).write.parquet(
        location, partitionBy=partition_col
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class IterationState:
    """Materialized state of an iterative job. Each iteration's table replaces the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_metrics`, then delete the previous iteration's table."""
        prev_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._label
        )
        result = _store(rows.sparkSession, rows, self._folder, measures)
        if prev_folder:
            prev_folder.remove()
        return result

    def release(self) -> None:
        """Delete the last iteration's table, which must not be read afterwards."""
        if self._folder:
            self._folder.remove()
        self._folder = None


def _store(
    spark: SparkSession,
    rows: DataFrame,
    folder: TemporaryFolder,
    measures: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if measures:
        rows = rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    rows.write.parquet(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.location)
    return materialized_df, observation.get if measures else {}


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(_get_local_root().name).as_uri()


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallypress-", ignore_cleanup_errors=True)
