"""Atomically commit changes to multiple tables in an output folder.

Every write goes to a new Parquet folder, and a small JSON manifest then lists the current folders::

    <location>/article/00000002-1f0c9a7e/part-*.parquet
    <location>/_commits/00000002.json

A job that fails midway therefore leaves the previous commit intact, a rerun replaces a result
without duplicating it, and a job may write to the folder it reads from. No files are overwritten
or deleted; superseded folders are only listed, for external cleanup. Each location supports a
single writer at a time.

An :class:`Overwrite` table is for readers that do not use the commit log. It is always stored at
``<location>/<name>``; its staged and previous versions are under ``<location>/_versions``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypress.support.files import Folder
from tallypress.support.frames import get_shuffle_partitions, union_by_name
from tallypress.support.parallel import run_in_parallel
from tallypress.support.scratch import create_scratch_folder
from tallypress.support.skew import MAX_PARTS, is_small, skew_join

DELETED_COLUMN = "_deleted"
# Upserts are compacted into the base table once they reach this fraction of its size.
_COMPACTION_RATIO = 0.1
_VERSIONS_FOLDER = "_versions"
_RANGE_COLUMN = "key_range"
# A lookup that touches at least this many partitions uses a min/max filter instead of an IN list.
_MAX_LISTED_RANGES = 4096
# In a table with about this many partitions or fewer, pruning costs more than it saves.
_FEW_RANGES = 3
# Change batches up to this size are not worth partitioning.
_PLAIN_BYTES = 32 << 20
# On-disk bytes per task in a large lookup. Kept low because the data expands greatly when sorted.
_LOOKUP_TASK_BYTES = 2 << 20
_PART_PATH_PATTERN = re.compile(r".+/(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Append:
    """Rows to append to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert, one per non-null key, each replacing all existing rows for that key.

    A row whose optional ``_deleted`` column is true is a tombstone that deletes its key. Only these
    rows are written, so write cost scales with the batch size rather than the table size.
    """

    rows: DataFrame
    keys: Sequence[str]


@dataclass(frozen=True)
class Overwrite:
    """Rows that replace a table at its fixed path. The ``text`` format takes one string column."""

    rows: DataFrame
    format: str = "parquet"


Change = DataFrame | Append | Upsert | Overwrite


@dataclass(frozen=True)
class _TableManifest:
    """Table metadata: ``settled`` folders hold base data, ``recent`` ones later appends or upserts.

    The folders in ``laid_out`` are partitioned by the ``layout`` expression.
    """

    schema: dict[str, Any]
    settled: Sequence[str] = ()
    recent: Sequence[str] = ()
    keys: Sequence[str] = ()
    format: str = "parquet"
    layout: str | None = None
    laid_out: Sequence[str] = ()


class OutputFolder:
    """The tables and metadata (``facts``) last committed at ``location``, or a new scratch folder.

    A table's delta folders are compacted into one whenever there are ``merge_every`` of them.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, merge_every: int = 32
    ):
        self.spark = spark
        self._folder = Folder(
            spark, location or create_scratch_folder(spark, "output").location
        )
        self._merge_every = merge_every
        self._number = 0
        self._tables: dict[str, _TableManifest] = {}
        self.facts: dict[str, Any] = {}
        if name := self._folder.last_name("_commits/*.json"):
            commit = json.loads(self._folder.read_text(f"_commits/{name}"))
            self._number = commit["number"]
            self.facts = commit["facts"]
            self._tables = {
                key: _TableManifest(**table) for key, table in commit["tables"].items()
            }
        self._committed = dict(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def path(self, name: str) -> str:
        return self._folder.path(name)

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at ``path(name)``."""
        return self._folder.holds(name)

    def table_paths(self, name: str) -> list[str]:
        """Return a table's current data folders. A fully replaced table has exactly one."""
        table = self._tables[name]
        return [self._folder.path(part) for part in (*table.settled, *table.recent)]

    def superseded_paths(self) -> list[str]:
        """Return the folders of previous versions and failed writes, which can be expired."""
        current_paths = {path for name in self for path in self.table_paths(name)}
        table_dirs = [
            table_dir
            for name in self
            for table_dir in (name, f"{_VERSIONS_FOLDER}/{name}")
        ]
        matches = [
            _PART_PATH_PATTERN.fullmatch(part)
            for table_dir in table_dirs
            for part in self._folder.subfolders(table_dir)
        ]
        candidates = [
            self.path(match[0])
            for match in matches
            if match and int(match[1]) <= self._number
        ]
        return sorted(set(candidates) - current_paths)

    def read(self, name: str) -> DataFrame:
        return self._current_rows(self._tables[name])

    def read_matching(
        self, name: str, lookup_df: DataFrame, keys: Sequence[str], onward: bool = False
    ) -> DataFrame:
        """Semi-join a table with ``lookup_df`` on ``keys``, which must be among its upsert keys.

        Rows are filtered before upserts are resolved, so a small lookup never shuffles the table.
        A partitioned table is pruned to the partitions that ``lookup_df`` touches or, with
        ``onward``, to all partitions from the lowest of those. A large lookup uses more tasks as
        the table grows, to limit the data held by each task.
        """
        table = self._tables[name]
        distinct_keys = lookup_df.select(*keys).distinct()
        if not is_small(lookup_df):
            num_tasks = (
                self._size([*table.settled, *table.recent]) // _LOOKUP_TASK_BYTES
            )
            if num_tasks > min(
                get_shuffle_partitions(lookup_df),
                self.spark.sparkContext.defaultParallelism,
            ):
                num_tasks = max(
                    min(num_tasks, MAX_PARTS), get_shuffle_partitions(lookup_df)
                )
                distinct_keys = distinct_keys.repartition(num_tasks, *keys)
        filter_rows = partial(
            skew_join, right=distinct_keys, keys=keys, how="left_semi"
        )
        should_prune = (
            sum(map(self._folder.count_entries, table.laid_out)) > _FEW_RANGES
        )
        partition_filter = (
            _build_partition_filter(lookup_df, table.layout, onward)
            if should_prune
            else None
        )
        return self._current_rows(table, filter_rows, partition_filter)

    def declare(self, layout: str | None = None, **schemas: StructType | str) -> None:
        """Register schemas so that unwritten tables read as empty. The next commit persists them.

        ``layout`` is a SQL expression that maps a key to a range number, such as a day. These
        tables are partitioned by it and sorted, except for small deltas awaiting compaction.
        """
        for name, schema in schemas.items():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            table = self._tables.get(name) or _TableManifest(schema.jsonValue())
            self._tables[name] = self._committed[name] = replace(table, layout=layout)

    def write(self, changes: Mapping[str, Change]) -> None:
        """Stage changes, which are visible only to this instance until the next commit.

        A plain DataFrame replaces its table. Tables not in ``changes`` are left unchanged.
        """
        writes = [
            partial(self._apply, name, change) for name, change in changes.items()
        ]
        self._tables.update(zip(changes, run_in_parallel(self.spark, *writes)))

    def commit(self, changes: Mapping[str, Change] | None = None, **facts: Any) -> None:
        """Stage any further changes, then atomically commit all staged changes and ``facts``."""
        self.write(changes or {})
        for name, table in self._tables.items():
            if any(part.startswith(f"{_VERSIONS_FOLDER}/") for part in table.settled):
                self._tables[name] = self._move_into_place(name, table)
        version = self._number + 1
        facts = self.facts | facts
        tables = {name: asdict(table) for name, table in self._tables.items()}
        commit_json = json.dumps({"number": version, "facts": facts, "tables": tables})
        self._folder.create_text(f"_commits/{version:08d}.json", commit_json)
        self._number, self.facts, self._committed = version, facts, dict(self._tables)

    def discard_uncommitted(self) -> None:
        """Roll back to the last commit, so that a failed step can be retried."""
        self._tables = dict(self._committed)

    def _apply(self, name: str, change: Change) -> _TableManifest:
        if isinstance(change, Append):
            return self._append(name, change.rows)
        if isinstance(change, Upsert):
            return self._upsert(name, change.rows, list(change.keys))
        if isinstance(change, Overwrite):
            staged_part = self._write(
                f"{_VERSIONS_FOLDER}/{name}", change.rows, change.format
            )
            return _TableManifest(
                change.rows.schema.jsonValue(), [staged_part], format=change.format
            )
        return self._replace(name, change)

    def _move_into_place(self, name: str, table: _TableManifest) -> _TableManifest:
        if self._folder.holds(name):
            self._folder.move(name, self._new_part(f"{_VERSIONS_FOLDER}/{name}"))
        self._folder.move(table.settled[0], name)
        return replace(table, settled=[name])

    def _replace(self, name: str, df: DataFrame) -> _TableManifest:
        layout = self._tables[name].layout if name in self._tables else None
        table, part = self._lay_out(
            name, _TableManifest(df.schema.jsonValue(), layout=layout), df
        )
        return replace(table, settled=[part])

    def _append(self, name: str, df: DataFrame) -> _TableManifest:
        table = self._with_recent(name, df.schema, df, keys=[])
        if len(table.recent) < self._merge_every:
            return table
        table, compacted_part = self._lay_out(
            name, table, self._current_rows(replace(table, settled=()))
        )
        return replace(table, settled=[*table.settled, compacted_part], recent=())

    def _upsert(self, name: str, df: DataFrame, keys: list[str]) -> _TableManifest:
        change_index = len(self._tables[name].recent) if name in self._tables else 0
        versioned_df = df.withColumn("_change", F.lit(change_index))
        table = self._with_recent(
            name, df.drop(DELETED_COLUMN).schema, versioned_df, keys
        )
        if len(table.recent) < self._merge_every:
            return table
        if self._size(table.recent) >= _COMPACTION_RATIO * self._size(table.settled):
            return self._replace(name, self._current_rows(table))
        latest_df = _get_latest_records(self._upserts(table), keys).withColumn(
            "_change", F.lit(0)
        )
        table, compacted_part = self._lay_out(name, table, latest_df)
        return replace(table, recent=[compacted_part])

    def _with_recent(
        self, name: str, schema: StructType, df: DataFrame, keys: list[str]
    ) -> _TableManifest:
        table = self._tables.get(name) or _TableManifest(schema.jsonValue())
        if table.recent and list(table.keys) != keys:
            raise ValueError(
                f"Table {name} is keyed by {list(table.keys)}, not by {keys}."
            )
        part = self._write(name, df)
        if table.layout and self._size([part]) > _PLAIN_BYTES:
            table, part = self._lay_out(
                name, table, self.spark.read.parquet(self.path(part))
            )
        return replace(table, recent=[*table.recent, part], keys=keys)

    def _new_part(self, table_dir: str) -> str:
        return f"{table_dir}/{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self, table_dir: str, df: DataFrame, file_format: str = "parquet"
    ) -> str:
        part = self._new_part(table_dir)
        df.write.format(file_format).save(self._folder.path(part))
        return part

    def _lay_out(
        self, name: str, table: _TableManifest, df: DataFrame
    ) -> tuple[_TableManifest, str]:
        """Write a data folder. With a layout, partition by it and sort by the first column."""
        if not table.layout:
            return table, self._write(name, df)
        part = self._new_part(name)
        partitioned_df = df.withColumn(_RANGE_COLUMN, F.expr(table.layout)).hint(
            "rebalance", _RANGE_COLUMN
        )
        sorted_df = partitioned_df.sortWithinPartitions(_RANGE_COLUMN, df.columns[0])
        sorted_df.write.parquet(self._folder.path(part), partitionBy=_RANGE_COLUMN)
        active_parts = [
            path for path in table.laid_out if path in (*table.settled, *table.recent)
        ]
        return replace(table, laid_out=[*active_parts, part]), part

    def _current_rows(
        self,
        table: _TableManifest,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_filter: Column | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.keys:
            df = self._scan(
                table, [*table.settled, *table.recent], schema, partition_filter
            )
            return filter_rows(df).select(schema.names)
        upserts = filter_rows(self._upserts(table, partition_filter))
        latest_df = (
            _get_latest_records(upserts, table.keys)
            .filter(f"{DELETED_COLUMN} IS NOT TRUE")
            .select(schema.names)
        )
        if not table.settled:
            return latest_df
        # A key occurs at most once per change, so the upserted keys need no deduplication.
        upserted_keys = upserts.select(*table.keys)
        base_df = self._scan(table, table.settled, schema, partition_filter)
        unchanged_df = skew_join(
            filter_rows(base_df), upserted_keys, table.keys, "left_anti", like=base_df
        )
        return unchanged_df.select(schema.names).unionByName(latest_df)

    def _upserts(
        self, table: _TableManifest, partition_filter: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add(DELETED_COLUMN, "boolean")
            .add("_change", "integer")
        )
        return self._scan(table, table.recent, schema, partition_filter)

    def _size(self, parts: Sequence[str]) -> int:
        return sum(map(self._folder.size, parts))

    def _scan(
        self,
        table: _TableManifest,
        parts: Sequence[str],
        schema: StructType,
        partition_filter: Column | None,
    ) -> DataFrame:
        if not parts:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols)
        reader = self.spark.read.schema(
            StructType(list(schema)).add(_RANGE_COLUMN, "long")
        )
        scans = [
            reader.parquet(self.path(part)) for part in parts if part in table.laid_out
        ]
        if unpartitioned_paths := [
            self.path(part) for part in parts if part not in table.laid_out
        ]:
            df = self.spark.read.load(
                unpartitioned_paths, format=table.format, schema=schema
            )
            if not table.laid_out:
                return df
            scans.append(df.withColumn(_RANGE_COLUMN, F.expr(table.layout)))
        return (
            union_by_name(*scans)
            .filter(F.lit(True) if partition_filter is None else partition_filter)
            .drop(_RANGE_COLUMN)
        )


def _build_partition_filter(lookup_df: DataFrame, layout: str, onward: bool) -> Column:
    """Build a predicate that covers every partition touched by ``lookup_df``."""
    range_ids = lookup_df.select(F.expr(layout).alias(_RANGE_COLUMN))
    if (
        not onward
        and len(distinct_ids := range_ids.distinct().take(_MAX_LISTED_RANGES))
        < _MAX_LISTED_RANGES
    ):
        return F.col(_RANGE_COLUMN).isin([range_id for (range_id,) in distinct_ids])
    min_id, max_id = range_ids.agg(F.min(_RANGE_COLUMN), F.max(_RANGE_COLUMN)).first()
    return (
        F.col(_RANGE_COLUMN) >= min_id
        if onward
        else F.col(_RANGE_COLUMN).between(min_id, max_id)
    )


def _get_latest_records(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as determined by ``_change``."""
    value_cols = upserts.drop(*keys, "_change").columns
    return upserts.groupBy(*keys).agg(
        *[F.max_by(name, "_change").alias(name) for name in value_cols]
    )
