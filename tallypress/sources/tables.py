"""Read the service's tables from folders and publish single-table results."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallypress.sources.outputs import OutputFolder, Overwrite
from tallypress.sources.schemas import conform_to_schema
from tallypress.support.files import Folder
from tallypress.support.parallel import run_in_parallel

# One folder, or several searched in order, e.g. yesterday's tables, then today's logs.
Source = str | os.PathLike | Sequence[str | os.PathLike]

# Commit metadata that a job propagates with the tables it rewrites: the last article id, and the
# last applied seq of the request log, the raw log, and the request log's votes only.
HIGH_WATER_MARKS = ("last_id", "last_seq", "last_raw_seq", "last_vote_seq")


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema.

    The table may be stored either as ``<name>.parquet`` or as the output of an earlier job.
    """
    location = find_table(spark, source, name)
    if isinstance(location, OutputFolder):
        return conform_to_schema(location.read(name), name)
    return conform_to_schema(spark.read.parquet(location), name)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files in parallel."""
    return run_in_parallel(
        spark, *[partial(read_table, spark, source, name) for name in names]
    )


def read_high_water_marks(
    spark: SparkSession, source: Source, name: str = "article"
) -> dict[str, int]:
    """Return any :data:`HIGH_WATER_MARKS` recorded by the job that wrote the table."""
    location = find_table(spark, source, name)
    facts = location.facts if isinstance(location, OutputFolder) else {}
    return {key: facts[key] for key in HIGH_WATER_MARKS if facts.get(key) is not None}


def read_last_id(spark: SparkSession, source: Source) -> int | None:
    """Return the last assigned article id, if a job that wrote the articles or votes recorded it.

    It can exceed every stored id, because the newest article may have been deleted.
    """
    last_ids = (
        read_high_water_marks(spark, source, name).get("last_id")
        for name in ("article", "liker")
    )
    return max((last_id for last_id in last_ids if last_id is not None), default=None)


def write_table(
    df: DataFrame, output: str | None, name: str, **facts: Any
) -> DataFrame:
    """Commit ``df`` as table ``name``, replacing any previous version, and read it back."""
    folder = OutputFolder(df.sparkSession, output)
    folder.commit({name: df}, **facts)
    return folder.read(name)


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Like :func:`write_table`, but any Parquet reader sees exactly these rows in ``output/name``."""
    folder = OutputFolder(df.sparkSession, output)
    folder.commit({name: Overwrite(df)})
    return folder.read(name)


def find_table(spark: SparkSession, source: Source, name: str) -> str | OutputFolder:
    """Return the table's Parquet path, or the output folder that contains it."""
    locations = [source] if isinstance(source, (str, os.PathLike)) else source
    for location in locations:
        folder = Folder(spark, location)
        if folder.holds(f"{name}.parquet"):
            return folder.path(f"{name}.parquet")
        if name in (output := OutputFolder(spark, location)):
            return output
    raise FileNotFoundError(f"No table {name} in {', '.join(map(str, locations))}.")
