"""Streaming log sources: files arriving in a folder, or a stored log read in place."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallypress.sources.outputs import Append, OutputFolder
from tallypress.sources.schemas import SCHEMAS, conform_to_schema
from tallypress.sources.tables import Source, find_table
from tallypress.support.parallel import run_in_parallel

# A micro-batch reads whole files up to this many bytes, and always at least one file.
BATCH_BYTES_SETTING = "spark.tallypress.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 << 30


class ChangedLog(RuntimeError):
    """Raised when a log file was modified after being registered as stream input."""


def read_inbox(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox``, using the schema of log ``name``."""
    return _create_stream_reader(spark, SCHEMAS[name]).parquet(inbox)


def backfill(
    source: Source, name: str, folder: OutputFolder, batches: int
) -> DataFrame:
    """Stream a stored log without copying it, including duplicate and late rows.

    There are at least ``batches`` micro-batches if the log has that many files. A later run into
    the same ``folder`` reads only new files, from this source or another. Spark would silently
    skip a file rewritten under the same name, so that raises :class:`ChangedLog`.
    """
    spark = folder.spark
    location = find_table(folder.spark, source, name)
    paths = (
        location.table_paths(name) if isinstance(location, OutputFolder) else [location]
    )
    log_df, new_bytes = run_in_parallel(
        spark,
        lambda: spark.read.parquet(*paths),
        lambda: _register_files(paths, f"{name}_files", folder),
    )
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    reader = _create_stream_reader(spark, log_df.schema).option(
        "maxBytesPerTrigger",
        min(max_bytes, math.ceil(new_bytes / batches) or max_bytes),
    )
    if len(paths) == 1 and any("=" in file for file in log_df.inputFiles()):
        reader = reader.option("basePath", paths[0])
    # A file source takes one folder or one glob, and only a glob can select a file or several parts.
    basenames = ",".join(map(posixpath.basename, paths))
    return conform_to_schema(
        reader.parquet(f"{posixpath.dirname(paths[0])}/{{{basenames}}}"), name
    )


def _create_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    # By default Spark ignores a new file that is a week older than the newest it has seen.
    return spark.readStream.schema(schema).option("maxFileAge", "365000d")


def _register_files(paths: list[str], registry_table: str, folder: OutputFolder) -> int:
    """Record new files under ``paths`` in the registry table and return their total size in bytes."""
    files = folder.spark.read.load(paths, format="binaryFile").select(
        "path", F.struct("length", "modificationTime").alias("version")
    )
    folder.declare(**{registry_table: files.schema})
    file_versions = files.join(
        folder.read(registry_table).toDF("path", "seen"), "path", "left"
    )
    changed_path, new_bytes = file_versions.agg(
        F.expr("min(if(seen <> version, path, NULL))"),
        F.expr("sum(if(seen IS NULL, version.length, 0))"),
    ).first()
    if changed_path:
        raise ChangedLog(
            f"{changed_path} has been rewritten. Add new rows as new files."
        )
    if new_bytes:
        folder.commit(
            {registry_table: Append(file_versions.filter("seen IS NULL").drop("seen"))}
        )
    return new_bytes or 0
