"""Write a stream to an output folder with exactly-once semantics.

Logs can arrive arbitrarily late and a vote can change at any time, so no stream here uses a
watermark that would drop rows. Streaming state is kept off-heap in RocksDB. Each stream needs
its own output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallypress.sources.outputs import Change, OutputFolder
from tallypress.support.scratch import materialize, scratch_scope
from tallypress.support.session import using_settings

STREAM_BATCHES = "stream_batches"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_table_sink(
    stream: DataFrame,
    folder: OutputFolder,
    compute_changes: Callable[[DataFrame], Mapping[str, Change]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the table changes ``compute_changes`` returns for each micro-batch."""
    return commit_each_batch(
        stream, folder, lambda df: folder.write(compute_changes(df)), every
    )


def commit_each_batch(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: Callable[[DataFrame], Mapping[str, Any] | None],
    every: str | None = None,
    reads_once: bool = False,
    stateless: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    Its writes to ``folder`` and any metadata it returns are committed atomically with the batch
    id, so a batch that Spark replays after a restart is skipped. ``every`` is the trigger interval
    (e.g. ``"1 minute"``); by default the query processes all available data and stops.

    Each batch is first materialized to a scratch table, unless ``write_batch`` reads it only once
    (``reads_once``) or the stream is ``stateless``, in which case its source can be re-read.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = folder.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if folder.facts.get("stream_id", stream_id) != stream_id:
            # Batch ids would restart, and new batches would be skipped as already committed.
            raise RuntimeError(
                f"{checkpoint} is not the checkpoint that this folder was fed from."
            )
        if batch_id < folder.facts.get(STREAM_BATCHES, 0):
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        folder.discard_uncommitted()
        with scratch_scope():
            if not (reads_once or stateless):
                # Read back in the folder's session, since a stateful stream's session disables AQE.
                batch_df = materialize(batch_df, "batch", folder.spark)
            facts = write_batch(batch_df) or {}
        folder.commit(**facts, **{STREAM_BATCHES: batch_id + 1}, stream_id=stream_id)

    checkpoint = folder.path("_checkpoint")
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with using_settings(folder.spark, _get_stream_settings(folder.spark)):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Default to the RocksDB state store and, in local mode, cap shuffle partitions at one per core."""
    conf, sc = spark.conf, spark.sparkContext
    settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if not conf.get(name, None)
    }
    if sc.master.startswith("local"):
        partitions_key = "spark.sql.shuffle.partitions"
        settings[partitions_key] = str(
            min(int(conf.get(partitions_key)), sc.defaultParallelism)
        )
    return settings
