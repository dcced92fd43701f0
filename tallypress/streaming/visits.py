"""Incrementally sessionize each authenticated user's requests into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallypress.functions.rules import is_write, is_authenticated
from tallypress.functions.times import MINUTE, floor_time
from tallypress.sources.outputs import DELETED_COLUMN, Change, OutputFolder, Upsert
from tallypress.streaming.repeats import deduplicate_stream
from tallypress.streaming.sink import start_table_sink
from tallypress.support.frames import union_by_name

_VISIT_KEY = ["username", "first_ts"]
# A visit's end time never decreases, so a scan from a given day onward sees its latest version.
_LAST_DAY_PARTITION_EXPR = "unix_date(date(last_ts))"


def stream_user_visits(
    requests: DataFrame,
    folder: OutputFolder,
    gap_seconds: int = 30 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``visits``: sequences of a user's requests with no gap longer than ``gap_seconds``.

    ``session_window`` either emits a visit only once a watermark closes it, or emits all visits
    after every batch. Here a batch updates only the affected visits, however late it arrives.
    """
    deduped_requests = deduplicate_stream(
        requests.filter(is_authenticated()).select(
            "seq", "ts", "username", is_write().alias("is_write")
        )
    )
    folder.declare(
        _LAST_DAY_PARTITION_EXPR,
        visits=_build_partial_visits(deduped_requests, gap_seconds).schema,
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, Change]:
        lower_bounds = batch_df.selectExpr(
            "username", f"ts - INTERVAL {gap_seconds} SECONDS AS last_ts"
        )
        stored_visits = folder.read_matching(
            "visits", lower_bounds, ["username"], onward=True
        )
        partial_visits = union_by_name(
            _build_partial_visits(batch_df, gap_seconds).withColumn(
                "stored", F.lit(False)
            ),
            stored_visits.withColumn("stored", F.lit(True)),
        )
        return {
            "visits": Upsert(
                _compute_visit_changes(partial_visits, gap_seconds), _VISIT_KEY
            )
        }

    return start_table_sink(deduped_requests, folder, compute_changes, every)


def _build_partial_visits(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate requests by user and tumbling window of ``gap_seconds``.

    A user's requests in one window always belong to the same visit, so even a very active user
    produces at most one partial visit per window.
    """
    return (
        requests.groupBy("username", floor_time("ts", gap_seconds).alias("span"))
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS requests"),
            F.expr("count_if(is_write) AS write_requests"),
        )
        .drop("span")
    )


def _compute_visit_changes(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Return new and updated visits, plus tombstones for stored visits merged into them."""
    user_window = Window.partitionBy("username").orderBy("first_ts", "stored")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_ts") <= prev_end_ts + F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    visit_window = Window.partitionBy("username", "start")
    return (
        partial_visits.withColumn("absorbed", is_within_gap.eqNullSafe(True))
        .withColumn(
            "start", F.max(F.expr("if(absorbed, NULL, first_ts)")).over(user_window)
        )
        .withColumns(
            {
                "last_ts": F.max("last_ts").over(visit_window),
                "requests": F.sum("requests").over(visit_window),
                "write_requests": F.sum("write_requests").over(visit_window),
                "grown": ~F.bool_and("stored").over(visit_window),
            }
        )
        .filter("if(absorbed, stored AND first_ts > start, grown)")
        .drop("stored", "start", "grown")
        .withColumnRenamed("absorbed", DELETED_COLUMN)
    )
