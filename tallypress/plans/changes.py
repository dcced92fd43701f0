"""Jobs that apply logged writes and publish new tables without modifying their inputs.

An output folder can be the source of the next run, which then continues from its last id. Jobs
with non-idempotent writes also record the last ``seq`` as a high-water mark, and exclude older
requests.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.operators import changes, decoding, views
from tallypress.operators.replay import Replay, audit_requests
from tallypress.sources.outputs import OutputFolder, Overwrite
from tallypress.sources.progress import LogProgress
from tallypress.sources.tables import (
    Source,
    read_table,
    read_tables,
    read_last_id,
    read_high_water_marks,
    write_table,
)
from tallypress.streaming.live_tables import LiveTables, compute_batch_ranges

log = logging.getLogger(__name__)


def resolve_last_id(source: Source, article: DataFrame, liker: DataFrame) -> int:
    """Return the last article id assigned before the source's log is applied."""
    return changes.get_max_article_id(
        article, liker, read_last_id(article.sparkSession, source)
    )


def open_replay(spark: SparkSession, source: Source) -> Replay:
    """Create a replay of the source's pending requests against its stored tables."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    pending = LogProgress(source, requests).pending
    return Replay(article, liker, pending, resolve_last_id(source, article, liker))


def open_live_tables(
    spark: SparkSession, source: Source, output: str | None
) -> LiveTables:
    """Open the state in ``output``, initializing it from the source's tables if none exists."""
    live = LiveTables(OutputFolder(spark, output))
    if not live.is_started:
        article, liker = read_tables(spark, source, "article", "liker")
        last_seq = read_high_water_marks(spark, source).get("last_seq")
        live.start_from(
            article, liker, resolve_last_id(source, article, liker), last_seq
        )
    return live


def insert_articles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the posted articles with consecutive ids, and store the last id."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    progress = LogProgress(source, requests)
    folder = OutputFolder(spark, output)
    last_id = resolve_last_id(source, article, liker)
    updated, last_id = changes.insert_articles(article, progress.pending, last_id)
    progress.commit(folder, {"article": updated}, last_id=last_id)
    return folder.read("article")


def update_articles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each stored article's content with its author's latest edit."""
    updated = changes.update_articles(
        *read_tables(spark, source, "article", "request_log")
    )
    return write_table(
        updated, output, "article", **read_high_water_marks(spark, source)
    )


def upsert_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert votes on stored articles: update if exactly one row matches, otherwise insert."""
    liker, article, requests = read_tables(
        spark, source, "liker", "article", "request_log"
    )
    progress = LogProgress(
        source, requests.filter("method = 'PATCH'"), "last_vote_seq", "liker"
    )
    folder = OutputFolder(spark, output)
    progress.commit(
        folder, {"liker": changes.upsert_votes(liker, article, progress.pending)}
    )
    return folder.read("liker")


def delete_as_moderator(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remove the articles deleted by moderators, and report the number removed."""
    return _apply_deletes(spark, source, output, changes.delete_as_moderator)


def delete_as_owner(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Remove the articles deleted by their own authors, and report the number removed."""
    return _apply_deletes(spark, source, output, changes.delete_as_owner)


def apply_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay a mixed log in order, publish both tables and rejected writes, and return articles."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    progress = LogProgress(source, requests)
    folder = OutputFolder(spark, output)
    replay = Replay(
        article, liker, progress.pending, resolve_last_id(source, article, liker)
    )
    tables = {
        "article": replay.final_articles(),
        "liker": replay.final_votes(),
        "rejected_writes": replay.rejected_writes(),
    }
    counts = {"created": replay.created_count, "removed": replay.deleted_count}
    progress.commit(folder, tables, last_id=replay.last_id, **counts)
    return folder.read("article")


def apply_changes_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay a mixed log in order and publish only the vote table."""
    return write_table(open_replay(spark, source).final_votes(), output, "liker")


def apply_changes_in_batches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Replay a mixed log in evenly sized, separately committed batches, and return the ledger.

    A rerun with the same ``output`` skips batches whose digest was already committed. In any
    other batch, requests up to the last applied ``seq`` are routed to ``late_requests``.
    """
    live = open_live_tables(spark, source, output)
    requests = read_table(spark, source, "request_log")
    for batch, first_seq, last_seq, digest in compute_batch_ranges(requests, batches):
        if stop_after is not None and batch > stop_after:
            break
        if not live.has_taken(digest):
            in_batch = F.col("seq").between(first_seq, last_seq)
            live.apply(requests.filter(in_batch), max(batch, live.next_batch), digest)
    return live.folder.read("ledger")


def raw_log_to_feed(
    spark: SparkSession, source: Source, signing_key: str, output: str | None = None
) -> DataFrame:
    """Decode, authenticate, validate and apply the raw log, then publish the moderator feed.

    All five tables are committed atomically at the end.
    """
    raw_log, article, liker = read_tables(spark, source, "raw_log", "article", "liker")
    folder = OutputFolder(spark, output)
    # Not named request_log, or a run that continues from this folder would apply it again.
    folder.write({"applied_requests": decoding.decode_raw_log(raw_log, signing_key)})
    progress = LogProgress(source, folder.read("applied_requests"), "last_raw_seq")
    replay = Replay(
        article, liker, progress.pending, resolve_last_id(source, article, liker)
    )
    folder.write(
        {
            "outcomes": audit_requests(replay.outcomes()),
            "article": replay.final_articles(),
            "liker": replay.final_votes(),
        }
    )
    feed = views.moderator_feed(folder.read("article"), folder.read("liker"))
    progress.commit(folder, {"moderator_feed": Overwrite(feed)}, last_id=replay.last_id)
    return folder.read("moderator_feed")


def _apply_deletes(
    spark: SparkSession,
    source: Source,
    output: str | None,
    without_deleted: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    article, requests = read_tables(spark, source, "article", "request_log")
    folder = OutputFolder(spark, output)
    folder.write({"article": without_deleted(article, requests)})
    initial_count, max_id = article.agg(F.count("*"), F.max("id_article")).first()
    removed_count = initial_count - folder.read("article").count()
    folder.commit(
        removed=removed_count,
        **{"last_id": max_id, **read_high_water_marks(spark, source)},
    )
    log.info("Removed %d of %d articles.", removed_count, initial_count)
    return folder.read("article")
