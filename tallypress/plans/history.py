"""Jobs that reconstruct history by replaying the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.operators import history, replay
from tallypress.plans.changes import resolve_last_id, open_replay
from tallypress.sources.progress import LogProgress
from tallypress.sources.tables import Source, read_tables, write_table


def audit_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each request's status code and reason, given all preceding requests."""
    outcomes = replay.audit_requests(open_replay(spark, source).outcomes())
    return write_table(outcomes, output, "outcomes")


def response_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the status line returned for each request, to match against client reports."""
    return replay.build_response_messages(open_replay(spark, source).outcomes())


def affected_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count each day's accepted and rejected requests, and the articles affected by writes."""
    return replay.count_affected_rows(open_replay(spark, source).outcomes())


def article_lifetimes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every article's lifetime: when it was created and, if deleted, when and by whom."""
    return open_replay(spark, source).lifetimes


def list_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the articles returned by each request for the full feed."""
    return open_replay(spark, source).list_sizes()


def state_after_write(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the article and vote counts returned by each accepted create, edit or vote."""
    states = history.state_after_write(open_replay(spark, source))
    return write_table(states, output, "write_history")


def read_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the content and vote counts returned by each article read."""
    return history.read_responses(open_replay(spark, source))


def article_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish every version of every article with its validity interval (SCD Type 2)."""
    versions = history.article_versions(open_replay(spark, source))
    return write_table(versions, output, "article_versions")


def outdated_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Count each edited article's active votes that were cast on an earlier version."""
    return history.outdated_votes(open_replay(spark, source))


def feed_as_of(
    spark: SparkSession, source: Source, restore_point: int | None = None
) -> DataFrame:
    """Rebuild the publisher feed as of a ``seq``, by default the midpoint of the log's range."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    requests = LogProgress(source, requests).pending
    if restore_point is None:
        min_seq, max_seq = requests.agg(F.min("seq"), F.max("seq")).fillna(0).first()
        restore_point = (min_seq + max_seq) // 2
    last_id = resolve_last_id(source, article, liker)
    return history.feed_as_of(article, liker, requests, restore_point, last_id)


def feed_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the net changes needed to sync a replica of the publisher feed."""
    return write_table(
        history.feed_changes(open_replay(spark, source)), output, "feed_changes"
    )


def moderator_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each moderator's deletions: count, distinct authors and median article age."""
    return history.moderator_actions(open_replay(spark, source))
