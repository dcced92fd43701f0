"""Jobs that run a streaming query over all available input and return its output table.

With an ``inbox``, a job processes the files that have arrived in ``<inbox>/<log name>`` since its
last run with the same ``output``. Without one, it incrementally backfills from the source's
stored log files, in at least ``batches`` micro-batches. For a long-running stream, call
:mod:`tallypress.streaming` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.operators.votes import attach_counts
from tallypress.plans.changes import open_live_tables
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import Source, read_table, read_tables
from tallypress.streaming import security, visits, votes
from tallypress.streaming.inbox import backfill, read_inbox
from tallypress.streaming.live_tables import compute_batch_ranges

BACKFILL_BATCHES = 3


def stream_current_votes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain the latest vote per user and article, regardless of arrival order."""
    folder = OutputFolder(spark, output)
    vote_log = _open_log("vote_log", source, inbox, folder, batches)
    votes.stream_current_votes(vote_log, folder).awaitTermination()
    return folder.read("current_votes")


def stream_vote_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain vote counts per article as users cast or change votes."""
    folder = OutputFolder(spark, output)
    article, liker = read_tables(spark, source, "article", "liker")
    vote_log = _open_log("vote_log", source, inbox, folder, batches)
    votes.stream_vote_counts(vote_log, liker, folder).awaitTermination()
    return attach_counts(article.select("id_article"), folder.read("counts"))


def stream_trending_articles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain the top five articles by likes in each six-hour sliding window."""
    folder = OutputFolder(spark, output)
    vote_log = _open_log("vote_log", source, inbox, folder, batches)
    votes.stream_trending_articles(vote_log, folder).awaitTermination()
    return folder.read("trending")


def stream_token_audit(
    spark: SparkSession,
    source: Source,
    signing_key: str,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Count anonymous, valid and invalid requests per hour, and record the invalid ones."""
    folder = OutputFolder(spark, output)
    raw_log = _open_log("raw_log", source, inbox, folder, batches)
    security.stream_token_audit(raw_log, signing_key, folder).awaitTermination()
    return folder.read("hourly_requests")


def stream_login_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Record an alert for each username with at least five failed logins in a ten-minute window."""
    folder = OutputFolder(spark, output)
    users = read_table(spark, source, "utilisateur")
    login_log = _open_log("login_log", source, inbox, folder, batches)
    security.stream_login_alerts(login_log, users, folder).awaitTermination()
    return folder.read("alerts")


def stream_session_writes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Join each write request to the latest login whose session covers it."""
    folder = OutputFolder(spark, output)
    users = read_table(spark, source, "utilisateur")
    requests = _open_log("request_log", source, inbox, folder, batches)
    login_log = _open_log("login_log", source, inbox, folder, batches)
    security.stream_session_writes(
        requests, login_log, users, folder
    ).awaitTermination()
    return folder.read("session_writes")


def stream_user_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Sessionize each user's requests into visits, using a 30-minute inactivity gap."""
    folder = OutputFolder(spark, output)
    requests = _open_log("request_log", source, inbox, folder, batches)
    visits.stream_user_visits(requests, folder).awaitTermination()
    return folder.read("visits")


def stream_apply_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    inbox: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Incrementally update articles, votes and counts from requests arriving in ``seq`` order."""
    live_tables = open_live_tables(spark, source, output)
    input_path = (
        f"{inbox}/request_log"
        if inbox
        else live_tables.folder.path("request_log_inbox/*")
    )

    def process_available_files() -> None:
        live_tables.follow(
            read_inbox(spark, input_path, "request_log"), stateless=True
        ).awaitTermination()

    if inbox:
        process_available_files()
    else:
        # Order matters here, so stage the stored log one seq range at a time. Each batch folder
        # is named by its content digest, so only batches that are already staged are skipped.
        requests = read_table(spark, source, "request_log")
        for _, first_seq, last_seq, digest in compute_batch_ranges(requests, batches):
            batch_dir = f"request_log_inbox/{digest}"
            if not live_tables.folder.holds(f"{batch_dir}/_SUCCESS"):
                batch_df = requests.filter(F.col("seq").between(first_seq, last_seq))
                batch_df.write.parquet(
                    live_tables.folder.path(batch_dir), mode="append"
                )
            process_available_files()
    return live_tables.articles_with_counts()


def _open_log(
    name: str, source: Source, inbox: str | None, folder: OutputFolder, batches: int
) -> DataFrame:
    if inbox:
        return read_inbox(folder.spark, f"{inbox}/{name}", name)
    return backfill(source, name, folder, batches)
