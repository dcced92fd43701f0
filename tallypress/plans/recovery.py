"""Jobs that rebuild tables from the request log using different rules than the service applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.functions.names import folded_name
from tallypress.operators import recovery
from tallypress.operators.replay import Replay
from tallypress.operators.votes import apply_votes
from tallypress.plans.changes import resolve_last_id, open_replay
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.progress import LogProgress
from tallypress.sources.tables import Source, read_tables, write_table
from tallypress.support.parallel import run_in_parallel


def compact_request_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish a recovery log: the request log without reads, rejections and overwritten writes."""
    return write_table(
        recovery.build_recovery_log(open_replay(spark, source)), output, "request_log"
    )


def rollback_forged_writes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the tables after a signing key leak, excluding writes with no matching login.

    Excluded writes are saved to ``suspect_writes``. Returns each article's repair outcome.
    """
    article, liker, requests, login_log, users = read_tables(
        spark, source, "article", "liker", "request_log", "login_log", "utilisateur"
    )
    progress = LogProgress(source, requests)
    folder = OutputFolder(spark, output)
    replay_args = (
        article,
        liker,
        progress.pending,
        resolve_last_id(source, article, liker),
    )

    def write_repaired_tables() -> None:
        suspect_writes = recovery.suspect_writes(progress.pending, login_log, users)
        folder.write({"suspect_writes": suspect_writes})
        replay = recovery.replay_excluding(
            *replay_args, undone=folder.read("suspect_writes")
        )
        tables = {"article": replay.final_articles(), "liker": replay.final_votes()}
        progress.commit(folder, tables, last_id=replay.last_id)

    compromised_replay, _ = run_in_parallel(
        spark, lambda: Replay(*replay_args), write_repaired_tables
    )
    return recovery.classify_repairs(
        folder.read("article"), folder.read("liker"), compromised_replay
    )


def collated_replay(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the log with a username collation that ignores case, accents and trailing spaces.

    Votes and deletes use the database's collation; edits use the service's own exact comparison.
    The result flags articles whose vote counts differ from those of an exact-match replay.
    """
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    progress = LogProgress(source, requests)
    folder = OutputFolder(spark, output)
    replay_args = (
        article,
        liker,
        progress.pending,
        resolve_last_id(source, article, liker),
    )

    def write_collated_tables() -> None:
        replay = Replay(*replay_args, name_key=folded_name)
        votes = apply_votes(liker, replay.accepted_votes(), folded_name)
        tables = {"article": replay.final_articles(), "liker": votes}
        progress.commit(folder, tables, last_id=replay.last_id)

    exact_votes, _ = run_in_parallel(
        spark, lambda: Replay(*replay_args).final_votes(), write_collated_tables
    )
    return recovery.flag_count_mismatches(
        folder.read("article"), folder.read("liker"), exact_votes
    )
