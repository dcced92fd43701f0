"""Alternative replays of a request log: compacted, without forged writes, or name-normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import is_write
from tallypress.operators.logins import requests_without_login
from tallypress.operators.replay import Replay
from tallypress.operators.views import build_publisher_feed
from tallypress.operators.votes import COUNT_COLUMNS, count_votes
from tallypress.support.frames import deduplicate_log, union_by_name
from tallypress.support.skew import anti_join, semi_join


def build_recovery_log(replay: Replay) -> DataFrame:
    """Return the minimal set of requests that reproduces the final tables and last id.

    Creates are retained even if the article is later deleted, because each consumes an id. The
    latest votes on deleted articles are also retained, because their rows remain in the table.
    """
    last_edits = (
        replay.accepted_edits()
        .groupBy("id_article")
        .agg(F.max("seq").alias("seq"))
        .join(replay.deletions(), "id_article", "left_anti")
    )
    last_votes = replay.last_votes.selectExpr("last_seq AS seq")
    required_requests = (replay.created, replay.deletions(), last_edits, last_votes)
    seqs = union_by_name(*[requests.select("seq") for requests in required_requests])
    return deduplicate_log(semi_join(replay.requests.filter(is_write()), seqs, ["seq"]))


def suspect_writes(
    requests: DataFrame, login_log: DataFrame, users: DataFrame
) -> DataFrame:
    """Return distinct authenticated writes with no matching session, keeping all columns."""
    writes = requests.filter(is_write())
    unmatched_writes = requests_without_login(writes, login_log, users)
    return deduplicate_log(semi_join(writes, unmatched_writes, ["seq"]))


def replay_excluding(
    article: DataFrame,
    liker: DataFrame,
    requests: DataFrame,
    last_id: int,
    undone: DataFrame,
) -> Replay:
    """Replay the log without applying the ``undone`` requests, preserving all article ids."""
    remaining = anti_join(requests, undone.filter("method <> 'POST'"), ["seq"])
    return Replay(
        article, liker, remaining, last_id, voided=undone.filter("method = 'POST'")
    )


def classify_repairs(
    article: DataFrame, liker: DataFrame, corrupted: Replay
) -> DataFrame:
    """Return the repaired articles with their vote counts and a ``repair`` label.

    The label is ``restored`` if the article is missing from the corrupted tables, ``corrected`` if
    its content or counts differ, and ``unchanged`` otherwise.
    """
    state = F.struct(F.sha2("contenu", 256).alias("text"), *COUNT_COLUMNS)
    corrupted_feed = build_publisher_feed(
        corrupted.final_articles(), corrupted.final_votes()
    )
    repair_type = (
        F.when(F.isnull("_before"), "restored")
        .when(F.col("_before") != state, "corrected")
        .otherwise("unchanged")
    )
    return (
        build_publisher_feed(article, liker)
        .join(
            corrupted_feed.select("id_article", state.alias("_before")),
            "id_article",
            "left",
        )
        .withColumn("repair", repair_type)
        .drop("_before")
    )


def flag_count_mismatches(
    article: DataFrame, liker: DataFrame, other_votes: DataFrame
) -> DataFrame:
    """Return articles with vote counts and a ``counts_differ`` flag against ``other_votes``."""
    other_counts = count_votes(other_votes).select(
        "id_article", F.struct(*COUNT_COLUMNS).alias("_other")
    )
    likes_differ, dislikes_differ = (
        F.col(name) != F.zeroifnull(F.col("_other")[name]) for name in COUNT_COLUMNS
    )
    joined = build_publisher_feed(article, liker).join(
        other_counts, "id_article", "left"
    )
    return joined.withColumn("counts_differ", likes_differ | dislikes_differ).drop(
        "_other"
    )
