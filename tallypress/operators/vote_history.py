"""Vote count history derived from a vote log, accounting for repeated and reversed votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.rules import DISLIKE, LIKE, is_valid_vote
from tallypress.operators.votes import (
    VOTE_KEY,
    count_votes_by_pair,
    apply_count_deltas,
    count_votes,
)
from tallypress.support.frames import deduplicate_log
from tallypress.support.timeline import Timeline, previous


def classify_vote_transitions(vote_log: DataFrame, liker: DataFrame) -> DataFrame:
    """Classify each vote as ``new``, ``repeat`` or ``change``, and add its count deltas.

    A vote replaces the previous vote for the same (article, user) pair or, if there is none, all
    the rows stored for that pair.
    """
    votes = vote_log.filter(is_valid_vote())
    timeline = Timeline(votes, VOTE_KEY, ["seq"])
    with_previous = timeline.add(
        deduplicate_log(votes, *VOTE_KEY, "like_status"), before=previous("like_status")
    )
    transition = f"""CASE
        WHEN before IS NOT NULL THEN if(before = like_status, 'repeat', 'change')
        WHEN stored_rows IS NULL THEN 'new'
        WHEN stored_rows = if(like_status = {LIKE}, nblikes, nbdislikes) THEN 'repeat'
        ELSE 'change' END"""
    return timeline.hot.join(with_previous, count_votes_by_pair(liker), "left").select(
        "seq",
        *VOTE_KEY,
        "like_status",
        F.expr(transition).alias("transition"),
        *_count_delta_columns(),
    )


def compute_daily_vote_totals(vote_log: DataFrame, liker: DataFrame) -> DataFrame:
    """Return each article's end-of-day vote totals for every day on which it received votes.

    Votes are pre-aggregated to one row per (article, user, day), so no window partition has more
    rows than the log has days. Days are derived from ``ts``, but among a user's votes the highest
    ``seq`` takes precedence.
    """
    votes = deduplicate_log(
        vote_log.filter(is_valid_vote()),
        *VOTE_KEY,
        "like_status",
        F.to_date("ts").alias("day"),
    )
    pair_window = Window.partitionBy(VOTE_KEY).orderBy("day")
    article_window = Window.partitionBy("id_article").orderBy("day")
    end_of_day_votes = (
        votes.groupBy(*VOTE_KEY, "day")
        .agg(
            F.count("*").alias("votes_cast"),
            F.max("seq").alias("seq"),
            F.max_by("like_status", "seq").alias("like_status"),
        )
        .withColumn("like_status", F.max_by("like_status", "seq").over(pair_window))
        .withColumn("before", F.lag("like_status").over(pair_window))
    )
    delta_columns = ["like_delta", "dislike_delta"]
    cumulative_deltas = (
        end_of_day_votes.join(count_votes_by_pair(liker), VOTE_KEY, "left")
        .select("id_article", "day", "votes_cast", *_count_delta_columns())
        .groupBy("id_article", "day")
        .agg(*[F.sum(name).alias(name) for name in ["votes_cast", *delta_columns]])
        .withColumns({name: F.sum(name).over(article_window) for name in delta_columns})
    )
    return apply_count_deltas(
        cumulative_deltas.join(count_votes(liker), "id_article", "left")
    )


def _count_delta_columns() -> list[Column]:
    """Build the count deltas for replacing ``before``, or the stored rows, with ``like_status``."""
    return [
        F.expr(
            f"bigint(like_status = {status}) - coalesce(bigint(before = {status}), {count_column}, 0)"
        ).alias(name)
        for name, status, count_column in [
            ("like_delta", LIKE, "nblikes"),
            ("dislike_delta", DISLIKE, "nbdislikes"),
        ]
    ]
