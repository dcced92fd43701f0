"""Detect log patterns that indicate scraping or coordinated voting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import DISLIKE, is_valid_vote, is_authenticated
from tallypress.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    floor_div,
    from_epoch_micros,
)
from tallypress.operators.votes import VOTE_KEY, vote_count_aggs
from tallypress.support.frames import deduplicate_log
from tallypress.support.scratch import materialize
from tallypress.support.skew import semi_join
from tallypress.support.timeline import Timeline, latest, previous, total


def find_id_scan_runs(requests: DataFrame, min_reads: int = 10) -> DataFrame:
    """Find runs of requests in which a user reads consecutive article ids."""
    reads = requests.filter("method = 'GET' AND id_article IS NOT NULL").filter(
        is_authenticated()
    )
    user_timeline = Timeline(reads, ["username"], ["seq"])
    lagged_reads = user_timeline.add(
        deduplicate_log(reads, *VOTE_KEY), id_before=previous("id_article")
    )
    run_start_seq = F.expr("if(try_add(id_before, 1) = id_article, NULL, seq)")
    return (
        user_timeline.add(lagged_reads, first_seq=latest(run_start_seq))
        .filter("seq > first_seq")
        .groupBy("username", "first_seq")
        .agg(
            F.expr("max(seq) AS last_seq"),
            F.expr("min(id_before) AS first_id"),
            F.expr("max(id_article) AS last_id"),
            F.expr("count(*) + 1 AS reads"),
        )
        .filter(F.col("reads") >= min_reads)
    )


def find_dislike_bursts(
    vote_log: DataFrame, min_dislikes: int = 10, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find each article's sliding window with the most dislikes, if it reaches ``min_dislikes``.

    Each dislike emits +1 at its timestamp and -1 ``window_seconds`` later, so the running total
    is the number of dislikes in the window ending at each timestamp.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    votes = materialize(
        _filter_burst_candidates(vote_log, min_dislikes, window_micros), "burst-votes"
    )
    deltas = (
        votes.filter(F.col("like_status") == DISLIKE)
        .selectExpr(
            "id_article",
            f"stack(2, micros, 1, micros + {window_micros}, -1) AS (micros, change)",
        )
        .groupBy("id_article", "micros")
        .agg(F.sum("change").alias("change"))
    )
    article_timeline = Timeline(votes, ["id_article"], ["micros"])
    peaks = (
        article_timeline.add(deltas, in_span=total("change"))
        .filter(F.col("in_span") >= min_dislikes)
        .groupBy("id_article")
        .agg(F.expr("min_by(micros, (-in_span, micros)) AS peak"))
    )
    return (
        article_timeline.hot.join(votes, peaks)
        .filter(f"micros > peak - {window_micros} AND micros <= peak")
        .groupBy("id_article", from_epoch_micros(F.col("peak")).alias("window_end"))
        .agg(
            *vote_count_aggs(),
            F.expr(
                f"count(DISTINCT if(like_status = {DISLIKE}, username, NULL)) AS dislikers"
            ),
        )
        .selectExpr(
            "id_article",
            "window_end",
            "nbdislikes AS dislikes",
            "nblikes AS likes",
            "dislikers",
        )
    )


def _filter_burst_candidates(
    vote_log: DataFrame, min_dislikes: int, window_micros: int
) -> DataFrame:
    """Return the deduplicated votes that could fall within a burst.

    Any window fits in two adjacent time blocks of the same length, so a block can be pruned if
    its dislike count stays below the threshold when combined with either neighbour's.
    """
    votes = (
        vote_log.filter(is_valid_vote())
        .select("seq", *VOTE_KEY, "like_status", epoch_micros("ts").alias("micros"))
        .withColumn("block", floor_div(F.col("micros"), window_micros))
    )
    candidate_blocks = (
        votes.filter(F.col("like_status") == DISLIKE)
        .selectExpr("id_article", "explode(array(block, block + 1)) AS later_block")
        .groupBy("id_article", "later_block")
        .count()
        .filter(F.col("count") >= min_dislikes)
        .selectExpr(
            "id_article", "explode(array(later_block - 1, later_block)) AS block"
        )
    )
    return deduplicate_log(
        semi_join(votes, candidate_blocks, ["id_article", "block"]).drop("block")
    )
