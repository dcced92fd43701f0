"""Find pairs of accounts with near-identical votes without an all-pairs comparison.

This is an exact set-similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008). With
each user's votes sorted by ascending frequency, two vote sets can only meet the threshold if their
prefixes overlap. Popular articles therefore generate few candidate pairs, but still count in full
when a candidate pair is verified.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import DISLIKE, LIKE, is_valid_vote
from tallypress.support.frames import repartition_by
from tallypress.support.scratch import materialize, materialize_with_metrics
from tallypress.support.skew import HotKeys, skew_join
from tallypress.support.timeline import Timeline, total

_VOTE_COLUMNS = ["id_article", "like_status"]
_VOTERS_PER_TASK = 1024


def find_lockstep_voters(
    liker: DataFrame,
    min_similarity: float = 0.7,
    min_votes: int = 10,
    sheet_votes: int = 4096,
) -> DataFrame:
    """Return voter pairs whose vote sets have a Jaccard similarity of at least ``min_similarity``.

    Only voters with at least ``min_votes`` votes are considered. Vote sets are compared in hash
    buckets of about ``sheet_votes`` votes, which only affects performance.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    votes = liker.filter(is_valid_vote()).select("username", *_VOTE_COLUMNS)
    distinct_votes = votes.distinct()
    vote_counts = distinct_votes.groupBy("username").agg(F.count("*").alias("size"))
    eligible_votes = materialize(
        skew_join(
            distinct_votes,
            vote_counts.filter(F.col("size") >= min_votes),
            ["username"],
            like=votes,
        ),
        "ballots",
    )
    candidates = materialize(
        _find_candidate_pairs(eligible_votes, threshold), "candidates"
    )
    return (
        _count_shared_votes(candidates, eligible_votes, sheet_votes)
        .filter(_similarity_condition_sql(threshold, "shared", "size_x", "size_y"))
        .selectExpr(
            "least(user_x, user_y) AS user_a",
            "greatest(user_x, user_y) AS user_b",
            "shared",
            "shared / (size_x + size_y - shared) AS similarity",
        )
    )


def _similarity_condition_sql(
    threshold: Fraction, overlap: str, size_x: str, size_y: str
) -> str:
    """Build a SQL predicate for Jaccard similarity >= ``threshold`` using integer arithmetic."""
    union_size = f"({size_x}) + ({size_y}) - ({overlap})"
    return f"({overlap}) * {threshold.denominator} >= ({union_size}) * {threshold.numerator}"


def _find_candidate_pairs(votes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return user pairs (x, y) that pass the prefix filter, where y has no more votes than x."""
    frequencies = votes.groupBy(_VOTE_COLUMNS).agg(F.count("*").alias("voters"))
    votes_with_frequency = skew_join(votes, frequencies, _VOTE_COLUMNS)
    rarest_first = Timeline(
        votes_with_frequency, ["username"], ["voters", *_VOTE_COLUMNS]
    )
    # ``rest`` (the suffix length) bounds the overlap of two sets whose first shared vote is this
    # one. A set's best possible match is its own suffix; among sets at least as large, the best
    # possible match has the same size.
    prefix_votes, metrics = materialize_with_metrics(
        rarest_first.add(votes_with_frequency, position=total(F.lit(1)))
        .withColumn("rest", F.expr("size - position + 1"))
        .filter("voters > 1")
        .filter(_similarity_condition_sql(threshold, "rest", "size", "rest")),
        "leading-votes",
        crowded=F.count_if(F.col("voters") > _VOTERS_PER_TASK),
    )
    prefix_votes = prefix_votes.select(*_VOTE_COLUMNS, "username", "size", "rest")
    x, y = (
        prefix_votes.toDF(*_VOTE_COLUMNS, f"user_{s}", f"size_{s}", f"rest_{s}")
        for s in "xy"
    )
    y = y.filter(_similarity_condition_sql(threshold, "rest_y", "size_y", "size_y"))
    hot_keys = (
        HotKeys.find(x, _VOTE_COLUMNS, limit=_VOTERS_PER_TASK)
        if metrics["crowded"]
        else HotKeys.none(x, _VOTE_COLUMNS)
    )
    return (
        repartition_by(hot_keys.scatter(x), hot_keys.join_keys)
        .join(hot_keys.replicate(y), hot_keys.join_keys)
        .filter("size_y < size_x OR (size_y = size_x AND user_y < user_x)")
        .filter(
            _similarity_condition_sql(
                threshold, "least(rest_x, rest_y)", "size_x", "size_y"
            )
        )
        .select("user_x", "size_x", "user_y", "size_y")
        .distinct()
    )


def _count_shared_votes(
    candidates: DataFrame, votes: DataFrame, sheet_votes: int
) -> DataFrame:
    """Add ``shared`` to each candidate pair without collecting a large vote set into one row.

    Each user's votes are hashed into a power-of-two number of buckets. A vote in bucket i of the
    larger set can only be in bucket i % n of the smaller set, where n is that set's bucket count.
    """

    def bucket_count_sql(size_col: str) -> str:
        return f"shiftleft(1L, int(ceil(log2(ceil({size_col} / {sheet_votes})))))"

    buckets = votes.groupBy(
        "username",
        F.expr(f"pmod(xxhash64(id_article), {bucket_count_sql('size')}) AS sheet"),
    ).agg(
        F.struct(
            F.expr(
                f"collect_list(if(like_status = {LIKE}, id_article, NULL)) AS liked"
            ),
            F.expr(
                f"collect_list(if(like_status = {DISLIKE}, id_article, NULL)) AS disliked"
            ),
        )
    )
    joined = bucket_pairs = candidates.selectExpr(
        "*", f"explode(sequence(0, {bucket_count_sql('size_x')} - 1)) AS sheet_x"
    ).withColumn("sheet_y", F.expr(f"sheet_x % {bucket_count_sql('size_y')}"))
    for side in "xy":
        join_keys = [f"user_{side}", f"sheet_{side}"]
        joined = skew_join(
            joined, buckets.toDF(*join_keys, side), join_keys, like=bucket_pairs
        )
    overlap_sql = "size(array_intersect(x.{0}, y.{0}))"
    return joined.groupBy(candidates.columns).agg(
        F.expr(
            f"sum({overlap_sql.format('liked')} + {overlap_sql.format('disliked')}) AS shared"
        )
    )
