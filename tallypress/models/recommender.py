"""Recommend articles based on each voter's topic mixture.

Articles are clustered into topics by who votes on them. The model assumes a voter picks a topic in
proportion to their past votes, or occasionally the whole site, then picks an article in proportion
to its likes.

All voters therefore share one ranking per topic. For a voter with n votes in a topic, the top k
unseen articles are within the first n + k ranks, so exact top-k retrieval is an equi-join on
(topic, rank). Matrix factorization would have to score every article for every voter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import LIKE
from tallypress.models.communities import BipartiteCommunities
from tallypress.operators.views import build_publisher_feed
from tallypress.operators.votes import VOTE_KEY
from tallypress.support.frames import repartition_by, union_by_name, top_n_per_group
from tallypress.support.parallel import run_in_parallel
from tallypress.support.scratch import materialize
from tallypress.support.skew import HotKeys, skew_join
from tallypress.support.timeline import Timeline, total

_TOPIC_KEYS = ["site_wide", "label"]
_SITE_WIDE_TOPIC = ["true AS site_wide", "0L AS label"]
# The next two hyperparameters were tuned on a validation split of the training votes.
# Weight of the site-wide prior, in pseudo-votes per voter.
_CURIOSITY = 5
# Fraction of all votes added to each topic's like count. A tiny topic often reflects only a few
# users' votes and would otherwise give them overconfident scores.
_TOPIC_SMOOTHING = 0.001
_RANKS_PER_ROW = 1024


class Recommender:
    """Trained on ``votes``: one row per (``id_article``, ``username``) with its ``like_status``."""

    def __init__(self, votes: DataFrame, article: DataFrame):
        self._votes = votes
        self._busy_voters = HotKeys.find(votes, ["username"])
        topics = BipartiteCommunities(votes, ["id_article"])
        self._rankings, self._tastes = run_in_parallel(
            votes.sparkSession,
            lambda: materialize(_rankings(votes, article, topics), "rankings"),
            lambda: materialize(_tastes(votes, topics), "tastes"),
        )

    def recommend(self, top_k: int = 10) -> DataFrame:
        """For each voter with a like, return the ``top_k`` articles they haven't voted on."""
        return self._best_unseen(self._tastes, top_k)

    def most_liked(self, top_k: int = 10) -> DataFrame:
        """Return the popularity baseline: the most liked articles each voter hasn't voted on."""
        return self._best_unseen(self._tastes.filter("site_wide"), top_k)

    def _best_unseen(self, preferences: DataFrame, top_k: int) -> DataFrame:
        # Explode ranks in two stages to spread very active voters across tasks and avoid skew.
        max_rank = f"seen + {top_k}"
        rank_chunks = preferences.selectExpr(
            "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW})) AS top"
        )
        candidate_ranks = repartition_by(
            rank_chunks, ["username", "label", "top"]
        ).selectExpr(
            "*",
            f"explode(sequence(top, least(top + {_RANKS_PER_ROW - 1}, {max_rank}))) AS rank",
        )
        ranked_articles = skew_join(
            candidate_ranks.drop("top", "seen"), self._rankings, [*_TOPIC_KEYS, "rank"]
        )
        score_expr = "topic_weight * topic_chance + site_weight * site_chance AS score"

        def select_top_unseen(candidates: DataFrame) -> DataFrame:
            unseen = (
                candidates.groupBy(VOTE_KEY)
                .agg(
                    F.max("score").alias("score"),
                    F.expr("bool_or(score IS NULL) AS voted"),
                )
                .filter("NOT voted")
            )
            return top_n_per_group(
                unseen, ["username"], [F.desc("score"), "id_article"], top_k
            )

        candidates = union_by_name(
            ranked_articles.selectExpr(*VOTE_KEY, score_expr),
            self._votes.select(VOTE_KEY),
        )
        recommendations = self._busy_voters.per_key(candidates, select_top_unseen)
        return recommendations.select("username", "place", "id_article", "score")


def evaluate_recommendations(
    recommendations: DataFrame, held_out: DataFrame
) -> dict[str, float | None]:
    """Return the user count, hit rate and number of distinct recommended articles.

    Only users with both recommendations and a held-out like are evaluated.
    """
    likes = held_out.filter(F.col("like_status") == LIKE).selectExpr(
        *VOTE_KEY, "true AS hit"
    )
    labelled = recommendations.join(
        likes.select("username").distinct(), "username"
    ).join(likes, VOTE_KEY, "left")
    metrics = labelled.selectExpr(
        "count_if(place = 1) AS users",
        "try_divide(count(DISTINCT if(hit, username, NULL)), count_if(place = 1)) AS hit_rate",
        "count(DISTINCT id_article) AS distinct_articles",
    )
    return metrics.first().asDict()


def _rankings(
    votes: DataFrame, article: DataFrame, topics: BipartiteCommunities
) -> DataFrame:
    """Rank articles by likes and compute their selection probability, per topic and site-wide."""
    like_counts = build_publisher_feed(article.select("id_article"), votes).select(
        "id_article", "nblikes"
    )
    topic_articles = union_by_name(
        like_counts.selectExpr("*", *_SITE_WIDE_TOPIC),
        like_counts.join(topics.items, "id_article").selectExpr(
            "*", "false AS site_wide"
        ),
    ).selectExpr(*_TOPIC_KEYS, "id_article", "nblikes", "-nblikes AS fewer_likes")
    rank_window = Timeline(topic_articles, _TOPIC_KEYS, ["fewer_likes", "id_article"])
    topic_totals = topic_articles.groupBy(_TOPIC_KEYS).agg(
        F.sum("nblikes").alias("topic_likes")
    )
    likes = F.col("nblikes")
    total_votes = max(topics.vote_count, 1)
    return rank_window.hot.join(
        rank_window.add(topic_articles, rank=total(F.lit(1))), topic_totals
    ).select(
        *_TOPIC_KEYS,
        "rank",
        "id_article",
        (likes / (F.col("topic_likes") + _TOPIC_SMOOTHING * total_votes)).alias(
            "topic_chance"
        ),
        (likes / total_votes).alias("site_chance"),
    )


def _tastes(votes: DataFrame, topics: BipartiteCommunities) -> DataFrame:
    """Compute per-topic and site-wide vote counts (``seen``) and weights for voters with a like."""
    voters = (
        votes.groupBy("username")
        .agg(F.count("*").alias("all_votes"), F.max("like_status").alias("best"))
        .filter(F.col("best") == LIKE)
    )
    topic_counts = (
        topics.labelled_votes()
        .groupBy("username", "label")
        .agg(F.count("*").alias("seen"))
    )
    topic_counts = skew_join(topic_counts, voters, ["username"], like=votes)
    return union_by_name(
        voters.selectExpr("*", *_SITE_WIDE_TOPIC, "all_votes AS seen"),
        topic_counts.selectExpr("*", "false AS site_wide"),
    ).selectExpr(
        "username",
        *_TOPIC_KEYS,
        "seen",
        f"if(site_wide, 0, seen) / (all_votes + {_CURIOSITY}) AS topic_weight",
        f"{_CURIOSITY} / (all_votes + {_CURIOSITY}) AS site_weight",
    )
