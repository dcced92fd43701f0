"""Engagement reports for authors, voters and articles, built from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.functions.rules import is_valid_vote
from tallypress.functions.times import month_start
from tallypress.operators.views import build_publisher_feed
from tallypress.operators.votes import (
    COUNT_COLUMNS,
    VOTE_KEY,
    vote_count_aggs,
    count_votes,
    with_author,
)
from tallypress.support.frames import top_n_per_group


def author_scorecard(
    article: DataFrame, liker: DataFrame, users: DataFrame
) -> DataFrame:
    """Summarise each author's publishing activity and the votes their articles received."""
    author_stats = (
        build_publisher_feed(article.filter("username IS NOT NULL"), liker)
        .groupBy("username")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("max(date_publication) AS last_published"),
            F.expr("sum(nblikes) AS likes"),
            F.expr("sum(nbdislikes) AS dislikes"),
            F.expr("count_if(nblikes + nbdislikes = 0) AS unvoted_articles"),
        )
    )
    voter_counts = (
        with_author(liker.filter(is_valid_vote()).select(VOTE_KEY), article)
        .groupBy("author")
        .agg(F.count_distinct("username").alias("voters"))
        .withColumnRenamed("author", "username")
    )
    return (
        author_stats.join(voter_counts, "username", "left")
        .join(users.select("username", "role"), "username", "left")
        .selectExpr(
            "username",
            "role",
            "articles",
            "last_published",
            "likes",
            "dislikes",
            "coalesce(voters, 0) AS voters",
            "unvoted_articles",
            "try_divide(likes, likes + dislikes) AS like_share",
        )
    )


def voter_profile(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Return each voter's likes, dislikes, self-votes and most-liked author besides themselves."""
    votes = with_author(
        liker.filter(is_valid_vote()).select(*VOTE_KEY, "like_status"), article
    ).distinct()
    sort_key = "struct(-nblikes AS fewer_likes, author)"
    return (
        votes.groupBy("username", "author")
        .agg(*vote_count_aggs())
        .groupBy("username")
        .agg(
            F.expr("sum(nblikes) AS likes"),
            F.expr("sum(nbdislikes) AS dislikes"),
            F.expr("sum(if(author = username, nblikes + nbdislikes, 0)) AS self_votes"),
            F.expr("count(author) AS authors"),
            F.expr(
                f"min(if(author <> username AND nblikes > 0, {sort_key}, NULL)) AS best"
            ),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.author AS favourite_author",
            "coalesce(-best.fewer_likes, 0) AS favourite_likes",
        )
    )


def top_articles_by_month(
    article: DataFrame, liker: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` articles per publication month, ranked by likes minus dislikes."""
    output_columns = ["id_article", "username", *COUNT_COLUMNS, "score"]
    scored = (
        build_publisher_feed(article, liker)
        .withColumn("score", F.expr("nblikes - nbdislikes"))
        .select(month_start("date_publication").alias("month"), *output_columns)
    )
    ranked = top_n_per_group(scored, ["month"], [F.desc("score"), "id_article"], top_n)
    return ranked.select("month", "place", *output_columns)


def moderation_queue(
    article: DataFrame, liker: DataFrame, min_votes: int = 5, z: float = 1.96
) -> DataFrame:
    """Return mostly disliked articles; ``priority`` is the dislike share's Wilson lower bound."""
    n = F.expr("double(nblikes + nbdislikes)")
    p = F.col("nbdislikes") / n
    margin = z * F.sqrt(p * (1 - p) / n + z**2 / (4 * n * n))
    priority = (p + z**2 / (2 * n) - margin) / (1 + z**2 / n)
    disliked = count_votes(liker).filter("nbdislikes > nblikes").filter(n >= min_votes)
    queue = article.select("id_article", "username").join(disliked, "id_article")
    return queue.withColumn("priority", priority)


def author_retention(article: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by first publication month.

    The windows run over monthly aggregates, so each partition has at most one row per month.
    """
    monthly_counts = (
        article.filter("username IS NOT NULL")
        .groupBy("username", month_start("date_publication").alias("month"))
        .count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("username")))
    )
    months_since = "12 * (year(month) - year(cohort)) + month(month) - month(cohort)"
    return (
        monthly_counts.groupBy("cohort", F.expr(months_since).alias("months_since"))
        .agg(F.count("*").alias("active_authors"), F.sum("count").alias("articles"))
        .withColumn(
            "cohort_size", F.max("active_authors").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", F.expr("active_authors / cohort_size"))
    )
