"""Engagement reports on authors, voters and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import engagement
from tallypress.sources.schemas import STORED_TABLES
from tallypress.sources.tables import Source, read_table, read_tables


def author_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each author's articles and the votes they received."""
    return engagement.author_scorecard(*read_tables(spark, source, *STORED_TABLES))


def voter_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each voter's activity and favourite author."""
    return engagement.voter_profile(*read_tables(spark, source, "liker", "article"))


def top_articles_by_month(
    spark: SparkSession, source: Source, size: int = 10
) -> DataFrame:
    """Rank the top-rated articles of each publication month."""
    return engagement.top_articles_by_month(
        *read_tables(spark, source, "article", "liker"), size
    )


def moderation_queue(
    spark: SparkSession, source: Source, min_votes: int = 5
) -> DataFrame:
    """List mostly disliked articles, with a score that discounts low vote counts."""
    return engagement.moderation_queue(
        *read_tables(spark, source, "article", "liker"), min_votes
    )


def author_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the authors who keep publishing in the months after their first article."""
    return engagement.author_retention(read_table(spark, source, "article"))
