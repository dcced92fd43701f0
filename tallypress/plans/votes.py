"""Jobs over stored votes and the vote log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.operators import vote_history, votes
from tallypress.sources.tables import Source, read_table, read_tables


def vote_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count likes and dislikes per article id, whether or not the article exists."""
    return votes.count_votes(read_table(spark, source, "liker"))


def voter_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List the users who liked and disliked each article id, whether or not the article exists."""
    return votes.build_voter_lists(read_table(spark, source, "liker"))


def voter_pages(
    spark: SparkSession, source: Source, page_size: int = 1000
) -> DataFrame:
    """Paginate each article's voters, for voter lists too large for a single column value."""
    return votes.paginate_voters(read_table(spark, source, "liker"), page_size)


def vote_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return vote totals for each article id in the request log, or 0 for missing articles."""
    return votes.compute_vote_totals(
        *read_tables(spark, source, "liker", "article", "request_log")
    )


def vote_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored votes for the (article, user) pairs in the vote log."""
    return votes.lookup_votes(*read_tables(spark, source, "liker", "vote_log"))


def articles_with_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Left join articles to their votes, keeping articles that have none."""
    return votes.join_articles_with_votes(
        *read_tables(spark, source, "article", "liker")
    )


def article_turnout(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's vote counts and distinct voter count, to expose duplicate votes."""
    voter_count = F.expr(
        "count(DISTINCT if(like_status IN (1, -1), voter, NULL)) AS voters"
    )
    article, liker = read_tables(spark, source, "article", "liker")
    return votes.group_by_article(article, liker, *votes.vote_count_aggs(), voter_count)


def counts_after_vote_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's vote counts after upserting the vote log into the stored votes."""
    article, liker, vote_log = read_tables(
        spark, source, "article", "liker", "vote_log"
    )
    merged_votes = votes.upsert_votes(liker, votes.get_latest_votes(vote_log))
    return votes.attach_counts(article, votes.count_votes(merged_votes))


def vote_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each logged vote as new, repeated or changed, with its like and dislike deltas."""
    return vote_history.classify_vote_transitions(
        *read_tables(spark, source, "vote_log", "liker")
    )


def daily_vote_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's end-of-day vote totals for every day on which it received votes."""
    return vote_history.compute_daily_vote_totals(
        *read_tables(spark, source, "vote_log", "liker")
    )
