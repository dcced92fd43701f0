"""Jobs that compute approximate results using compact sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import sketches
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import Source, read_table, read_tables


def approx_active_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save daily user sketches and use them to estimate daily and weekly active users.

    Existing sketches in ``output`` are merged in, so each run needs only the latest log.
    """
    daily_sketches = sketches.build_daily_user_sketches(
        read_table(spark, source, "request_log")
    )
    folder = OutputFolder(spark, output)
    if "user_sketches" in folder:
        daily_sketches = sketches.merge_user_sketches(
            folder.read("user_sketches"), daily_sketches
        )
    folder.commit({"user_sketches": daily_sketches})
    estimates = sketches.estimate_active_users(folder.read("user_sketches"), days=7)
    return estimates.withColumnRenamed("span_users", "weekly_users")


def approx_author_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct users who read or voted on each author's articles."""
    return sketches.estimate_author_reach(
        *read_tables(spark, source, "article", "liker", "request_log")
    )


def approx_vote_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of votes per article, by publication month."""
    return sketches.estimate_vote_quantiles(
        *read_tables(spark, source, "article", "liker")
    )


def approx_hot_articles(
    spark: SparkSession, source: Source, share: float = 0.004
) -> DataFrame:
    """Find heavy-hitter article ids by share of all requests, with estimated counts."""
    return sketches.estimate_hot_articles(
        read_table(spark, source, "request_log"), share
    )


def approx_vote_exists(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of existing votes and identify logged votes that are definitely new."""
    liker, vote_log = read_tables(spark, source, "liker", "vote_log")
    bloom_filter = sketches.VoteBloomFilter.build(liker)
    folder = OutputFolder(spark, output)
    folder.commit(
        {"vote_filter": bloom_filter.blocks},
        vote_filter_blocks=bloom_filter.block_count,
    )
    return _load_vote_filter(folder).screen(vote_log)


def screen_votes(spark: SparkSession, source: Source, vote_filter: str) -> DataFrame:
    """Check a later vote log against the Bloom filter saved by ``approx_vote_exists``."""
    bloom_filter = _load_vote_filter(OutputFolder(spark, vote_filter))
    return bloom_filter.screen(read_table(spark, source, "vote_log"))


def _load_vote_filter(folder: OutputFolder) -> sketches.VoteBloomFilter:
    return sketches.VoteBloomFilter(
        folder.read("vote_filter"), folder.facts["vote_filter_blocks"]
    )
