"""Jobs that analyze the vote graph between users and articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import graph, lockstep, related
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import Source, read_table, read_tables


def related_articles(spark: SparkSession, source: Source, size: int = 5) -> DataFrame:
    """Return each article's top related articles by Jaccard similarity of their likers."""
    return related.find_related_articles(
        *read_tables(spark, source, "liker", "article"), size
    )


def lockstep_voters(
    spark: SparkSession, source: Source, min_similarity: float = 0.7
) -> DataFrame:
    """Find accounts that vote almost identically, a sign of sockpuppet accounts."""
    return lockstep.find_lockstep_voters(
        read_table(spark, source, "liker"), min_similarity
    )


def author_reputation(
    spark: SparkSession, source: Source, steps: int = 20
) -> DataFrame:
    """Score users with PageRank, so that likes from reputable users carry more weight."""
    return graph.author_reputation(
        *read_tables(spark, source, "liker", "article"), steps
    )


def vote_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of authors linked by reciprocal likes."""
    return graph.vote_rings(*read_tables(spark, source, "liker", "article"))


def dense_vote_core(
    spark: SparkSession, source: Source, output: str | None = None, min_likes: int = 5
) -> DataFrame:
    """Publish the articles and voters in the k-core of the like graph; return the articles."""
    liker, article = read_tables(spark, source, "liker", "article")
    core_articles, core_voters = graph.dense_vote_core(liker, article, min_likes)
    folder = OutputFolder(spark, output)
    folder.commit({"core_articles": core_articles, "core_voters": core_voters})
    return folder.read("core_articles")
