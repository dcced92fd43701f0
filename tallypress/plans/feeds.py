"""Serving-layer jobs: the three feeds, bulk lookups and JSON exports.

Each feed and export is written to a folder of the same name in ``output``, replacing earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.rules import ANONYMOUS, MODERATOR, PUBLISHER
from tallypress.operators import views
from tallypress.sources.outputs import OutputFolder, Overwrite
from tallypress.sources.tables import Source, publish_table, read_table, read_tables
from tallypress.support.frames import union_by_name


def public_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the feed for anonymous readers: every article, without vote data."""
    feed = views.public_feed(read_table(spark, source, "article"))
    return publish_table(feed, output, "public_feed")


def publisher_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the publisher feed: every article with its like and dislike counts."""
    feed = views.build_publisher_feed(*read_tables(spark, source, "article", "liker"))
    return publish_table(feed, output, "publisher_feed")


def moderator_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the moderator feed: every article with its vote counts and voter usernames."""
    feed = views.moderator_feed(*read_tables(spark, source, "article", "liker"))
    return publish_table(feed, output, "moderator_feed")


def public_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored articles requested by anonymous readers."""
    article, requests = read_tables(spark, source, "article", "request_log")
    return views.public_detail(article, views.get_requested_ids(requests, ANONYMOUS))


def publisher_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored articles requested by publishers, with vote counts."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    return views.publisher_detail(
        article, liker, views.get_requested_ids(requests, PUBLISHER)
    )


def moderator_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored articles requested by moderators, with vote counts and voter usernames."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    return views.moderator_detail(
        article, liker, views.get_requested_ids(requests, MODERATOR)
    )


def role_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested articles in one table, with columns masked by requester role."""
    return views.build_role_view(
        *read_tables(spark, source, "article", "liker", "request_log")
    )


def export_json(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the moderator feed as JSON lines in the service's response envelope."""
    feed = views.moderator_feed(*read_tables(spark, source, "article", "liker"))
    folder = OutputFolder(spark, output)
    folder.commit({"responses": Overwrite(views.to_response_lines(feed), "text")})
    return _with_article_ids(folder.read("responses"))


def export_role_views(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the other five views of every article as JSON lines, one folder per view."""
    exports = views.build_role_responses(
        *read_tables(spark, source, "article", "liker")
    )
    folder = OutputFolder(spark, output)
    folder.commit({name: Overwrite(lines, "text") for name, lines in exports.items()})
    exported_dfs = [
        folder.read(name).withColumn("view_name", F.lit(name)) for name in exports
    ]
    return _with_article_ids(union_by_name(*exported_dfs), "view_name")


def _with_article_ids(lines: DataFrame, *leading_cols: str) -> DataFrame:
    """Add each line's article id. The id precedes any free text, so the first match is safe."""
    article_id = F.regexp_extract("response", r'"id_article":(-?\d+)', 1).try_cast(
        "long"
    )
    return lines.select(*leading_cols, article_id.alias("id_article"), "response")
