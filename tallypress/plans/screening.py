"""Jobs that validate each request against the stored articles, one rule at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import screening
from tallypress.sources.tables import Source, read_table, read_tables
from tallypress.support.frames import deduplicate_log


def screen_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Label each request with the role, existence, ownership, content and vote checks."""
    return screening.screen_requests(
        *read_tables(spark, source, "request_log", "article")
    )


def check_role(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each request's caller is authorized to use its HTTP method."""
    checked_df = screening.check_role(read_table(spark, source, "request_log"))
    return deduplicate_log(checked_df, "method", "auth", "role", "role_ok")


def check_exists(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the article exists for each request with an article id."""
    requests, article = read_tables(spark, source, "request_log", "article")
    checked_df = screening.check_exists(
        requests.select("seq", "id_article").dropna(), article
    )
    return deduplicate_log(checked_df, "id_article", "article_exists")


def check_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the caller of each edit or delete request owns the stored article."""
    requests, article = read_tables(spark, source, "request_log", "article")
    output_cols = ["method", "id_article", "username"]
    edits_and_deletes = requests.filter("method IN ('PUT', 'DELETE')").select(
        "seq", *output_cols
    )
    return deduplicate_log(
        screening.check_owner(edits_and_deletes, article), *output_cols, "is_owner"
    )


def check_content(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each create or edit request has valid content."""
    requests = read_table(spark, source, "request_log").filter(
        "method IN ('POST', 'PUT')"
    )
    return deduplicate_log(screening.check_content(requests), "method", "content_ok")


def decode_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each vote request's flags into a status, or null if they conflict or are absent."""
    requests = read_table(spark, source, "request_log").filter("method = 'PATCH'")
    return deduplicate_log(
        screening.decode_vote(requests), "id_article", "username", "like_status"
    )
