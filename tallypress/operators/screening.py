"""Run the service's validation checks against stored articles. Each adds a column to requests.

The checks are independent and writes are not applied. See :mod:`tallypress.operators.replay` for
a request's outcome at its position in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions import rules
from tallypress.support.frames import deduplicate_log
from tallypress.support.skew import skew_join


def check_role(requests: DataFrame) -> DataFrame:
    """Add ``role_ok``: whether the caller is authorized to use the method."""
    return requests.withColumn("role_ok", rules.is_authorized())


def check_content(requests: DataFrame) -> DataFrame:
    """Add ``content_ok``: whether a create or edit has valid content."""
    return requests.withColumn("content_ok", rules.has_valid_content())


def decode_vote(requests: DataFrame) -> DataFrame:
    """Add ``like_status``: the vote decoded from the request's flags, or null."""
    return requests.withColumn("like_status", rules.requested_vote())


def check_exists(requests: DataFrame, article: DataFrame) -> DataFrame:
    """Add ``article_exists``: whether the request references a stored article."""
    lookup = article.selectExpr("id_article", "true AS article_exists")
    return skew_join(requests, lookup, ["id_article"], "left").fillna(
        False, ["article_exists"]
    )


def check_owner(requests: DataFrame, article: DataFrame) -> DataFrame:
    """Add ``article_exists`` and ``is_owner`` (whether the caller is the article's author)."""
    lookup = article.selectExpr(
        "id_article", "true AS article_exists", "username AS author"
    )
    return (
        skew_join(requests, lookup, ["id_article"], "left")
        .withColumn("is_owner", F.expr("author = username"))
        .fillna(False, ["article_exists", "is_owner"])
        .drop("author")
    )


def screen_requests(requests: DataFrame, article: DataFrame) -> DataFrame:
    """Return the results of all checks for each distinct request."""
    checked = decode_vote(check_content(check_role(requests))).select(
        "seq", "id_article", "username", "role_ok", "content_ok", "like_status"
    )
    check_columns = [
        "role_ok",
        "article_exists",
        "is_owner",
        "content_ok",
        "like_status",
    ]
    return deduplicate_log(check_owner(checked, article), *check_columns)
