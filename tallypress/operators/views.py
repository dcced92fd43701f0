"""Role-based article views.

Anonymous readers see articles, publishers also see vote counts, and moderators also see who
voted. A feed lists every article; a detail view filters by a DataFrame of requested ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.messages import (
    LIST_MESSAGE,
    PUBLISHER_DETAIL_MESSAGE,
    READ_MESSAGE,
)
from tallypress.functions.rules import ANONYMOUS, MODERATOR, viewer_role
from tallypress.functions.times import floor_time
from tallypress.operators.votes import (
    COUNT_COLUMNS,
    DETAIL_COUNT_NAMES,
    VOTER_LIST_STATUSES,
    attach_counts,
    count_votes,
    summarize_votes,
    drop_null_voters,
)
from tallypress.support.frames import count_requests
from tallypress.support.scratch import materialize

# Characters that are valid unescaped in JSON, but that some readers treat as line terminators.
_UNICODE_LINE_BREAKS = (0x85, 0x2028, 0x2029)


def filter_article_reads(requests: DataFrame) -> DataFrame:
    """Return authorized single-article GET requests, with the caller's role as ``viewer``."""
    reads = requests.filter("method = 'GET' AND id_article IS NOT NULL")
    return reads.withColumn("viewer", viewer_role()).filter("viewer IS NOT NULL")


def get_requested_ids(requests: DataFrame, role: str) -> DataFrame:
    """Return the article ids requested by the given viewer role, one row per request."""
    return (
        filter_article_reads(requests)
        .filter(F.col("viewer") == role)
        .select("id_article")
    )


def public_feed(article: DataFrame) -> DataFrame:
    """Return all articles without vote data."""
    return article.drop(
        *COUNT_COLUMNS, *DETAIL_COUNT_NAMES.values(), *VOTER_LIST_STATUSES
    )


def public_detail(article: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the requested articles without vote data."""
    return public_feed(article).join(
        ids.select("id_article").distinct(), "id_article", "left_semi"
    )


def build_publisher_feed(article: DataFrame, liker: DataFrame) -> DataFrame:
    """Return all articles with their like and dislike counts."""
    return attach_counts(article, count_votes(liker))


def publisher_detail(article: DataFrame, liker: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the requested articles with vote counts. Unlike the feed, this excludes null voters."""
    detail = build_publisher_feed(public_detail(article, ids), drop_null_voters(liker))
    return detail.withColumnsRenamed(DETAIL_COUNT_NAMES)


def moderator_feed(article: DataFrame, liker: DataFrame) -> DataFrame:
    """Return all articles with their vote counts and voter lists."""
    return attach_counts(article, summarize_votes(liker))


def moderator_detail(article: DataFrame, liker: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the requested articles with their vote counts and voter lists."""
    detail = attach_counts(public_detail(article, ids), summarize_votes(liker, ids))
    return detail.withColumnsRenamed(DETAIL_COUNT_NAMES)


def build_role_view(
    article: DataFrame, liker: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per viewer role and requested article, with restricted columns set to null."""
    role = F.col("viewer")
    request_counts = count_requests(
        filter_article_reads(requests), ["id_article", "viewer"]
    )
    voter_lists = summarize_votes(liker, get_requested_ids(requests, MODERATOR)).drop(
        *COUNT_COLUMNS
    )
    return (
        request_counts.join(build_publisher_feed(article, liker), "id_article")
        .join(voter_lists, "id_article", "left")
        .select(
            "viewer",
            *article.columns,
            *[
                F.when(role != ANONYMOUS, F.col(name)).alias(name)
                for name in COUNT_COLUMNS
            ],
            *[
                F.when(role == MODERATOR, F.col(name)).alias(name)
                for name in VOTER_LIST_STATUSES
            ],
            "requests",
        )
    )


def build_role_responses(article: DataFrame, liker: DataFrame) -> dict[str, DataFrame]:
    """Map each view name to its :func:`to_response_lines` output, except the moderator feed.

    Votes are aggregated and joined to the articles once, then reused by all views that need them.
    """
    null_voter_counts = count_votes(liker.filter("username IS NULL")).select(
        "id_article", F.struct(*COUNT_COLUMNS).alias("_unnamed")
    )
    public = public_feed(article)
    enriched = materialize(
        moderator_feed(public, liker).join(null_voter_counts, "id_article", "left"),
        "views",
    )
    non_null_voter_counts = [
        (F.col(count) - F.zeroifnull(F.col("_unnamed")[count])).alias(name)
        for count, name in DETAIL_COUNT_NAMES.items()
    ]
    return {
        "public_list": to_response_lines(public, message=READ_MESSAGE),
        "public_detail": to_response_lines(public, message=READ_MESSAGE, in_array=True),
        "publisher_list": to_response_lines(
            enriched.drop("_unnamed", *VOTER_LIST_STATUSES)
        ),
        "publisher_detail": to_response_lines(
            enriched.select(*public.columns, *non_null_voter_counts),
            message=PUBLISHER_DETAIL_MESSAGE,
        ),
        "moderator_detail": to_response_lines(
            enriched.drop("_unnamed").withColumnsRenamed(DETAIL_COUNT_NAMES),
            message=READ_MESSAGE,
        ),
    }


def to_response_lines(
    view: DataFrame,
    status: int = 200,
    message: str = LIST_MESSAGE,
    in_array: bool = False,
) -> DataFrame:
    """Serialize each row as a JSON line in the service's response envelope, keeping null fields."""
    fields = [
        (
            floor_time(name).cast("string").alias(name)
            if dtype == "timestamp_ntz"
            else name
        )
        for name, dtype in view.dtypes
    ]
    envelope = F.struct(
        F.lit(status).alias("status"),
        F.lit(message).alias("status_message"),
        (F.array(F.struct(*fields)) if in_array else F.struct(*fields)).alias("data"),
    )
    line = F.to_json(envelope, {"ignoreNullFields": "false"})
    for code_point in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(chr(code_point)), F.lit(rf"\u{code_point:04x}"))
    return view.select(line.alias("response"))
