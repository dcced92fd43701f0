"""Apply a batch of a single write type to the stored tables, ignoring other requests.

Do not chain these functions on a mixed log, because a request's outcome depends on earlier
requests. Use :mod:`tallypress.operators.replay` for mixed logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import (
    MODERATOR,
    PUBLISHER,
    has_valid_content,
    is_valid_vote,
    is_sent_by,
)
from tallypress.functions.times import floor_time
from tallypress.operators.screening import decode_vote
from tallypress.operators.votes import VOTE_KEY, apply_votes, drop_orphan_votes
from tallypress.support.frames import deduplicate_log, union_by_name
from tallypress.support.scratch import materialize_with_count
from tallypress.support.timeline import with_row_numbers


def get_max_article_id(
    article: DataFrame, liker: DataFrame, recorded_id: int | None = None
) -> int:
    """Return the id high-water mark: the maximum of the ids in use and ``recorded_id``, else 0.

    Ids from orphan votes are included so that no new article inherits those votes.
    """
    ids = article.select("id_article").union(liker.select("id_article"))
    return ids.agg(
        F.zeroifnull(F.greatest(F.max("id_article"), F.lit(recorded_id)))
    ).first()[0]


def is_accepted_post() -> Column:
    return is_sent_by(PUBLISHER, "POST") & has_valid_content()


def assign_article_ids(
    posts: DataFrame, post_count: int, last_id: int
) -> tuple[DataFrame, int]:
    """Assign consecutive ids to distinct posts by ``seq``; return the articles and new last id."""
    articles = with_row_numbers(posts, "position", "seq", post_count).select(
        (F.col("position") + last_id).alias("id_article"),
        floor_time("ts").alias("date_publication"),
        "contenu",
        "username",
        "seq",
    )
    return articles, last_id + post_count


def insert_articles(
    article: DataFrame, requests: DataFrame, last_id: int
) -> tuple[DataFrame, int]:
    """Append accepted posts to the article table and return it with the new last id."""
    posts = deduplicate_log(
        requests.filter(is_accepted_post()), "ts", "contenu", "username"
    )
    new_articles, last_id = assign_article_ids(
        *materialize_with_count(posts, "posts"), last_id
    )
    return union_by_name(article, new_articles.drop("seq")), last_id


def update_articles(article: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace each article's content with its author's latest valid edit."""
    latest_edits = (
        requests.filter(is_sent_by(PUBLISHER, "PUT") & has_valid_content())
        .groupBy("id_article", "username")
        .agg(F.max_by("contenu", "seq").alias("_edited"))
    )
    return (
        article.join(latest_edits, ["id_article", "username"], "left")
        .withColumn("contenu", F.coalesce("_edited", "contenu"))
        .select(article.columns)
    )


def upsert_votes(
    liker: DataFrame, article: DataFrame, requests: DataFrame
) -> DataFrame:
    """Upsert publishers' votes on stored articles into the vote table."""
    votes = decode_vote(requests.filter(is_sent_by(PUBLISHER, "PATCH"))).filter(
        is_valid_vote()
    )
    return apply_votes(
        liker, drop_orphan_votes(votes.select("seq", *VOTE_KEY, "like_status"), article)
    )


def delete_as_moderator(article: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove the articles that have a delete request from a moderator."""
    return _exclude_deleted(
        article, requests.filter(is_sent_by(MODERATOR, "DELETE")), ["id_article"]
    )


def delete_as_owner(article: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove the articles that have a delete request from their own author."""
    deletes = requests.filter(is_sent_by(PUBLISHER, "DELETE"))
    return _exclude_deleted(article, deletes, ["id_article", "username"])


def _exclude_deleted(
    article: DataFrame, deletes: DataFrame, keys: list[str]
) -> DataFrame:
    return article.join(deletes.select(keys).distinct(), keys, "left_anti").select(
        article.columns
    )
