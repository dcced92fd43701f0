"""Counts, voter lists, lookups and upserts on the vote table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import DISLIKE, LIKE, is_valid_vote
from tallypress.support.frames import union_by_name
from tallypress.support.scratch import materialize
from tallypress.support.skew import anti_join, semi_join, skew_join
from tallypress.support.timeline import Timeline, total

VOTE_KEY = ["id_article", "username"]
COUNT_COLUMNS = ["nblikes", "nbdislikes"]
VOTER_LIST_STATUSES = {"users_disliked": DISLIKE, "users_liked": LIKE}

# The service uses different count field names in list and detail responses.
DETAIL_COUNT_NAMES = {"nblikes": "nb_likes", "nbdislikes": "nb_dislikes"}

# Maps a username to its database collation key. Without one, usernames are compared exactly.
NameKey = Callable[[Column], Column]


def vote_count_aggs() -> list[Column]:
    """Return aggregates counting like and dislike rows. Duplicates count; other statuses don't."""
    return [
        F.expr(f"count_if(like_status = {LIKE}) AS nblikes"),
        F.expr(f"count_if(like_status = {DISLIKE}) AS nbdislikes"),
    ]


def drop_null_voters(liker: DataFrame) -> DataFrame:
    """Drop votes with a null username, which the publisher detail view does not count."""
    return liker.filter("username IS NOT NULL")


def count_votes(liker: DataFrame) -> DataFrame:
    """Count likes and dislikes per article id."""
    return liker.groupBy("id_article").agg(*vote_count_aggs())


def summarize_votes(liker: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Return vote counts and complete, sorted, comma-separated voter lists per article id.

    If ``ids`` is given, only those articles are included. To mitigate skew, a hot article's voters
    are range-partitioned by username. Each range is deduplicated, sorted and concatenated in its
    own task, and only the partial results are merged. Spark limits a single value to 2 GB; for
    longer lists use :func:`paginate_voters`.
    """
    timeline = Timeline(liker, ["id_article"], ["username"])
    if ids is not None:
        liker = timeline.hot.join(
            liker, ids.select("id_article").distinct(), "left_semi"
        )
    voter_list_aggs = [
        _join_with_commas(
            F.sort_array(
                F.expr(f"collect_set(if(like_status = {status}, username, NULL))")
            )
        ).alias(column)
        for column, status in VOTER_LIST_STATUSES.items()
    ]
    if not timeline.is_sliced:
        return liker.groupBy("id_article").agg(*vote_count_aggs(), *voter_list_aggs)

    def merge_partial_lists(column: str) -> Column:
        partial_list = F.when(F.isnotnull(column), F.struct("name_range", column))
        return _join_with_commas(
            F.sort_array(F.collect_list(partial_list))[column]
        ).alias(column)

    return (
        liker.withColumn("name_range", timeline.slice_number())
        .groupBy("id_article", "name_range")
        .agg(*vote_count_aggs(), *voter_list_aggs)
        .groupBy("id_article")
        .agg(
            *[F.sum(count).alias(count) for count in COUNT_COLUMNS],
            *map(merge_partial_lists, VOTER_LIST_STATUSES),
        )
    )


def build_voter_lists(liker: DataFrame) -> DataFrame:
    """List the users who liked and disliked each article id."""
    return summarize_votes(liker).select("id_article", "users_liked", "users_disliked")


def paginate_voters(liker: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split voter lists into numbered pages to keep row size bounded for popular articles.

    ``names`` is a JSON array, so unlike the comma-separated lists it is safe for names with commas.
    """
    votes = liker.filter(is_valid_vote()).select(*VOTE_KEY, "like_status")
    keys = ["id_article", "like_status"]
    return (
        Timeline(votes, keys, ["username"])
        .add(votes.distinct(), position=total(F.lit(1)))
        .groupBy(*keys, F.ceil(F.col("position") / page_size).alias("page"))
        .agg(
            F.count("*").alias("voters"),
            F.to_json(F.sort_array(F.collect_list("username"))).alias("names"),
        )
    )


def attach_counts(article: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join per-article vote columns to articles, defaulting missing counts to 0."""
    return article.join(counts, "id_article", "left").fillna(0, COUNT_COLUMNS)


def compute_vote_totals(
    liker: DataFrame, article: DataFrame, ids: DataFrame
) -> DataFrame:
    """Count votes per requested id, excluding null voters. Unknown articles get zero counts."""
    requested_ids = ids.select("id_article").dropna().distinct()
    counts = count_votes(drop_null_voters(liker)).join(
        article.select("id_article"), "id_article"
    )
    return attach_counts(requested_ids, counts).withColumnsRenamed(DETAIL_COUNT_NAMES)


def join_articles_with_votes(article: DataFrame, liker: DataFrame) -> DataFrame:
    """Left join articles to votes. An article without votes appears once, with null vote columns.

    The skewed right side of a left join cannot be split, so this unions an inner and an anti join.
    """
    votes = liker.select("id_article", F.col("username").alias("voter"), "like_status")
    matched = skew_join(votes, article, ["id_article"])
    unmatched = article.join(
        liker.select("id_article").distinct(), "id_article", "left_anti"
    )
    return union_by_name(unmatched, matched)


def group_by_article(
    article: DataFrame, liker: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return every article with the given aggregates over ``voter`` and ``like_status``.

    As after a left join, an article without votes is aggregated over one row of nulls. Grouping
    uses only the id, to avoid copying an article's text for each of its votes.
    """
    grouped = join_articles_with_votes(article.select("id_article"), liker).groupBy(
        "id_article"
    )
    return article.join(grouped.agg(*aggregates), "id_article")


def with_author(
    votes: DataFrame, article: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the article's ``author`` to each row, dropping rows with an unknown ``id_article``."""
    authors = article.select("id_article", F.col("username").alias("author"))
    return skew_join(votes, authors, ["id_article"], like=like)


def drop_orphan_votes(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Keep only the votes that reference an existing article."""
    return skew_join(liker, article.select("id_article"), ["id_article"], "left_semi")


def orphan_votes(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Return the votes whose article no longer exists."""
    return skew_join(liker, article.select("id_article"), ["id_article"], "left_anti")


def get_distinct_likes(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Return distinct (article, user) pairs with a like, excluding orphan votes and null voters."""
    likes = (
        drop_null_voters(liker).filter(F.col("like_status") == LIKE).select(VOTE_KEY)
    )
    return drop_orphan_votes(likes, article).distinct()


def lookup_votes(liker: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the stored votes for the given (article, user) pairs."""
    return semi_join(liker, pairs, VOTE_KEY)


def count_votes_by_pair(liker: DataFrame) -> DataFrame:
    """Count likes, dislikes and total ``stored_rows`` per (article, non-null user) pair."""
    return (
        drop_null_voters(liker)
        .groupBy(VOTE_KEY)
        .agg(*vote_count_aggs(), F.count("*").alias("stored_rows"))
    )


def get_latest_votes(votes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest vote by ``seq`` for each (article, user) pair. Supports streaming input."""
    latest_aggs = [
        F.max_by("like_status", "seq").alias("like_status"),
        F.max("seq").alias("last_seq"),
    ]
    return (
        votes.filter(is_valid_vote()).groupBy(VOTE_KEY).agg(*latest_aggs, *aggregates)
    )


def upsert_votes(liker: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest`` into the vote table, replacing all stored rows for each matching key."""
    return union_by_name(
        anti_join(liker, latest, VOTE_KEY), latest.select(*VOTE_KEY, "like_status")
    )


def apply_votes(
    liker: DataFrame, votes: DataFrame, collation_key: NameKey | None = None
) -> DataFrame:
    """Apply accepted ``votes`` to the vote table with the service's row-by-row write semantics.

    A vote updates the status if exactly one row matches its key, and otherwise inserts a row. So
    for a key with duplicate rows, every vote appends a row, whereas :func:`upsert_votes`
    deduplicates the key.
    """
    username_key = (
        collation_key(F.col("username")) if collation_key else F.col("username")
    )
    join_keys = ["id_article", "_name"]
    columns = [*VOTE_KEY, "like_status"]
    stored = liker.withColumn("_name", username_key)
    votes = votes.select("seq", *columns, username_key.alias("_name"))
    if collation_key:
        stored = materialize(stored, "stored-votes")
        votes = materialize(votes, "votes")
    pair_summary = materialize(
        union_by_name(votes, stored.select(join_keys))
        .groupBy(join_keys)
        .agg(
            F.count_if(F.isnull("seq")).alias("stored_rows"),
            F.max_by("like_status", "seq").alias("_status"),
            (F.min_by("username", "seq") if collation_key else F.col("_name")).alias(
                "username"
            ),
        )
        .filter("_status IS NOT NULL"),
        "voted-pairs",
    )
    updates = pair_summary.filter("stored_rows = 1").select(*join_keys, "_status")
    duplicate_inserts = skew_join(
        votes,
        pair_summary.filter("stored_rows > 1").select(join_keys),
        join_keys,
        "left_semi",
    )
    return union_by_name(
        skew_join(stored, updates, join_keys, "left")
        .withColumn("like_status", F.coalesce("_status", "like_status"))
        .select(liker.columns),
        pair_summary.filter("stored_rows = 0").selectExpr(
            *VOTE_KEY, "_status AS like_status"
        ),
        duplicate_inserts.distinct().select(columns),
    )


def compute_count_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute like, dislike and row count deltas per article id from added and removed votes."""
    signed = union_by_name(
        added.selectExpr("id_article", "like_status", "1L AS sign"),
        removed.selectExpr("id_article", "like_status", "-1L AS sign"),
    )
    return signed.groupBy("id_article").agg(
        F.expr(f"sum(if(like_status = {LIKE}, sign, 0)) AS like_delta"),
        F.expr(f"sum(if(like_status = {DISLIKE}, sign, 0)) AS dislike_delta"),
        F.sum("sign").alias("row_delta"),
    )


def apply_count_deltas(df: DataFrame) -> DataFrame:
    """Add the deltas from :func:`compute_count_deltas` to the vote counts, treating null as 0."""
    return df.withColumns(
        {
            "nblikes": F.expr("coalesce(nblikes, 0) + coalesce(like_delta, 0)"),
            "nbdislikes": F.expr(
                "coalesce(nbdislikes, 0) + coalesce(dislike_delta, 0)"
            ),
        }
    ).drop("like_delta", "dislike_delta", "row_delta")


def _join_with_commas(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.concat_ws(",", values))
