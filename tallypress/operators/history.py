"""Reconstruct from a request log the article and vote count history that the service overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import (
    DISLIKE,
    LIKE,
    MODERATOR,
    PUBLISHER,
    is_write,
    is_sent_by,
)
from tallypress.functions.times import epoch_seconds
from tallypress.operators.replay import Replay
from tallypress.operators.views import filter_article_reads, build_publisher_feed
from tallypress.operators.vote_history import classify_vote_transitions
from tallypress.operators.votes import (
    COUNT_COLUMNS,
    VOTE_KEY,
    compute_count_deltas,
    apply_count_deltas,
    count_votes,
    lookup_votes,
)
from tallypress.support.frames import count_requests, deduplicate_log, union_by_name
from tallypress.support.scratch import materialize
from tallypress.support.skew import anti_join, semi_join, skew_join
from tallypress.support.timeline import Timeline, latest, previous, total


def state_after_write(replay: Replay) -> DataFrame:
    """Return the response to each accepted create, edit or vote: the resulting article and counts."""
    return (
        _reconstruct_article_states(replay)
        .filter("method IN ('POST', 'PUT', 'PATCH')")
        .select("seq", "method", *replay.article.columns, "nb_likes", "nb_dislikes")
    )


def read_responses(replay: Replay) -> DataFrame:
    """Return the point-in-time response to each read of an existing article, masked by role.

    Moderators' counts include votes with a null username; publishers' counts don't.
    """
    viewer_role = F.col("viewer")
    masked_counts = [
        F.when(viewer_role == PUBLISHER, F.col(f"nb_{vote_type}"))
        .when(
            viewer_role == MODERATOR,
            F.col(f"nb_{vote_type}") + F.col(f"unnamed_{vote_type}"),
        )
        .alias(f"nb_{vote_type}")
        for vote_type in ("likes", "dislikes")
    ]
    return (
        _reconstruct_article_states(replay, filter_article_reads(replay.requests))
        .filter("viewer IS NOT NULL AND alive")
        .select("seq", "viewer", *replay.article.columns, *masked_counts)
    )


def _reconstruct_article_states(
    replay: Replay, reads: DataFrame | None = None
) -> DataFrame:
    """Return accepted writes and the given reads, each with its article's state as of its ``seq``.

    The initial snapshot is represented as events with a null ``seq``, which sort first.
    """
    static_columns = [
        name for name in replay.article.columns if name not in ("id_article", "contenu")
    ]
    articles = union_by_name(
        replay.article, replay.created.withColumn("method", F.lit("POST"))
    )
    event_dfs = [
        articles.withColumns(
            {"origin": F.struct(*static_columns), "alive": F.lit(True)}
        ).drop(*static_columns),
        replay.liker.groupBy("id_article").agg(
            F.expr("count_if(like_status = 1 AND username IS NOT NULL) AS like_delta"),
            F.expr(
                "count_if(like_status = -1 AND username IS NOT NULL) AS dislike_delta"
            ),
            F.expr("count_if(like_status = 1 AND username IS NULL) AS unnamed_likes"),
            F.expr(
                "count_if(like_status = -1 AND username IS NULL) AS unnamed_dislikes"
            ),
        ),
        deduplicate_log(replay.accepted_edits()).withColumn("method", F.lit("PUT")),
        replay.deletions().withColumn("alive", F.lit(False)),
        classify_vote_transitions(
            materialize(replay.accepted_votes(), "votes"), replay.liker
        ).selectExpr(
            "id_article", "seq", "'PATCH' AS method", "like_delta", "dislike_delta"
        ),
    ]
    skew_reference = replay.requests.filter("id_article IS NOT NULL")
    if reads is None:
        skew_reference = skew_reference.filter(is_write())
    else:
        event_dfs.append(deduplicate_log(reads, "id_article", "viewer"))
    running_counts = {
        "nb_likes": total("like_delta"),
        "nb_dislikes": total("dislike_delta"),
        "unnamed_likes": total("unnamed_likes"),
        "unnamed_dislikes": total("unnamed_dislikes"),
    }
    latest_values = {name: latest(name) for name in ("origin", "contenu", "alive")}
    timeline = Timeline(skew_reference, ["id_article"], ["seq"])
    events = union_by_name(*event_dfs)
    if timeline.is_sliced:
        # Slices are aggregated in a separate pass, and these events are expensive to recompute.
        events = materialize(events, "events")
    states = timeline.add(events, **latest_values, **running_counts)
    return states.fillna(0, list(running_counts)).select("*", "origin.*")


def article_versions(replay: Replay) -> DataFrame:
    """Return every content version of each article with its ``seq`` validity range (SCD type 2).

    A version is emitted by the event that ends it: the next content change, the deletion, or a
    sentinel event appended for each article after the end of the log.
    """
    events = union_by_name(
        replay.article.select("id_article", "contenu"),
        replay.created.select("id_article", "seq", "contenu"),
        deduplicate_log(replay.accepted_edits()),
        replay.deletions(),
        replay.lifetimes.selectExpr("id_article", "true AS closing"),
    ).fillna(False, ["closing"])
    skew_reference = replay.requests.filter("method = 'PUT' AND id_article IS NOT NULL")
    skew_reference = skew_reference.withColumn("closing", F.lit(False))
    timeline = Timeline(skew_reference, ["id_article"], ["closing", "seq"])
    changes = timeline.add(events, before=previous("contenu")).filter(
        "NOT contenu <=> before"
    )
    return (
        timeline.add(
            changes, ended=previous(F.struct("contenu", "seq")), event=total(F.lit(1))
        )
        .filter("ended.contenu IS NOT NULL")
        .selectExpr(
            "id_article",
            "int(event - 1) AS version",
            "ended.contenu",
            "ended.seq AS from_seq",
            "seq AS to_seq",
        )
    )


def outdated_votes(replay: Replay) -> DataFrame:
    """Count outdated and current votes for each rewritten article that has not been deleted.

    A rewrite is an accepted edit that changes the content. A vote is current if it was cast or
    recast after the last rewrite; all other votes refer to a superseded version.
    """
    edits = materialize(
        deduplicate_log(
            replay.accepted_edits(), "id_article", F.sha2("contenu", 256).alias("text")
        ),
        "edits",
    )
    originals = semi_join(
        union_by_name(replay.article, replay.created), edits, ["id_article"]
    )
    content_hashes = union_by_name(
        edits, originals.select("id_article", F.sha2("contenu", 256).alias("text"))
    )
    active_articles = replay.lifetimes.filter("died_seq IS NULL")
    rewritten = materialize(
        Timeline(edits, ["id_article"], ["seq"])
        .add(content_hashes, before=previous("text"))
        .filter("text <> before")
        .groupBy("id_article")
        .agg(F.count("*").alias("rewrites"), F.max("seq").alias("last_rewrite_seq"))
        .join(
            active_articles.selectExpr("id_article", "author AS username"), "id_article"
        )
        .select("id_article", "username", "rewrites", "last_rewrite_seq"),
        "rewritten",
    )
    stored_votes = semi_join(
        replay.liker.select(*VOTE_KEY, "like_status"), rewritten, ["id_article"]
    )
    merged_votes = union_by_name(
        anti_join(stored_votes, replay.last_votes, VOTE_KEY), replay.last_votes
    )
    is_current = F.expr("(last_seq > last_rewrite_seq) IS TRUE")
    count_aggs = {
        f"{prefix}_{vote_type}": F.count_if(
            condition & (F.col("like_status") == status)
        )
        for prefix, condition in (("outdated", ~is_current), ("current", is_current))
        for vote_type, status in (("likes", LIKE), ("dislikes", DISLIKE))
    }
    counts = (
        skew_join(
            merged_votes,
            rewritten,
            ["id_article"],
            like=union_by_name(replay.liker, replay.last_votes),
        )
        .groupBy("id_article")
        .agg(*[agg.alias(name) for name, agg in count_aggs.items()])
    )
    return rewritten.join(counts, "id_article", "left").fillna(0, list(count_aggs))


def feed_as_of(
    article: DataFrame,
    liker: DataFrame,
    requests: DataFrame,
    restore_point: int,
    last_id: int,
) -> DataFrame:
    """Return the publisher feed after replaying requests with ``seq <= restore_point``."""
    replay = Replay(
        article, liker, requests.filter(F.col("seq") <= restore_point), last_id
    )
    return build_publisher_feed(replay.final_articles(), replay.final_votes())


def feed_changes(replay: Replay) -> DataFrame:
    """Return the net creates, updates and deletes between the initial and final publisher feeds."""
    votes = replay.last_votes
    change_type = """CASE
        WHEN _deleted THEN if(_created, NULL, 'deleted')
        WHEN _created THEN 'created'
        WHEN _edited OR like_delta <> 0 OR dislike_delta <> 0 THEN 'updated' END"""
    changed_articles = (
        replay.fates()
        .join(
            compute_count_deltas(votes, lookup_votes(replay.liker, votes)),
            "id_article",
            "left",
        )
        .withColumn("change_type", F.expr(change_type))
        .filter("change_type IS NOT NULL")
        .join(count_votes(replay.liker), "id_article", "left")
    )
    value_columns = [
        name
        for name in [*replay.article.columns, *COUNT_COLUMNS]
        if name != "id_article"
    ]
    return apply_count_deltas(changed_articles).select(
        "change_type",
        "id_article",
        *[
            F.when(~F.col("_deleted"), F.col(name)).alias(name)
            for name in value_columns
        ],
    )


def moderator_actions(replay: Replay) -> DataFrame:
    """Return each moderator's delete attempts, deletions, affected authors and median article age."""
    age_seconds = epoch_seconds("deleted_at") - epoch_seconds("date_publication")
    deleted_articles = replay.lifetimes.filter(F.col("deleted_as") == MODERATOR).select(
        F.col("deleted_by").alias("username"),
        "author",
        age_seconds.alias("age"),
        "id_article",
    )
    totals = deleted_articles.groupBy("username").agg(
        F.count("*").alias("deletions"), F.count_distinct("author").alias("authors")
    )
    # The built-in median would hold all article ages for a moderator in a single task's memory.
    age_timeline = Timeline(deleted_articles, ["username"], ["age", "id_article"])
    deletion_stats = (
        age_timeline.hot.join(
            age_timeline.add(deleted_articles, position=total(F.lit(1))), totals
        )
        .filter("2 * position BETWEEN deletions AND deletions + 2")
        .groupBy("username", "deletions", "authors")
        .agg(F.avg("age").alias("median_age_seconds"))
    )
    return (
        count_requests(
            replay.requests.filter(is_sent_by(MODERATOR, "DELETE")), ["username"]
        )
        .withColumnRenamed("requests", "attempts")
        .join(deletion_stats, "username", "left")
        .fillna(0, ["deletions", "authors"])
    )
