"""Replay an ordered log of mixed requests using joins instead of a sequential loop.

A request's outcome depends on earlier requests only through whether its article exists at that
point and who wrote it. Authors never change and ids are never reused, so each id has a single
lifetime:

1. Accepted creates are independent of other requests. They are assigned ids in ``seq`` order.
2. An article is removed by the first delete from a moderator or its author after its creation.
3. Every other request is evaluated by joining it to the lifetime of the article it references.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions import rules
from tallypress.functions.messages import status_message
from tallypress.operators.changes import is_accepted_post, assign_article_ids
from tallypress.operators.screening import decode_vote
from tallypress.operators.votes import VOTE_KEY, NameKey, get_latest_votes, upsert_votes
from tallypress.support.frames import deduplicate_log, union_by_name
from tallypress.support.scratch import materialize_with_metrics
from tallypress.support.skew import HotKeys, skew_join
from tallypress.support.timeline import with_global_running_total

_ARTICLE_EXISTS_SQL = """ever_existed IS NOT NULL
    AND (born_seq IS NULL OR born_seq < seq) AND (died_seq IS NULL OR seq <= died_seq)"""


class Replay:
    """A request log applied in ``seq`` order to stored articles and votes.

    New ids start after ``last_id``. A create whose ``seq`` is in ``voided`` consumes an id without
    creating an article. If ``name_key`` is given, a publisher may delete the articles of any
    author whose username maps to the same key as their own.

    These attributes are computed eagerly on construction:

    ``created``
        The new articles as originally posted, each with its request's ``seq``.
    ``lifetimes``
        Every article that ever existed, with the requests that created and deleted it.
    ``created_count``, ``deleted_count``, ``last_id``
        The number of articles created and deleted, and the last id assigned after the replay.
    """

    def __init__(
        self,
        article: DataFrame,
        liker: DataFrame,
        requests: DataFrame,
        last_id: int,
        voided: DataFrame | None = None,
        name_key: NameKey | None = None,
    ):
        self.article = article
        self.liker = liker
        self.requests = requests
        is_authorized_delete = (
            F.expr("method = 'DELETE' AND id_article IS NOT NULL")
            & rules.is_authorized()
        )
        # Materialize creates and deletes: they are a small part of the log and are read repeatedly.
        is_post = F.expr("method = 'POST'")
        lifecycle_requests, request_metrics = materialize_with_metrics(
            deduplicate_log(requests.filter(is_accepted_post() | is_authorized_delete)),
            "shaping",
            posts=F.count_if(is_post),
        )
        posts = lifecycle_requests.filter(is_post)
        self.created, self.last_id = assign_article_ids(
            posts, request_metrics["posts"], last_id
        )
        if voided is not None:
            valid_creates = self.created.join(voided.select("seq"), "seq", "left_anti")
            self.created = valid_creates.select(self.created.columns)
        self.lifetimes, lifetime_metrics = materialize_with_metrics(
            _compute_lifetimes(
                article,
                self.created,
                lifecycle_requests.filter("method = 'DELETE'"),
                name_key,
            ),
            "lifetimes",
            created=F.count("born_seq"),
            deleted=F.count("died_seq"),
            permanent=F.expr("count_if(born_seq IS NULL AND died_seq IS NULL)"),
        )
        self.created_count = lifetime_metrics["created"]
        self.deleted_count = lifetime_metrics["deleted"]
        self._may_run_empty = lifetime_metrics["permanent"] == 0

    def outcomes(self) -> DataFrame:
        """Return each log row with its ``reason`` and ``status``, dropping the content column."""
        # Only null or empty content affects the outcome, so shuffle a placeholder instead of text.
        requests = self.requests.withColumn(
            "contenu", F.expr("if(contenu <> '', '.', contenu)")
        )
        enriched = self._locate(requests)
        if self._may_run_empty:
            rejected_lists = (
                self.list_sizes()
                .filter("status = 404")
                .selectExpr("seq", "true AS refused")
            )
            enriched = skew_join(
                enriched, rejected_lists, ["seq"], "left", like=requests
            )
            enriched = enriched.withColumn("found", F.expr("found AND refused IS NULL"))
        return _with_outcomes(enriched).drop("contenu", "refused")

    def list_sizes(self) -> DataFrame:
        """Return the point-in-time article count for each request that lists all articles.

        For an empty list, the service returns 404 to publishers and 200 to everyone else.
        """
        list_requests = self.requests.filter("method = 'GET' AND id_article IS NULL")
        list_requests = list_requests.select(
            "seq", rules.viewer_role().alias("viewer")
        ).filter("viewer IS NOT NULL")
        deltas = self.lifetimes.selectExpr(
            "stack(2, born_seq, 1, died_seq, -1) AS (seq, change)"
        ).filter("seq IS NOT NULL")
        events = union_by_name(deduplicate_log(list_requests), deltas)
        skew_reference = union_by_name(list_requests, deltas)
        running_totals, _ = with_global_running_total(
            events, "growth", F.col("change"), "seq", skew_reference
        )
        return (
            running_totals.filter("viewer IS NOT NULL")
            .select(
                "seq",
                "viewer",
                (F.col("growth") + self.article.count()).alias("articles"),
            )
            .withColumn(
                "status", F.expr("if(articles = 0 AND viewer = 'publisher', 404, 200)")
            )
        )

    def rejected_writes(self) -> DataFrame:
        """Return each distinct rejected write with its ``reason`` and ``status``."""
        write_outcomes = _with_outcomes(
            self._locate(self.requests.filter(rules.is_write()))
        )
        return deduplicate_log(write_outcomes.filter("reason <> 'ok'"))

    def accepted_edits(self) -> DataFrame:
        """Return ``seq``, ``id_article`` and ``contenu`` of accepted edits, with duplicates."""
        edits = self.requests.filter(
            rules.is_sent_by(rules.PUBLISHER, "PUT") & rules.has_valid_content()
        )
        enriched = self._locate(edits.select("seq", *VOTE_KEY, "contenu"), "inner")
        return enriched.filter("found AND author = username").select(
            "seq", "id_article", "contenu"
        )

    def accepted_votes(self) -> DataFrame:
        """Return ``seq``, the vote key and ``like_status`` of accepted votes, with duplicates."""
        votes = decode_vote(
            self.requests.filter(rules.is_sent_by(rules.PUBLISHER, "PATCH"))
        )
        votes = votes.filter(rules.is_valid_vote()).select(
            "seq", *VOTE_KEY, "like_status"
        )
        return self._locate(votes, "inner").filter("found").select(votes.columns)

    def deletions(self) -> DataFrame:
        """Return ``seq`` and ``id_article`` of the deletes that removed an article."""
        return self.lifetimes.selectExpr("died_seq AS seq", "id_article").filter(
            "seq IS NOT NULL"
        )

    @property
    def last_votes(self) -> DataFrame:
        """The latest accepted vote for each (article, user) pair, with its ``last_seq``."""
        return self._tallied_votes[0]

    @property
    def vote_count(self) -> int:
        """The number of accepted votes, including duplicates."""
        return self._tallied_votes[1]["votes"] or 0

    @cached_property
    def _tallied_votes(self) -> tuple[DataFrame, dict[str, int | None]]:
        latest_votes = get_latest_votes(
            self.accepted_votes(), F.count("*").alias("votes")
        )
        return materialize_with_metrics(
            latest_votes, "last-votes", votes=F.sum("votes")
        )

    def fates(self) -> DataFrame:
        """Return every article that ever existed, with its latest content and change flags.

        The flags are ``_created``, ``_deleted`` and ``_edited`` (the content differs from the
        original). ``_edits`` counts accepted edits, including duplicates, and is null if the
        article was neither edited nor deleted.
        """
        all_articles = union_by_name(
            self.article.withColumn("_created", F.lit(False)),
            self.created.drop("seq").withColumn("_created", F.lit(True)),
        )
        # A deletion is always an article's last change, and the only one with null content.
        last_change = (
            union_by_name(self.accepted_edits(), self.deletions())
            .groupBy("id_article")
            .agg(
                F.expr("max_by(contenu, seq) AS _text"),
                F.count("contenu").alias("_edits"),
            )
        )
        return (
            all_articles.join(last_change, "id_article", "left")
            .withColumns(
                {
                    "_edited": F.expr("(_text <> contenu) IS TRUE"),
                    "_deleted": F.expr("_edits IS NOT NULL AND _text IS NULL"),
                    "contenu": F.coalesce("_text", "contenu"),
                }
            )
            .drop("_text")
        )

    def final_articles(self) -> DataFrame:
        """Return the article table after the replay."""
        return self.fates().filter("NOT _deleted").select(self.article.columns)

    def final_votes(self) -> DataFrame:
        """Return the vote table after the replay. Article deletes do not cascade to votes."""
        return upsert_votes(self.liker, self.last_votes)

    def _locate(self, requests: DataFrame, how: str = "left") -> DataFrame:
        """Add ``found`` and ``author`` to requests. A null article id counts as found."""
        found = F.expr(f"id_article IS NULL OR ({_ARTICLE_EXISTS_SQL}) AS found")
        joined = self._hot_ids.join(requests, self._spans, how)
        return joined.select(*requests.columns, "author", found)

    @cached_property
    def _spans(self) -> DataFrame:
        columns = [
            "id_article",
            "author",
            "born_seq",
            "died_seq",
            "true AS ever_existed",
        ]
        return self.lifetimes.selectExpr(*columns)

    @cached_property
    def _hot_ids(self) -> HotKeys:
        return HotKeys.for_join(self.requests, self._spans, ["id_article"])


def audit_requests(outcomes: DataFrame) -> DataFrame:
    """Return the status and reason for each distinct request."""
    deduplicated = deduplicate_log(outcomes, "method", "reason")
    return deduplicated.select(
        "seq", "method", rules.outcome_status().alias("status"), "reason"
    )


def build_response_messages(outcomes: DataFrame) -> DataFrame:
    """Return the response status and message for each distinct request."""
    return deduplicate_log(
        outcomes, "method", "status", status_message().alias("status_message")
    )


def count_affected_rows(outcomes: DataFrame) -> DataFrame:
    """Count requests and distinct articles affected by writes, per day, method and reason."""
    affected_id_sql = """CASE WHEN reason <> 'ok' OR method = 'GET' THEN NULL
                      WHEN method = 'POST' THEN seq ELSE id_article END AS touched"""
    group_keys = ["day", "method", "reason"]
    return (
        deduplicate_log(
            outcomes.withColumn("day", F.to_date("ts")),
            *group_keys,
            F.expr(affected_id_sql),
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("touched").alias("articles_touched"),
        )
        .select(
            *group_keys,
            rules.outcome_status().alias("status"),
            "requests",
            "articles_touched",
        )
    )


def _compute_lifetimes(
    article: DataFrame, created: DataFrame, deletes: DataFrame, name_key: NameKey | None
) -> DataFrame:
    """Return each article's creation and the first authorized delete that follows it."""
    creations = union_by_name(article, created).selectExpr(
        "id_article", "username AS author", "date_publication", "seq AS born_seq"
    )
    sender, author = map(
        name_key or (lambda name: name), [F.col("username"), F.col("author")]
    )
    deletion_sql = "(seq AS died_seq, ts AS deleted_at, username AS deleted_by, role AS deleted_as)"
    first_deletes = (
        skew_join(deletes, creations, ["id_article"])
        .filter("born_seq IS NULL OR born_seq < seq")
        .filter((F.col("role") == rules.MODERATOR) | (sender == author))
        .groupBy("id_article")
        .agg(F.expr(f"min({deletion_sql}) AS death"))
    )
    return creations.join(first_deletes, "id_article", "left").select(
        *creations.columns, "death.*"
    )


def _with_outcomes(requests: DataFrame) -> DataFrame:
    return (
        requests.withColumn("reason", rules.outcome_reason())
        .withColumn("status", rules.outcome_status())
        .drop("found", "author")
    )
