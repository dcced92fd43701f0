"""Detect communities of voters who vote on the same items, using label propagation.

Voters and items alternately adopt the label that is most over-represented among their neighbours,
as measured by bipartite modularity (Barber and Clark, 2009). A simple majority vote would let one
universally popular article merge all voters into a single community.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.operators.quality import repair_votes
from tallypress.operators.votes import VOTE_KEY, drop_orphan_votes
from tallypress.support.frames import repartition_by
from tallypress.support.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
)
from tallypress.support.skew import HotKeys, skew_join

# Maximum score bonus, in votes, for high-volume labels. Without it the first iterations are all
# ties, and convergence takes several times as many iterations.
_SPREAD_BONUS = 2.0
# Early-stopping patience: modularity can plateau or dip for an iteration while communities merge.
_PATIENCE = 2

DEFAULT_TOLERANCE = 0.001


@dataclass(frozen=True)
class _BipartiteSide:
    """Key columns, hot keys and degree column for one side of the graph (voters or items)."""

    keys: list[str]
    hot: HotKeys
    degree: str


class BipartiteCommunities:
    """Assigns voters and items to communities, given distinct (``username``, ``item_keys``) rows.

    ``voters`` and ``items`` contain the keys, a ``label`` and a ``votes`` count. Iteration stops
    once modularity fails to improve by ``tolerance`` twice in a row; ``passes`` counts iterations.
    """

    def __init__(
        self,
        votes: DataFrame,
        item_keys: Sequence[str],
        tolerance: float = DEFAULT_TOLERANCE,
    ):
        if tolerance <= 0:
            raise ValueError("The tolerance must be positive.")
        votes, self.vote_count = materialize_with_count(
            votes.select("username", *item_keys), "votes"
        )
        self._voter_side = _BipartiteSide(
            ["username"], HotKeys.find(votes, ["username"]), "voter_votes"
        )
        self._item_side = _BipartiteSide(
            list(item_keys), HotKeys.find(votes, item_keys), "item_votes"
        )
        edges = votes
        for side in (self._voter_side, self._item_side):
            degrees = votes.groupBy(side.keys).agg(F.count("*").alias(side.degree))
            edges = side.hot.join(edges, degrees)
        self._edges = materialize(edges, "edges")

        items = votes.groupBy(*item_keys).agg(F.count("*").alias("votes"))
        self.items = items.withColumn("label", F.xxhash64(*item_keys))
        with (
            self._edges_by(self._item_side) as item_edges,
            self._edges_by(self._voter_side) as voter_edges,
        ):
            self._propagate(item_edges, voter_edges, tolerance)

    def labelled_votes(self) -> DataFrame:
        """Return each vote with its item's community ``label``."""
        return self._item_side.hot.join(self._edges, self.items.drop("votes"))

    @contextmanager
    def _edges_by(self, side: _BipartiteSide) -> Iterator[DataFrame]:
        """Cache the edges partitioned by one side's join keys, for reuse across iterations."""
        join_keys = side.hot.join_keys
        edges = side.hot.scatter(self._edges.drop(side.degree))
        edges = (
            repartition_by(edges, join_keys).sortWithinPartitions(join_keys).persist()
        )
        try:
            # Spark only uses a cache's partitioning once the cache is materialized.
            edges.count()
            yield edges
        finally:
            edges.unpersist()

    def _propagate(
        self, item_edges: DataFrame, voter_edges: DataFrame, tolerance: float
    ) -> None:
        voter_state = IterationState("voter-labels")
        item_state = IterationState("item-labels")
        self.passes, best_modularity, stalled_passes = 0, -math.inf, 0
        while stalled_passes < _PATIENCE:
            new_labels = self._adopt(
                self._voter_side, self._item_side, item_edges, self.items
            )
            self.voters, _ = voter_state.advance(new_labels.drop("excess"))
            new_labels = self._adopt(
                self._item_side, self._voter_side, voter_edges, self.voters
            )
            items, metrics = item_state.advance(new_labels, excess=F.sum("excess"))
            self.items, self.passes = items.drop("excess"), self.passes + 1
            modularity = (metrics["excess"] or 0) / max(self.vote_count, 1)
            if modularity >= best_modularity + tolerance:
                best_modularity, stalled_passes = modularity, 0
            else:
                stalled_passes += 1

    def _adopt(
        self,
        side: _BipartiteSide,
        other: _BipartiteSide,
        edges: DataFrame,
        other_labels: DataFrame,
    ) -> DataFrame:
        """Compute new labels for one side from its neighbours' labels on the other side.

        ``excess`` is a vertex's within-community vote count minus the count expected by chance.
        """
        volumes = other_labels.groupBy("label").agg(F.sum("votes").alias("volume"))
        neighbour_labels = skew_join(other_labels.drop("votes"), volumes, ["label"])
        total_votes = max(self.vote_count, 2)
        expected_votes = F.col("votes") * (F.col("volume") / total_votes)
        excess = (F.col("count") - expected_votes).alias("excess")
        label_score = excess + F.log("volume") * _SPREAD_BONUS / math.log(total_votes)

        def select_best_label(candidates: DataFrame) -> DataFrame:
            return (
                candidates.groupBy(*side.keys, "votes", "label", "volume")
                .count()
                .groupBy(*side.keys, "votes")
                .agg(F.max(F.struct(label_score, "label", excess)).alias("best"))
                .select(*side.keys, "votes", "best.label", "best.excess")
            )

        join_keys = other.hot.join_keys
        candidates = edges.join(
            repartition_by(other.hot.replicate(neighbour_labels), join_keys), join_keys
        )
        return side.hot.per_key(
            candidates.withColumnRenamed(side.degree, "votes").drop(*join_keys),
            select_best_label,
        )


def voter_communities(
    liker: DataFrame, article: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Return each voter's community (``camp``) and a per-community summary.

    Likes and dislikes of an article are separate items, so opposing voters fall into different
    communities. Each community is named after its first username in code point order. ``agreement``
    is the fraction of a voter's votes on items in their own community. The ``modularity`` values
    sum to about 0 for a random split and approach 1 for communities with no items in common.
    """
    votes = repair_votes(drop_orphan_votes(liker, article)).filter("NOT conflicting")
    communities = BipartiteCommunities(
        votes.select(*VOTE_KEY, "like_status"), ["id_article", "like_status"], tolerance
    )
    vote_counts = (
        communities.labelled_votes()
        .groupBy("username", "label")
        .agg(F.count("*").alias("inside"))
    )
    members = materialize(
        communities.voters.join(vote_counts, ["username", "label"], "left").fillna(
            0, ["inside"]
        ),
        "members",
    )
    total_votes = members.agg(F.sum("votes")).scalar()
    item_stats = communities.items.groupBy("label").agg(
        F.expr("count_if(like_status = 1) AS articles_liked"),
        F.expr("count_if(like_status = -1) AS articles_disliked"),
        F.expr("sum(votes) AS stance_votes"),
    )
    community_stats = members.groupBy("label").agg(
        F.expr("min(username) AS camp"),
        F.expr("count(*) AS camp_size"),
        F.expr("sum(votes) AS camp_votes"),
        F.expr("sum(inside) AS camp_inside"),
    )
    expected_votes = F.col("camp_votes") * (F.col("stance_votes") / total_votes)
    summary = (
        community_stats.join(item_stats, "label", "left")
        .fillna(0)
        .withColumn("modularity", (F.col("camp_inside") - expected_votes) / total_votes)
        .select(
            "camp", "camp_size", "articles_liked", "articles_disliked", "modularity"
        )
    )
    voters = skew_join(members, community_stats, ["label"]).selectExpr(
        "username", "camp", "camp_size", "votes", "inside / votes AS agreement"
    )
    return voters, summary
