"""Predict whether a given user will like or dislike a given article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import LIKE
from tallypress.models.classifier import (
    LogisticModel,
    base_rate,
    compute_label_stats,
    with_target_encoding,
)
from tallypress.operators.quality import repair_votes
from tallypress.operators.votes import VOTE_KEY, with_author
from tallypress.support.scratch import materialize, materialize_with_metrics

_TARGET_ENCODING_KEYS = {
    "article_record": ["id_article"],
    "voter_record": ["username"],
    "author_record": ["author"],
    "voter_on_author_record": ["username", "author"],
}
# Tuned on a validation split of the training votes.
_SMOOTHING = 4


def split_votes(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Return non-conflicting votes on stored articles with their ``author`` and a ``held_out`` flag.

    Holds out 3/16 of the votes by hashing the vote key, so the split is deterministic.
    """
    votes = (
        repair_votes(liker).filter("NOT conflicting").select(*VOTE_KEY, "like_status")
    )
    held_out = F.expr("sha2(concat(id_article, ':', username), 256) < '3'")
    return with_author(votes, article, like=liker).withColumn("held_out", held_out)


def predict_votes(votes: DataFrame) -> DataFrame:
    """Predict ``like_probability`` for the held-out rows of :func:`split_votes`, training on the rest.

    Users and articles not seen in training fall back to the base rate.
    """
    label = F.when(~F.col("held_out"), F.col("like_status") == LIKE)
    votes, metrics = materialize_with_metrics(
        votes.withColumn("label", label), "labelled-votes", rate=base_rate()
    )
    features = votes.withColumn("own_article", F.expr("int(username <=> author)"))
    for name, keys in _TARGET_ENCODING_KEYS.items():
        label_stats = compute_label_stats(votes, keys)
        features = with_target_encoding(
            features, label_stats, name, metrics["rate"], _SMOOTHING, votes
        )
    features = materialize(features, "described-votes")
    model = LogisticModel.fit(features, [*_TARGET_ENCODING_KEYS, "own_article"])
    return features.filter("held_out").select(
        *VOTE_KEY, "like_status", model.probability().alias("like_probability")
    )
