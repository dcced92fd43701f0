"""Model training jobs. Evaluation metrics are logged and stored with the job's output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.rules import LIKE
from tallypress.models import anomalies, communities, segments
from tallypress.models.classifier import evaluate_ranking
from tallypress.models.recommender import Recommender, evaluate_recommendations
from tallypress.models.removal import RemovalModel, with_targeted
from tallypress.models.vote_prediction import predict_votes, split_votes
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import Source, read_table, read_tables
from tallypress.support.parallel import run_in_parallel
from tallypress.support.scratch import materialize

log = logging.getLogger(__name__)


def predict_vote(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict whether each held-out vote is a like, training on the remaining votes."""
    votes = split_votes(*read_tables(spark, source, "liker", "article"))
    folder = OutputFolder(spark, output)
    folder.write({"predicted_votes": predict_votes(votes)})
    predictions = folder.read("predicted_votes")
    metrics = evaluate_ranking(
        predictions, F.col("like_status") == LIKE, "like_probability"
    )
    _commit_with_metrics(folder, vote_quality=metrics)
    return predictions


def predict_removal(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train and save a model of moderator removals; return risk scores for a 20% holdout set."""
    article, liker, requests = read_tables(
        spark, source, "article", "liker", "request_log"
    )
    is_held_out = F.col("id_article") % 5 == 0
    model = RemovalModel.train(
        with_targeted(article.filter(~is_held_out), requests), liker
    )
    risk_scores = with_targeted(
        model.score(article.filter(is_held_out), liker), requests
    )
    folder = OutputFolder(spark, output)
    folder.write(
        {"removal_risks": risk_scores.select("id_article", "targeted", "risk")}
    )
    model.save(folder)
    risk_scores = folder.read("removal_risks")
    _commit_with_metrics(
        folder, removal_quality=evaluate_ranking(risk_scores, F.col("targeted"), "risk")
    )
    return risk_scores


def score_removal_risk(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Score articles with the model that ``predict_removal`` saved in the folder ``model``."""
    removal_model = RemovalModel.load(OutputFolder(spark, model))
    return removal_model.score(*read_tables(spark, source, "article", "liker"))


def recommend_articles(
    spark: SparkSession, source: Source, output: str | None = None, size: int = 10
) -> DataFrame:
    """Recommend unseen articles per voter; compare with a popularity baseline on held-out likes."""
    liker, article = read_tables(spark, source, "liker", "article")
    votes = materialize(split_votes(liker, article), "split-votes")
    held_out_votes = votes.filter("held_out")
    recommender = Recommender(votes.filter("NOT held_out"), article)
    folder = OutputFolder(spark, output)

    def write_recommendations() -> DataFrame:
        folder.write({"recommendations": recommender.recommend(size)})
        return folder.read("recommendations")

    model_metrics, baseline_metrics = run_in_parallel(
        spark,
        lambda: evaluate_recommendations(write_recommendations(), held_out_votes),
        lambda: evaluate_recommendations(recommender.most_liked(size), held_out_votes),
    )
    _commit_with_metrics(
        folder, recommendation_quality=model_metrics, baseline_quality=baseline_metrics
    )
    return folder.read("recommendations")


def voter_communities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tolerance: float = communities.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Detect communities of voters who like and dislike the same articles."""
    liker, article = read_tables(spark, source, "liker", "article")
    memberships, community_stats = communities.voter_communities(
        liker, article, tolerance
    )
    folder = OutputFolder(spark, output)
    folder.write({"camp_members": memberships, "camps": community_stats})
    metrics = folder.read("camps").selectExpr(
        "count(*) AS camps", "sum(modularity) AS modularity"
    )
    _commit_with_metrics(folder, camp_quality=metrics.first().asDict())
    return folder.read("camp_members")


def segment_users(spark: SparkSession, source: Source, count: int = 6) -> DataFrame:
    """Cluster authenticated users by their read, create, edit, vote and delete activity."""
    return segments.segment_users(read_table(spark, source, "request_log"), count)


def account_anomalies(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Score each account's daily activity against its baseline to detect account takeovers."""
    tables = read_tables(spark, source, "request_log", "login_log", "utilisateur")
    return anomalies.account_anomalies(*tables, threshold)


def _commit_with_metrics(folder: OutputFolder, **metrics: dict) -> None:
    folder.commit(**metrics)
    for name, values in metrics.items():
        log.info("%s: %s", name, values)
