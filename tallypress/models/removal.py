"""Predict article removal risk from moderators' past deletion requests."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import MODERATOR, is_sent_by
from tallypress.models.classifier import (
    LogisticModel,
    base_rate,
    compute_label_stats,
    with_target_encoding,
)
from tallypress.operators.views import build_publisher_feed
from tallypress.sources.outputs import OutputFolder
from tallypress.support.scratch import materialize, materialize_with_metrics

_FEATURES = ["mean_word", "worst_word", "author_record", "log_likes", "log_dislikes"]
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Target encoding smoothing strengths, tuned on a validation split of the training articles.
_WORD_CAUTION, _AUTHOR_CAUTION = 10, 32


def with_targeted(article: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``targeted``: true if a moderator requested deletion, whether or not it succeeded."""
    targets = requests.filter(is_sent_by(MODERATOR, "DELETE"))
    targets = targets.selectExpr("id_article", "true AS targeted").distinct()
    return article.join(targets, "id_article", "left").fillna(False, ["targeted"])


@dataclass(frozen=True)
class RemovalModel:
    """Predicts removal risk from an article's vote counts and target-encoded author and words."""

    words: DataFrame
    authors: DataFrame
    rate: float
    logistic: LogisticModel

    @classmethod
    def train(cls, article: DataFrame, liker: DataFrame) -> RemovalModel:
        """Train on articles labelled with a ``targeted`` column."""
        labelled, metrics = materialize_with_metrics(
            _tokenize_articles(article.withColumnRenamed("targeted", "label"), liker),
            "labelled-articles",
            rate=base_rate(),
        )
        unfitted = cls(
            words=materialize(
                compute_label_stats(_explode_words(labelled), ["word"]), "word-records"
            ),
            authors=compute_label_stats(labelled, ["username"]),
            rate=metrics["rate"],
            logistic=LogisticModel(0.0, {}),
        )
        features = materialize(unfitted._describe(labelled), "described-articles")
        return replace(unfitted, logistic=LogisticModel.fit(features, _FEATURES))

    @classmethod
    def load(cls, folder: OutputFolder) -> RemovalModel:
        metadata = folder.facts["removal_model"]
        tables = folder.read("word_records"), folder.read("author_records")
        return cls(*tables, metadata["rate"], LogisticModel(**metadata["logistic"]))

    def save(self, folder: OutputFolder) -> None:
        folder.commit(
            {"word_records": self.words, "author_records": self.authors},
            removal_model={"rate": self.rate, "logistic": asdict(self.logistic)},
        )

    def score(self, article: DataFrame, liker: DataFrame) -> DataFrame:
        """Return each article's ``risk``, the probability of a moderator requesting its removal."""
        unlabelled = article.withColumn("label", F.lit(None).cast("boolean"))
        features = self._describe(_tokenize_articles(unlabelled, liker))
        return features.select("id_article", self.logistic.probability().alias("risk"))

    def _describe(self, tokenized: DataFrame) -> DataFrame:
        word_features = (
            with_target_encoding(
                _explode_words(tokenized), self.words, "lift", self.rate, _WORD_CAUTION
            )
            .groupBy("id_article")
            .agg(F.avg("lift").alias("mean_word"), F.max("lift").alias("worst_word"))
        )
        author_encoded = with_target_encoding(
            tokenized.drop("words"),
            self.authors,
            "author_record",
            self.rate,
            _AUTHOR_CAUTION,
        )
        return author_encoded.join(word_features, "id_article", "left").fillna(
            0, _FEATURES
        )


def _tokenize_articles(article: DataFrame, liker: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("contenu"), F.lit(_WORD_PATTERN), 0)
    )
    return build_publisher_feed(article, liker).select(
        "id_article",
        "username",
        "label",
        words.alias("words"),
        F.log1p("nblikes").alias("log_likes"),
        F.log1p("nbdislikes").alias("log_dislikes"),
    )


def _explode_words(tokenized: DataFrame) -> DataFrame:
    return tokenized.select("id_article", "label", F.explode("words").alias("word"))
