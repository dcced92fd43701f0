"""Binary classification with high-cardinality categorical keys, such as users or words.

Each key is target-encoded into one numeric feature for logistic regression. Label statistics stay
in DataFrames, so no single machine has to hold a weight per key.
Rows have a boolean ``label``, which is null for rows that must be excluded from training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.support.frames import union_by_name
from tallypress.support.skew import skew_join


def base_rate() -> Column:
    """Return an aggregate for the positive rate, Laplace-smoothed to avoid 0 and 1."""
    return F.expr("(count_if(label) + 1) / (count(label) + 2)")


def compute_label_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labelled rows (``seen``) and positive rows (``hits``) per key."""
    grouped = df.filter("label IS NOT NULL").groupBy(*keys)
    return grouped.agg(F.count("*").alias("seen"), F.count_if("label").alias("hits"))


def with_target_encoding(
    df: DataFrame,
    label_stats: DataFrame,
    output_col: str,
    prior_rate: float,
    smoothing: float,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the smoothed positive rate of the row's key minus ``prior_rate``.

    The rate is shrunk towards ``prior_rate`` with ``smoothing`` pseudo-observations. Each row's own
    label is excluded (leave-one-out) to prevent target leakage.
    """
    keys = label_stats.drop("seen", "hits").columns
    total = F.expr("seen - int(label IS NOT NULL)")
    positives = F.expr("hits - int(label IS TRUE)")
    lift = F.zeroifnull((positives - total * prior_rate) / (total + smoothing))
    return (
        skew_join(df, label_stats, keys, "left", like)
        .withColumn(output_col, lift)
        .drop("seen", "hits")
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression over named numeric columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> LogisticModel:
        # Add one all-zero example per class so the fit is defined even if a class is missing.
        prior = df.sparkSession.sql("SELECT explode(array(true, false)) AS label")
        values = F.array([F.zeroifnull(name).cast("double") for name in features])
        examples = union_by_name(df.filter("label IS NOT NULL"), prior).select(
            F.col("label").cast("double"), array_to_vector(values).alias("features")
        )
        model = LogisticRegression(regParam=0.002, maxIter=50, tol=1e-4).fit(examples)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def evaluate_ranking(
    scored: DataFrame, label: Column, score_col: str
) -> dict[str, float | None]:
    """Return positive and negative row counts, and the ROC AUC if both classes are present."""
    labelled = scored.select(label.cast("double").alias("label"), score_col)
    positives, negatives = labelled.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col)
    auc = evaluator.evaluate(labelled) if positives and negatives else None
    return {"true_rows": positives, "false_rows": negatives, "auc": auc}
