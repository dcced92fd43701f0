"""Cluster authenticated users by their read, write, edit, vote and delete activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import is_authenticated
from tallypress.support.frames import deduplicate_log
from tallypress.support.scratch import materialize, materialize_with_count

_METHODS = {
    "gets": "GET",
    "posts": "POST",
    "puts": "PUT",
    "patches": "PATCH",
    "deletes": "DELETE",
}


def segment_users(requests: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each user's request counts by method and k-means ``segment`` on ln(1 + count).

    There are far fewer combinations of counts than users, so k-means is fitted on the distinct
    combinations, each weighted by its number of users.
    """
    count_aggs = [
        F.count_if(F.col("method") == method).alias(name)
        for name, method in _METHODS.items()
    ]
    authenticated = deduplicate_log(
        requests.filter(is_authenticated()), "username", "method"
    )
    users = materialize(
        authenticated.groupBy("username").agg(*count_aggs), "user-activity"
    )
    profiles, profile_count = materialize_with_count(
        users.groupBy(*_METHODS).count(), "habits"
    )
    if profile_count < 2:
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array([F.log1p(name) for name in _METHODS]))
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=100, seed=0
    )
    model = kmeans.fit(profiles.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")
