"""Data quality checks and repairs for constraints the service's database does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.names import folded_name
from tallypress.functions.rules import is_valid_vote
from tallypress.operators.screening import check_exists
from tallypress.operators.votes import VOTE_KEY, count_votes_by_pair
from tallypress.support.frames import deduplicate_log, union_by_name
from tallypress.support.scratch import materialize
from tallypress.support.skew import skew_join

LOADED = "loaded"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the total row count and the null count for each column."""
    non_null_counts = [F.struct(F.lit(name), F.count(name)) for name in df.columns]
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(non_null_counts).alias("columns")
    )
    return counts.selectExpr(
        "n_rows", "inline(columns) AS (column_name, filled)"
    ).selectExpr("column_name", "n_rows", "n_rows - filled AS null_rows")


def compact_log(log: DataFrame) -> DataFrame:
    """Deduplicate a log and cluster it by ``seq`` to enable data skipping on range scans."""
    return deduplicate_log(log).repartitionByRange("seq").sortWithinPartitions("seq")


def validate_snapshot(
    article: DataFrame, liker: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables by name, adding ``outcome``: a row's first failed check, or ``loaded``."""
    validation_rules = {
        "article": "WHEN username IS NULL THEN 'no_author'",
        "liker": """WHEN username IS NULL THEN 'no_voter'
                    WHEN like_status IS NULL OR like_status NOT IN (1, -1) THEN 'bad_status'
                    WHEN NOT article_exists THEN 'orphan'""",
        "utilisateur": """WHEN role IS NULL OR role NOT IN ('publisher', 'moderator')
                          THEN 'unknown_role'""",
    }
    tables = {
        "article": article,
        "liker": check_exists(liker, article),
        "utilisateur": users,
    }
    return {
        name: df.withColumn(
            "outcome", F.expr(f"CASE {validation_rules[name]} ELSE '{LOADED}' END")
        ).drop("article_exists")
        for name, df in tables.items()
    }


def repair_votes(liker: DataFrame) -> DataFrame:
    """Deduplicate valid votes by (article, user), setting the status to null if they conflict."""
    return count_votes_by_pair(liker.filter(is_valid_vote())).selectExpr(
        *VOTE_KEY,
        "CASE WHEN nbdislikes = 0 THEN 1 WHEN nblikes = 0 THEN -1 END AS like_status",
        "stored_rows",
        "nblikes > 0 AND nbdislikes > 0 AS conflicting",
    )


def build_integrity_report(
    article: DataFrame, liker: DataFrame, users: DataFrame
) -> DataFrame:
    """Report usernames that have articles or votes but no publisher account."""
    username_refs = union_by_name(
        article.selectExpr("username", "true AS wrote"),
        liker.selectExpr("username", "false AS wrote"),
    )
    return (
        username_refs.filter("username IS NOT NULL")
        .groupBy("username")
        .agg(
            F.expr("count_if(wrote) AS articles"),
            F.expr("count_if(NOT wrote) AS vote_rows"),
        )
        .join(users.selectExpr("username", "role", "true AS known"), "username", "left")
        .filter("role IS DISTINCT FROM 'publisher'")
        .withColumn("problem", F.expr("if(known, 'not_publisher', 'no_account')"))
        .select("username", "problem", "role", "articles", "vote_rows")
    )


def find_username_collisions(
    article: DataFrame, liker: DataFrame, users: DataFrame
) -> DataFrame:
    """Find distinct usernames that collide under a case- and accent-insensitive collation."""
    username_refs = union_by_name(
        users.selectExpr("username", "true AS has_account"),
        article.selectExpr("username", "false AS has_account"),
        liker.selectExpr("username", "false AS has_account"),
    )
    usernames = materialize(
        username_refs.filter("username IS NOT NULL")
        .groupBy("username")
        .agg(F.bool_or("has_account").alias("has_account"))
        .withColumn("folded", folded_name(F.col("username"))),
        "names",
    )
    collision_groups = (
        usernames.groupBy("folded")
        .agg(F.min("username").alias("group_name"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    collisions = skew_join(usernames, collision_groups, ["folded"])
    return collisions.select("username", "group_name", "group_size", "has_account")
