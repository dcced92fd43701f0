"""Jobs that validate, clean and repair the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.functions.rules import is_valid_vote
from tallypress.operators import quality, votes
from tallypress.operators.changes import get_max_article_id
from tallypress.plans.changes import resolve_last_id
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.schemas import SCHEMAS, STORED_TABLES
from tallypress.sources.tables import (
    Source,
    read_table,
    read_tables,
    read_high_water_marks,
    write_table,
)
from tallypress.support.frames import union_by_name
from tallypress.support.scratch import materialize


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all seven tables against their schemas, and count rows and nulls per column."""
    profiles = [
        quality.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(SCHEMAS, read_tables(spark, source, *SCHEMAS))
    ]
    return union_by_name(*profiles)


def compact_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    log: str = "request_log",
) -> DataFrame:
    """Publish a deduplicated log sorted by ``seq``, as a faster source for downstream jobs."""
    return write_table(quality.compact_log(read_table(spark, source, log)), output, log)


def load_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split each stored table into valid and quarantined rows; count written rows by outcome."""
    is_loaded = F.col("outcome") == quality.LOADED
    article, liker, users = read_tables(spark, source, *STORED_TABLES)
    validated = quality.validate_snapshot(article, liker, users)
    tables = {}
    for name, df in validated.items():
        tables[name] = df.filter(is_loaded).drop("outcome")
        tables[f"{name}_quarantine"] = df.filter(~is_loaded)
    folder = OutputFolder(spark, output)
    # Quarantined rows may contain the maximum id, which must not be reused.
    high_water_marks = read_high_water_marks(
        spark, source, "liker"
    ) | read_high_water_marks(spark, source, "article")
    folder.commit(
        tables,
        **{**high_water_marks, "last_id": resolve_last_id(source, article, liker)},
    )

    def read_outcomes(name: str) -> DataFrame:
        loaded_outcomes = folder.read(name).select(
            F.lit(quality.LOADED).alias("outcome")
        )
        all_outcomes = loaded_outcomes.union(
            folder.read(f"{name}_quarantine").select("outcome")
        )
        return all_outcomes.withColumn("table_name", F.lit(name))

    grouped = union_by_name(*map(read_outcomes, STORED_TABLES)).groupBy(
        "table_name", "outcome"
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def live_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the vote table, quarantining orphan votes on deleted articles."""
    liker, article = read_tables(spark, source, "liker", "article")
    folder = OutputFolder(spark, output)
    folder.commit(
        {
            "liker": votes.drop_orphan_votes(liker, article),
            "orphan_votes": votes.orphan_votes(liker, article),
        },
        **{
            **read_high_water_marks(spark, source, "liker"),
            "last_id": resolve_last_id(source, article, liker),
        },
    )
    return folder.read("liker")


def repair_votes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish one vote per user and article; quarantine conflicting pairs and invalid rows."""
    liker = read_table(spark, source, "liker")
    deduped_votes = materialize(quality.repair_votes(liker), "pairs")
    high_water_marks = read_high_water_marks(spark, source, "liker")
    folder = OutputFolder(spark, output)
    recorded_last_id = max(
        high_water_marks.get("last_id", 0), folder.facts.get("last_id") or 0
    )
    folder.commit(
        {
            "liker": deduped_votes.filter("NOT conflicting").select(
                SCHEMAS["liker"].names
            ),
            "conflicting_votes": deduped_votes.filter("conflicting").drop(
                "like_status", "conflicting"
            ),
            "unusable_votes": liker.filter(~is_valid_vote()),
        },
        **{
            **high_water_marks,
            "last_id": get_max_article_id(liker.limit(0), liker, recorded_last_id),
        },
    )
    return deduped_votes


def integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find usernames that have articles or votes but no publisher account."""
    return quality.build_integrity_report(*read_tables(spark, source, *STORED_TABLES))


def username_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find distinct usernames that collide under a case- and accent-insensitive collation."""
    return quality.find_username_collisions(*read_tables(spark, source, *STORED_TABLES))
