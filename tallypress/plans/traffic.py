"""Reports on the volume and patterns of logged traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import abuse, traffic
from tallypress.sources.tables import Source, read_table


def traffic_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests, users and articles by day, method and caller type, with subtotals."""
    return traffic.build_traffic_rollup(read_table(spark, source, "request_log"))


def audit_sample(spark: SparkSession, source: Source, size: int = 20) -> DataFrame:
    """Draw a deterministic sample of requests for manual review, stratified by day and method."""
    return traffic.draw_audit_sample(read_table(spark, source, "request_log"), size)


def read_to_vote_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many publishers who read an article vote on it within 30 minutes."""
    return traffic.build_read_to_vote_funnel(read_table(spark, source, "request_log"))


def id_scan_runs(spark: SparkSession, source: Source, min_reads: int = 10) -> DataFrame:
    """Detect scrapers that enumerate consecutive article ids."""
    return abuse.find_id_scan_runs(read_table(spark, source, "request_log"), min_reads)


def dislike_bursts(
    spark: SparkSession, source: Source, min_dislikes: int = 10
) -> DataFrame:
    """Detect articles with a burst of dislikes and return the peak ten-minute window for each."""
    return abuse.find_dislike_bursts(
        read_table(spark, source, "vote_log"), min_dislikes
    )
