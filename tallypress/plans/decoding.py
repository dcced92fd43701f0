"""Jobs that process raw HTTP records. Outputs never contain tokens or the signing key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import decoding
from tallypress.sources.tables import Source, read_table, write_table


def ingest_params(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the article id and the vote flags from each request's URL."""
    return decoding.ingest_params(read_table(spark, source, "raw_log"))


def ingest_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each request's JSON body and classify it as text, missing, wrong type or malformed."""
    return decoding.ingest_bodies(read_table(spark, source, "raw_log"))


def extract_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the identity claims in each request's token without verifying them."""
    return decoding.extract_claims(read_table(spark, source, "raw_log"))


def audit_tokens(spark: SparkSession, source: Source, signing_key: str) -> DataFrame:
    """Verify the signature and expiry of each request's token, and report any failure reason."""
    return decoding.audit_tokens(read_table(spark, source, "raw_log"), signing_key)


def decode_raw_log(
    spark: SparkSession, source: Source, signing_key: str, output: str | None = None
) -> DataFrame:
    """Publish the raw log as a typed request log with verified identities."""
    requests = decoding.decode_raw_log(
        read_table(spark, source, "raw_log"), signing_key
    )
    return write_table(requests, output, "request_log")


def token_usage(spark: SparkSession, source: Source, signing_key: str) -> DataFrame:
    """Report when each validly signed token was used, and how often after it expired."""
    return decoding.token_usage(read_table(spark, source, "raw_log"), signing_key)


def tampered_tokens(spark: SparkSession, source: Source, signing_key: str) -> DataFrame:
    """Match forged tokens to the validly signed token whose signature they reuse."""
    return decoding.tampered_tokens(read_table(spark, source, "raw_log"), signing_key)
