"""Sample-log wrappers for the jobs that require a signing key.

Sample logs are signed with a dummy key that is not a secret. For production logs, call the
underlying jobs directly; none of them has a default key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.plans import changes, decoding, logins, streams
from tallypress.sources.tables import Source

SAMPLE_KEY = "test-only-signing-key"


def audit_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Verify the token of each sample request."""
    return decoding.audit_tokens(spark, source, SAMPLE_KEY)


def decode_raw_log(spark: SparkSession, source: Source) -> DataFrame:
    """Decode a sample raw log into a request log."""
    return decoding.decode_raw_log(spark, source, SAMPLE_KEY)


def token_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the usage of authentic tokens in a sample log."""
    return decoding.token_usage(spark, source, SAMPLE_KEY)


def tampered_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Report the tampered tokens in a sample log."""
    return decoding.tampered_tokens(spark, source, SAMPLE_KEY)


def login_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Build the response to each attempt in a sample login log."""
    return logins.login_responses(spark, source, SAMPLE_KEY)


def raw_log_to_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Run the end-to-end pipeline from a sample raw log to the moderator feed."""
    return changes.raw_log_to_feed(spark, source, SAMPLE_KEY)


def stream_token_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Stream a sample raw log into hourly counts by token status."""
    return streams.stream_token_audit(spark, source, SAMPLE_KEY)
