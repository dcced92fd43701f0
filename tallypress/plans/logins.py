"""Jobs that analyze accounts, logins and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypress.operators import logins
from tallypress.sources.tables import Source, read_tables, write_table


def user_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the role of every account with a login attempt."""
    return logins.user_roles(*read_tables(spark, source, "utilisateur", "login_log"))


def login_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each login attempt's outcome and the session it opens."""
    sessions = logins.login_sessions(
        *read_tables(spark, source, "login_log", "utilisateur")
    )
    return write_table(sessions, output, "sessions")


def login_responses(
    spark: SparkSession, source: Source, signing_key: str, output: str | None = None
) -> DataFrame:
    """Publish the response to each login attempt, with a fingerprint of the issued token."""
    login_log, users = read_tables(spark, source, "login_log", "utilisateur")
    responses = logins.login_responses(login_log, users, signing_key)
    return write_table(responses, output, "login_responses")


def concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return logins.concurrent_sessions(
        *read_tables(spark, source, "login_log", "utilisateur")
    )


def suspicious_logins(
    spark: SparkSession, source: Source, min_failures: int = 5
) -> DataFrame:
    """Find successful logins after repeated failures, a sign of a brute-force attack."""
    login_log, users = read_tables(spark, source, "login_log", "utilisateur")
    return logins.suspicious_logins(login_log, users, min_failures)


def requests_without_login(spark: SparkSession, source: Source) -> DataFrame:
    """Find authenticated requests with no recent login, a sign of a leaked signing key."""
    tables = read_tables(spark, source, "request_log", "login_log", "utilisateur")
    return logins.requests_without_login(*tables)


def stale_role_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests whose token role doesn't match the account's role."""
    return logins.stale_role_requests(
        *read_tables(spark, source, "request_log", "utilisateur")
    )
