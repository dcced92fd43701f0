"""Streaming queries that monitor tokens and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallypress.functions.rules import SESSION_SECONDS, is_write, is_authenticated
from tallypress.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    floor_div,
    floor_time,
)
from tallypress.operators.decoding import with_identity
from tallypress.operators.logins import with_account, with_latest_login
from tallypress.sources.outputs import Append, Change, OutputFolder, Upsert
from tallypress.streaming.repeats import deduplicate_stream
from tallypress.streaming.sink import start_table_sink
from tallypress.support.frames import union_by_name

_HOURLY_COUNTS = {
    "anonymous_requests": "none",
    "valid_requests": "valid",
    "invalid_requests": "invalid",
}


def stream_token_audit(
    raw_log: DataFrame, signing_key: str, folder: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_requests`` by token status and record ``invalid_requests`` with the reason."""
    verified = with_identity(raw_log, signing_key)
    auth_results = deduplicate_stream(
        verified.select("seq", "ts", "method", "auth", "reason")
    )

    def count_by_hour(requests: DataFrame) -> DataFrame:
        counts = [
            F.count_if(F.col("auth") == auth).alias(name)
            for name, auth in _HOURLY_COUNTS.items()
        ]
        return requests.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(*counts)

    def get_invalid_requests(requests: DataFrame) -> DataFrame:
        return requests.filter("auth = 'invalid'").drop("auth")

    def compute_changes(batch_df: DataFrame) -> dict[str, Change]:
        batch_counts = count_by_hour(batch_df)
        totals = (
            union_by_name(
                batch_counts,
                folder.read_matching("hourly_requests", batch_counts, ["hour_start"]),
            )
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in _HOURLY_COUNTS])
        )
        return {
            "hourly_requests": Upsert(totals, ["hour_start"]),
            "invalid_requests": Append(get_invalid_requests(batch_df)),
        }

    folder.declare(
        hourly_requests=count_by_hour(auth_results).schema,
        invalid_requests=get_invalid_requests(auth_results).schema,
    )
    return start_table_sink(auth_results, folder, compute_changes, every)


def stream_login_alerts(
    login_log: DataFrame,
    users: DataFrame,
    folder: OutputFolder,
    min_failures: int = 5,
    window_seconds: int = 10 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``alerts``: usernames with at least ``min_failures`` in one tumbling window.

    Accounts are looked up only for usernames with enough attempts. If there is no matching
    account, every attempt counts as a failure.
    """
    attempts = login_log.filter("method = 'POST' AND username IS NOT NULL").drop(
        "method"
    )
    attempt_counts = (
        deduplicate_stream(attempts, before_aggregate=True)
        .groupBy("username", floor_time("ts", window_seconds).alias("window_start"))
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(password_ok IS NOT TRUE) AS wrong"),
        )
    )
    folder.declare(
        alerts="username string, window_start timestamp_ntz, failures long, known_account boolean"
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, Change]:
        alerts = (
            with_account(batch_df.filter(F.col("attempts") >= min_failures), users)
            .withColumn("failures", F.expr("if(known_account, wrong, attempts)"))
            .filter(F.col("failures") >= min_failures)
            .select("username", "window_start", "failures", "known_account")
        )
        return {"alerts": Upsert(alerts, ["username", "window_start"])}

    return start_table_sink(attempt_counts, folder, compute_changes, every)


def stream_session_writes(
    requests: DataFrame,
    login_log: DataFrame,
    users: DataFrame,
    folder: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``session_writes``: each write joined to the latest login whose session covers it.

    A stream-stream join would pair every write of a high-volume account with each of its logins.
    Instead both sides are stored, and each micro-batch matches its own writes plus any previously
    stored writes that its logins could cover.
    """
    period = floor_div(epoch_seconds("ts"), SESSION_SECONDS).alias("period")
    columns = ["seq", "ts", "username", "method", period]
    writes = requests.filter(is_authenticated() & is_write()).select(columns)
    logins = login_log.filter("method = 'POST' AND password_ok").select(columns)
    events = union_by_name(
        writes.withColumn("login", F.lit(False)),
        logins.withColumn("login", F.lit(True)),
    )
    day_partition_expr = f"period div {24 * HOUR // SESSION_SECONDS}"
    folder.declare(day_partition_expr, writes=writes.schema, logins=logins.schema)
    folder.declare(
        session_writes="seq long, username string, method string, login_seq long, "
        "login_ts timestamp_ntz",
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, Change]:
        def read_adjacent_periods(
            table: str, df: DataFrame, offsets: list[int]
        ) -> DataFrame:
            periods = df.withColumn("offset", F.explode(F.lit(offsets)))
            lookup_keys = periods.selectExpr("username", "period + offset AS period")
            return folder.read_matching(table, lookup_keys, ["username", "period"])

        new_writes = batch_df.filter("NOT login").select(writes.columns)
        new_logins = with_account(batch_df.filter("login"), users).filter(
            "known_account"
        )
        new_logins = new_logins.select(logins.columns)
        matched_writes = with_latest_login(
            union_by_name(
                new_writes,
                read_adjacent_periods("writes", batch_df.filter("login"), [0, 1]),
            ),
            union_by_name(
                new_logins, read_adjacent_periods("logins", batch_df, [-1, 0, 1])
            ),
            like=batch_df,
        )
        session_writes = matched_writes.filter("covered").drop(
            "ts", "period", "covered"
        )
        return {
            "writes": Append(new_writes),
            "logins": Append(new_logins),
            "session_writes": Upsert(session_writes, ["seq"]),
        }

    return start_table_sink(events, folder, compute_changes, every)
