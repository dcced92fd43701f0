"""Detect anomalies by comparing each account's daily activity with its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import is_authenticated
from tallypress.operators.logins import login_attempts, with_account
from tallypress.support.frames import deduplicate_log, union_by_name
from tallypress.support.scratch import materialize

# Signals counted per account and day, defined as predicates on requests or login attempts.
_SIGNALS = {
    "reads": "method = 'GET'",
    "texts": "method IN ('POST', 'PUT')",
    "votes": "method = 'PATCH'",
    "deletes": "method = 'DELETE'",
    "foreign_role_requests": "foreign_role",
    "logins": "succeeded",
    "night_logins": "succeeded AND hour(ts) < 6",
    "failed_logins": "NOT succeeded",
}
# Weight of the prior from accounts with the same role, in days of history.
_PEER_PRIOR_DAYS = 3
# Added to every variance so a single unusual action does not flag a low-variance account.
_MIN_VARIANCE = 0.1


def account_anomalies(
    requests: DataFrame, login_log: DataFrame, users: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return signal counts, an anomaly ``score`` and ``main_signal`` per account and active day.

    Each count is compared on a log scale with the account's other active days (leave-one-out), so
    a compromised day does not skew its own baseline. ``score`` is the L2 norm of the positive
    z-scores; days at or below baseline score 0. ``flagged`` is true when ``score >= threshold``.
    """
    daily_activity = materialize(
        _aggregate_daily_activity(requests, login_log, users), "account-days"
    )
    peer_stats = daily_activity.groupBy("peers").agg(
        *[F.expr(f"avg(log1p({name})) AS {name}_mean") for name in _SIGNALS],
        *[F.expr(f"avg(pow(log1p({name}), 2)) AS {name}_square") for name in _SIGNALS],
    )
    # Only three peer groups are broadcast, and each account's window has at most one row per day.
    z_scores = daily_activity.join(F.broadcast(peer_stats), "peers").select(
        "username",
        "day",
        *_SIGNALS,
        *[_positive_z_score(name).alias(f"{name}_excess") for name in _SIGNALS],
    )
    sum_of_squares = " + ".join(f"pow({name}_excess, 2)" for name in _SIGNALS)
    signal_structs = ", ".join(
        f"({name}_excess AS excess, '{name}' AS name)" for name in _SIGNALS
    )
    return z_scores.withColumn("score", F.expr(f"sqrt({sum_of_squares})")).select(
        "username",
        "day",
        *_SIGNALS,
        "score",
        F.expr(f"if(score > 0, greatest({signal_structs}).name, NULL) AS main_signal"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def _aggregate_daily_activity(
    requests: DataFrame, login_log: DataFrame, users: DataFrame
) -> DataFrame:
    authenticated = requests.filter(is_authenticated()).select(
        "seq", "ts", "username", "method", "role"
    )
    role_mismatch = F.expr("role IS DISTINCT FROM account_role AS foreign_role")
    succeeded = F.expr("password_ok IS TRUE AS succeeded")
    events = union_by_name(
        deduplicate_log(
            with_account(authenticated, users),
            "ts",
            "username",
            "method",
            role_mismatch,
        ),
        deduplicate_log(login_attempts(login_log, users), "ts", "username", succeeded),
    )
    peer_group = "if(role IN ('publisher', 'moderator'), role, 'other') AS peers"
    return (
        events.groupBy("username", F.to_date("ts").alias("day"))
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _SIGNALS.items()
            ]
        )
        .join(users.selectExpr("username", peer_group), "username")
    )


def _positive_z_score(signal: str) -> Column:
    """Return the z-score of a day's log count against the account's baseline, floored at 0."""

    def smoothed_mean(value: str, peer_mean: str) -> str:
        window = "OVER (PARTITION BY username)"
        return (
            f"((sum({value}) {window} - {value} + {_PEER_PRIOR_DAYS} * {peer_mean})"
            f" / (count(*) {window} - 1 + {_PEER_PRIOR_DAYS}))"
        )

    log_count = f"log1p({signal})"
    mean = smoothed_mean(log_count, f"{signal}_mean")
    mean_square = smoothed_mean(f"pow({log_count}, 2)", f"{signal}_square")
    stddev = f"sqrt({mean_square} - pow({mean}, 2) + {_MIN_VARIANCE})"
    return F.expr(f"greatest(0D, ({log_count} - {mean}) / {stddev})")
