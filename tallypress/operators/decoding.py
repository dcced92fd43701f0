"""Decode raw HTTP records into typed requests with verified identities.

The ``with_*`` transformations are row-wise, so they also work on streams, and they never fail or
drop rows on malformed input. The other functions return one row per distinct request. They
decode before deduplicating, which keeps headers and tokens out of shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions import json_text, tokens, urls
from tallypress.functions.times import epoch_seconds
from tallypress.sources.schemas import SCHEMAS
from tallypress.support.scratch import materialize
from tallypress.support.skew import skew_join

# JSON field names that the service uses in token payloads and request bodies.
USER_CLAIM = "utilisateur"
ROLE_CLAIM = "role"
EXPIRY_CLAIM = "exp"
TEXT_MEMBER = "contenu"


def with_params(raw_log: DataFrame) -> DataFrame:
    """Add ``id_article``, ``has_like`` and ``has_dislike`` from the URL."""
    query = F.col("_query")
    return (
        raw_log.withColumn("_query", urls.extract_query_string("url"))
        .withColumn("_id", urls.get_last_parameter(query, "id"))
        .withColumns(
            {
                "id_article": urls.parse_article_id(F.col("_id")),
                "has_like": urls.has_parameter(query, "like"),
                "has_dislike": urls.has_parameter(query, "dislike"),
            }
        )
        .drop("_query", "_id")
    )


def with_body(raw_log: DataFrame) -> DataFrame:
    """Add ``contenu`` if the body has it as a JSON string, and the parse status ``body_state``."""
    body = F.expr("nullif(body, '')")
    parsed = F.col("_parsed")
    body_state = (
        F.when(body.isNull(), "no_body")
        .when(F.isnotnull("contenu"), "text")
        .when(json_text.has_member(parsed, TEXT_MEMBER), "not_text")
        .when(json_text.is_object(parsed), "missing")
        .when(json_text.is_valid_json(body), "missing")
        .otherwise("malformed")
    )
    return (
        raw_log.withColumn("_parsed", json_text.parse_object(body, TEXT_MEMBER))
        .withColumn("contenu", json_text.get_string_member(parsed, TEXT_MEMBER))
        .withColumn("body_state", body_state)
        .drop("_parsed")
    )


def with_claims(raw_log: DataFrame) -> DataFrame:
    """Add ``has_header``, ``token``, its ``segments`` and its claims, all unverified."""
    header = F.col("_header")
    claims = F.col("_claims")
    parsed = json_text.parse_object(
        F.col("_payload"), USER_CLAIM, ROLE_CLAIM, EXPIRY_CLAIM
    )
    return (
        raw_log.withColumn(
            "_header", tokens.get_header_value("headers", "authorization")
        )
        .withColumns(
            {
                "has_header": tokens.is_non_blank(header),
                "token": tokens.extract_bearer_token(header),
            }
        )
        .withColumn("segments", F.split("token", r"\."))
        .withColumn("_payload", tokens.decode_base64url(F.get("segments", 1)))
        .withColumn("_claims", parsed)
        .withColumns(
            {
                "claimed_user": json_text.get_string_member(claims, USER_CLAIM),
                "claimed_role": json_text.get_string_member(claims, ROLE_CLAIM),
                "claimed_exp": json_text.get_integer_member(claims, EXPIRY_CLAIM),
            }
        )
        .drop("_header", "_payload", "_claims")
    )


def with_identity(raw_log: DataFrame, signing_key: str) -> DataFrame:
    """Verify tokens, adding their claims, ``genuine``, ``reason``, ``auth``, ``username``, ``role``.

    Expiry is checked against the request timestamp. The token's declared algorithm is ignored.
    """
    signing_input = F.substring_index("token", ".", 2)
    expected_signature = tokens.compute_signature(
        raw_log.sparkSession, signing_input, signing_key
    )
    is_verified = F.when(
        F.size("segments") == 3, F.get("segments", 2) == expected_signature
    ).otherwise(False)
    reason = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.isnull("token"), "no_token")
        .when(F.size("segments") != 3, "malformed")
        .when(~F.col("genuine"), "bad_signature")
        .when(F.col("claimed_exp") >= epoch_seconds("ts"), "ok")
        .otherwise("expired")
    )
    return (
        with_claims(raw_log)
        .withColumn("genuine", is_verified)
        .withColumn("reason", reason)
        .selectExpr(
            "*",
            "decode(reason, 'no_header', 'none', 'ok', 'valid', 'invalid') AS auth",
            "if(reason = 'ok', claimed_user, NULL) AS username",
            "if(reason = 'ok', claimed_role, NULL) AS role",
        )
    )


def ingest_params(raw_log: DataFrame) -> DataFrame:
    """Return the article id and vote flags of each request."""
    return _select_deduplicated(
        with_params(raw_log), "id_article", "has_like", "has_dislike"
    )


def ingest_bodies(raw_log: DataFrame) -> DataFrame:
    """Return the parse status and content, if any, of each request body."""
    return _select_deduplicated(with_body(raw_log), "body_state", "contenu")


def extract_claims(raw_log: DataFrame) -> DataFrame:
    """Return the unverified token claims of each request."""
    return _select_deduplicated(
        with_claims(raw_log),
        "has_header",
        "token IS NOT NULL AS has_token",
        "claimed_user AS username",
        "claimed_role AS role",
        "claimed_exp AS exp",
    )


def audit_tokens(raw_log: DataFrame, signing_key: str) -> DataFrame:
    """Return each request's authentication status and reason, plus the user and role if valid."""
    return _select_deduplicated(
        with_identity(raw_log, signing_key), "auth", "reason", "username", "role"
    )


def decode_raw_log(raw_log: DataFrame, signing_key: str) -> DataFrame:
    """Decode the raw log into the ``request_log`` schema."""
    decoded = with_body(with_params(with_identity(raw_log, signing_key)))
    return decoded.select(SCHEMAS["request_log"].names).dropDuplicates(["seq"])


def token_usage(raw_log: DataFrame, signing_key: str) -> DataFrame:
    """Aggregate validly signed tokens by hash: first and last use, total and expired requests."""
    requests = _select_deduplicated(
        with_identity(raw_log, signing_key),
        "ts",
        "if(genuine, sha2(token, 256), NULL) AS token_hash",
        "claimed_user AS username",
        "claimed_role AS role",
        "claimed_exp AS exp",
        "reason",
    )
    return (
        requests.filter("token_hash IS NOT NULL")
        .groupBy("token_hash", "username", "role", "exp")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(reason = 'expired') AS expired_requests"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def tampered_tokens(raw_log: DataFrame, signing_key: str) -> DataFrame:
    """Find requests whose forged token reuses a genuine token's signature, with both sets of claims."""
    claim_columns = ["claimed_user", "claimed_role", "claimed_exp"]
    decoded = with_identity(raw_log, signing_key).selectExpr(
        "seq",
        "genuine",
        "if(size(segments) = 3, unhex(sha2(get(segments, 2), 256)), NULL) AS signature_hash",
        *claim_columns,
    )
    signed = materialize(decoded, "signatures").filter("signature_hash IS NOT NULL")
    forged = signed.filter("NOT genuine")
    originals = signed.filter("genuine").selectExpr(
        "signature_hash",
        "claimed_user AS real_user",
        "claimed_role AS real_role",
        "claimed_exp AS real_exp",
    )
    matched = skew_join(
        forged.distinct(), originals.distinct(), ["signature_hash"], like=forged
    )
    return matched.drop("signature_hash", "genuine")


def _select_deduplicated(decoded: DataFrame, *expressions: str) -> DataFrame:
    # Deduplicating by seq alone blocks predicate pushdown past the decoding step, which would
    # otherwise be re-evaluated for each downstream filter.
    return decoded.selectExpr("seq", *expressions).dropDuplicates(["seq"])
