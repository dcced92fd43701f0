"""Parse and sign bearer tokens (HMAC-SHA256 JWTs) using built-in Spark expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches the service's parsing: the scheme is case-sensitive and may appear anywhere in the header.
BEARER_PATTERN = r"Bearer\s(\S+)"

# JWT header used by every token the service issues.
TOKEN_HEADER = '{"alg":"HS256","typ":"JWT"}'

# HMAC-SHA256 block size and inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def get_header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name``, ignoring case."""
    matches = F.filter(
        F.map_entries(headers), lambda entry: F.lower(entry["key"]) == name.lower()
    )
    return F.get(matches, 0)["value"]


def is_non_blank(header: Column) -> Column:
    """Check whether a header value contains a non-whitespace character. Never returns null."""
    return F.coalesce(header.rlike(r"\S"), F.lit(False))


def extract_bearer_token(header: Column) -> Column:
    """Return the bearer token from an Authorization header, or null if there is none."""
    return F.get(F.regexp_extract_all(header, F.lit(BEARER_PATTERN), 1), 0)


def decode_base64url(segment: Column) -> Column:
    """Decode an unpadded base64url segment as UTF-8 text, returning null if it is invalid."""
    base64_text = segment
    # Map characters allowed only in standard base64 to "!" so that decoding rejects them.
    for old, new in zip("+/=-_", "!!!+/"):
        base64_text = F.replace(base64_text, F.lit(old), F.lit(new))
    return F.try_validate_utf8(
        F.try_to_binary(base64_text, F.lit("base64")).cast("string")
    )


def encode_base64url(content: Column) -> Column:
    """Encode text or bytes as an unpadded base64url segment."""
    return F.translate(F.base64(content), "+/=\r\n", "-_")


def compute_signature(spark: SparkSession, message: Column, signing_key: str) -> Column:
    """Compute the HMAC-SHA256 of ``message``, encoded as unpadded base64url."""
    if not signing_key:
        raise ValueError("A signing key is required.")
    key = signing_key.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    digest = message.cast("binary")
    for pad in (_INNER_PAD, _OUTER_PAD):
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        digest = F.unhex(
            F.sha2(F.concat(_secret_literal(spark, padded_key), digest), 256)
        )
    return encode_base64url(digest)


def _secret_literal(spark: SparkSession, value: bytes) -> Column:
    """Wrap a constant in a scalar subquery so it is not printed in query plans or event logs."""
    return spark.sql(f"VALUES (X'{value.hex()}')").scalar()
