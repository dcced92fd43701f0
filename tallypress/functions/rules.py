"""Authorization and validation rules as column expressions over ``request_log``.

Comparisons of names, roles and methods are always case-, accent- and whitespace-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIKE, DISLIKE = 1, -1
PUBLISHER = "publisher"
MODERATOR = "moderator"
ANONYMOUS = "anonymous"
WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")

# Token lifetime, measured from login. Both bounds are inclusive.
SESSION_SECONDS = 3600

_IS_AUTHENTICATED = "(auth = 'valid' AND username IS NOT NULL)"
_IS_KNOWN_METHOD = "method IN ('GET', 'POST', 'PUT', 'PATCH', 'DELETE')"

_IS_AUTHORIZED = f"""CASE
    WHEN auth = 'none' THEN method = 'GET'
    WHEN {_IS_AUTHENTICATED} AND role = 'moderator' THEN method IN ('GET', 'DELETE')
    WHEN {_IS_AUTHENTICATED} AND role = 'publisher' THEN {_IS_KNOWN_METHOD}
    ELSE false END"""

_HAS_VALID_CONTENT = """CASE method
    WHEN 'POST' THEN contenu IS NOT NULL
    WHEN 'PUT' THEN contenu IS NOT NULL AND contenu <> ''
    ELSE true END"""


def is_authenticated() -> Column:
    """Check whether the request has a valid token with a username."""
    return F.expr(_IS_AUTHENTICATED)


def is_sent_by(role: str, method: str) -> Column:
    """Check whether the request is authenticated and has the given role and method."""
    return is_authenticated() & (F.col("role") == role) & (F.col("method") == method)


def is_write() -> Column:
    return F.col("method").isin(*WRITE_METHODS)


def viewer_role() -> Column:
    """Return the caller's view (anonymous, publisher or moderator), or null if none applies."""
    return F.expr(
        f"""CASE WHEN auth = 'none' THEN 'anonymous'
                 WHEN {_IS_AUTHENTICATED} AND role IN ('publisher', 'moderator') THEN role END"""
    )


def is_authorized() -> Column:
    """Check permissions: anyone can read, moderators can also delete, publishers can do all."""
    return F.expr(_IS_AUTHORIZED)


def has_valid_content() -> Column:
    """Check that content is non-null for a new article (POST) and non-empty for an edit (PUT)."""
    return F.expr(_HAS_VALID_CONTENT)


def requested_vote() -> Column:
    """Return the vote requested by a PATCH, or null unless exactly one vote flag is set."""
    return F.expr(
        "CASE WHEN method = 'PATCH' AND has_like <> has_dislike THEN if(has_like, 1, -1) END"
    )


def is_valid_vote() -> Column:
    """Check whether a ``liker`` or ``vote_log`` row has a username and is a like or dislike."""
    return F.expr(
        "username IS NOT NULL AND like_status IS NOT NULL AND like_status IN (1, -1)"
    )


def outcome_reason() -> Column:
    """Return the reason code of the first rule the request violates, or ``ok``.

    Requires two columns evaluated as of the request time: ``found`` (whether the requested
    resource exists) and ``author`` (the resource's author).
    """
    return F.expr(f"""CASE
        WHEN auth = 'none' AND method <> 'GET' THEN 'anonymous'
        WHEN auth <> 'none' AND NOT {_IS_AUTHENTICATED} THEN 'invalid_token'
        WHEN NOT {_IS_KNOWN_METHOD} THEN 'bad_method'
        WHEN NOT {_IS_AUTHORIZED} THEN 'wrong_role'
        WHEN method IN ('PUT', 'PATCH', 'DELETE') AND id_article IS NULL THEN 'missing_id'
        WHEN method <> 'POST' AND NOT found THEN 'not_found'
        WHEN method IN ('PUT', 'DELETE') AND role = 'publisher'
             AND author IS DISTINCT FROM username THEN 'not_owner'
        WHEN NOT {_HAS_VALID_CONTENT} THEN 'bad_content'
        WHEN method = 'PATCH' AND has_like = has_dislike THEN 'bad_vote'
        ELSE 'ok' END""")


def outcome_status() -> Column:
    """Map ``method`` and ``reason`` to an HTTP status, or null if the service sends no response."""
    return F.expr("""CASE reason
        WHEN 'ok' THEN if(method = 'POST', 201, 200)
        WHEN 'anonymous' THEN 401
        WHEN 'invalid_token' THEN 401
        WHEN 'bad_method' THEN 501
        WHEN 'wrong_role' THEN if(method IN ('PUT', 'PATCH'), 401, NULL)
        WHEN 'missing_id' THEN if(method = 'DELETE', 400, 401)
        WHEN 'not_found' THEN 404
        WHEN 'not_owner' THEN if(method = 'DELETE', 404, NULL)
        WHEN 'bad_content' THEN if(method = 'PUT', 400, NULL)
        WHEN 'bad_vote' THEN 400 END""")
