"""DuckDB SQL equivalents of the :mod:`tallypress.plans.screening` jobs."""

_CHECKED = """(
SELECT DISTINCT r.*,
    coalesce(auth = 'none' AND method = 'GET'
        OR auth = 'valid' AND r.username IS NOT NULL AND (
            role = 'moderator' AND method IN ('GET', 'DELETE')
            OR role = 'publisher' AND method IN ('GET', 'POST', 'PUT', 'PATCH', 'DELETE')),
        false) AS role_ok,
    a.id_article IS NOT NULL AS article_exists,
    coalesce(a.username = r.username, false) AS is_owner,
    NOT (method = 'POST' AND r.contenu IS NULL OR method = 'PUT' AND coalesce(r.contenu, '') = '')
        AS content_ok,
    if(method = 'PATCH', nullif(has_like::INT - has_dislike::INT, 0), NULL) AS like_status
FROM request_log r LEFT JOIN article a ON a.id_article = r.id_article
)"""

SCREEN_REQUESTS = f"""
SELECT seq, role_ok, article_exists, is_owner, content_ok, like_status FROM {_CHECKED}
"""

ROLE_CHECKS = f"SELECT seq, method, auth, role, role_ok FROM {_CHECKED}"

EXISTENCE_CHECKS = f"""
SELECT seq, id_article, article_exists FROM {_CHECKED} WHERE id_article IS NOT NULL
"""

OWNER_CHECKS = f"""
SELECT seq, method, id_article, username, is_owner FROM {_CHECKED} WHERE method IN ('PUT', 'DELETE')
"""

CONTENT_CHECKS = (
    f"SELECT seq, method, content_ok FROM {_CHECKED} WHERE method IN ('POST', 'PUT')"
)

REQUESTED_VOTES = f"""
SELECT seq, id_article, username, like_status FROM {_CHECKED} WHERE method = 'PATCH'
"""
