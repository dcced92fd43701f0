"""DuckDB reference queries for :mod:`tallypress.plans.quality`."""

from tallypress.sources.schemas import SCHEMAS

COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS null_rows FROM {table}"""
    for table, schema in SCHEMAS.items()
    for column in schema.names
)

DISTINCT_REQUESTS = "SELECT DISTINCT * FROM request_log"

LOAD_OUTCOMES = """
SELECT table_name, outcome, count(*) AS n_rows FROM (
    SELECT 'article' AS table_name, if(username IS NULL, 'no_author', 'loaded') AS outcome
    FROM article
    UNION ALL
    SELECT 'liker', CASE WHEN username IS NULL THEN 'no_voter'
                         WHEN coalesce(like_status, 0) NOT IN (1, -1) THEN 'bad_status'
                         WHEN id_article NOT IN (SELECT id_article FROM article) THEN 'orphan'
                         ELSE 'loaded' END
    FROM liker
    UNION ALL
    SELECT 'utilisateur', if(role IN ('publisher', 'moderator'), 'loaded', 'unknown_role')
    FROM utilisateur)
GROUP BY ALL
"""

LIVE_VOTES = "SELECT * FROM liker SEMI JOIN article USING (id_article)"

REPAIRED_VOTES = """
SELECT id_article, username,
       if(count(DISTINCT l.like_status) = 1, min(l.like_status), NULL) AS like_status,
       count(*) AS stored_rows, count(DISTINCT l.like_status) = 2 AS conflicting
FROM liker l WHERE username IS NOT NULL AND l.like_status IN (1, -1) GROUP BY id_article, username
"""

INTEGRITY_REPORT = """
SELECT n.username, if(u.username IS NULL, 'no_account', 'not_publisher') AS problem, role,
       (SELECT count(*) FROM article a WHERE a.username = n.username) AS articles,
       (SELECT count(*) FROM liker l WHERE l.username = n.username) AS vote_rows
FROM (SELECT username FROM article UNION SELECT username FROM liker) n
LEFT JOIN utilisateur u ON u.username = n.username
WHERE n.username IS NOT NULL AND role IS DISTINCT FROM 'publisher'
"""
