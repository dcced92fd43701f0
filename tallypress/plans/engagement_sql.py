"""DuckDB reference queries for :mod:`tallypress.plans.engagement`."""

from tallypress.plans.feeds_sql import PUBLISHER_FEED

AUTHOR_SCORECARD = """
SELECT a.username, u.role, count(DISTINCT a.id_article) AS articles,
       max(date_publication) AS last_published,
       count(*) FILTER (like_status = 1) AS likes, count(*) FILTER (like_status = -1) AS dislikes,
       count(DISTINCT l.username) AS voters,
       count(*) FILTER (like_status IS NULL) AS unvoted_articles,
       likes / nullif(likes + dislikes, 0) AS like_share
FROM article a
LEFT JOIN liker l ON l.id_article = a.id_article AND like_status IN (1, -1)
LEFT JOIN utilisateur u ON u.username = a.username
WHERE a.username IS NOT NULL GROUP BY a.username, u.role
"""

VOTER_PROFILE = """
WITH vote AS (
    SELECT DISTINCT l.*, a.username AS author FROM liker l JOIN article a USING (id_article)
    WHERE l.username IS NOT NULL AND like_status IN (1, -1)),
favourite AS (
    SELECT username, author AS favourite_author, count(*) AS n
    FROM vote WHERE like_status = 1 AND author <> username GROUP BY username, author
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY n DESC, author) = 1)
SELECT username, count(*) FILTER (like_status = 1) AS likes,
       count(*) FILTER (like_status = -1) AS dislikes,
       count(*) FILTER (author = username) AS self_votes, count(DISTINCT author) AS authors,
       favourite_author, coalesce(n, 0) AS favourite_likes
FROM vote LEFT JOIN favourite USING (username) GROUP BY ALL
"""

TOP_ARTICLES_BY_MONTH = f"""
WITH scored AS (
    SELECT *, date_trunc('month', date_publication)::DATE AS month, nblikes - nbdislikes AS score
    FROM ({PUBLISHER_FEED}))
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY score DESC, id_article))::INT
       AS place, id_article, username, nblikes, nbdislikes, score
FROM scored QUALIFY place <= 10
"""

MODERATION_QUEUE = f"""
WITH share AS (
    SELECT *, nblikes + nbdislikes AS n, nbdislikes / n AS p, 1.96::DOUBLE AS z
    FROM ({PUBLISHER_FEED}))
SELECT id_article, username, nblikes, nbdislikes,
       (p + z ^ 2 / (2 * n) - z * sqrt(p * (1 - p) / n + z ^ 2 / (4 * n ^ 2))) / (1 + z ^ 2 / n)
       AS priority
FROM share WHERE n >= 5 AND nbdislikes > nblikes
"""

AUTHOR_RETENTION = """
WITH dated AS (
    SELECT username, date_publication::DATE AS day,
           date_trunc('month', min(date_publication) OVER (PARTITION BY username))::DATE AS cohort
    FROM article WHERE username IS NOT NULL),
size AS (SELECT cohort, count(DISTINCT username) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, day)::INT AS months_since,
       count(DISTINCT username) AS active_authors, count(*) AS articles, cohort_size,
       active_authors / cohort_size AS retention
FROM dated JOIN size USING (cohort) GROUP BY cohort, months_since, cohort_size
"""
