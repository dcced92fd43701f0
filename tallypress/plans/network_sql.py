"""Brute-force DuckDB reference queries for :mod:`tallypress.plans.network`."""

_LIKES = """
SELECT DISTINCT id_article, l.username, a.username AS author
FROM liker l JOIN article a USING (id_article) WHERE like_status = 1 AND l.username IS NOT NULL
"""

_EDGES = f"""
SELECT username, author, count(*) AS weight FROM ({_LIKES}) WHERE username <> author GROUP BY ALL
"""

RELATED_ARTICLES = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id_article) AS likers FROM ({_LIKES})),
pair AS (
    SELECT a.id_article, b.id_article AS related_id, count(*) AS shared,
           count(*) / (a.likers + b.likers - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.username = b.username AND a.id_article <> b.id_article
    GROUP BY a.id_article, b.id_article, a.likers, b.likers HAVING shared >= 2)
SELECT id_article,
       (row_number() OVER (PARTITION BY id_article ORDER BY similarity DESC, related_id))::INT
       AS place, related_id, shared, similarity
FROM pair QUALIFY place <= 5
"""

LOCKSTEP_VOTERS = """
WITH entry AS (
    SELECT *, count(*) OVER (PARTITION BY username) AS size
    FROM (SELECT DISTINCT * FROM liker WHERE username IS NOT NULL AND like_status IN (1, -1))
    QUALIFY size >= 10)
SELECT a.username AS user_a, b.username AS user_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM entry a JOIN entry b USING (id_article, like_status) WHERE a.username < b.username
GROUP BY a.username, b.username, a.size, b.size HAVING similarity >= 0.7
"""


def _pagerank_iteration_sql(step: int) -> str:
    return f""",
score{step + 1} AS MATERIALIZED (
    SELECT n.username, 0.15 / (FROM size) + 0.85 * (
        coalesce((SELECT sum(score * share) FROM link JOIN score{step} USING (username)
                  WHERE author = n.username), 0)
        + (SELECT coalesce(sum(score), 0) FROM score{step} ANTI JOIN link USING (username))
          / (FROM size)) AS score
    FROM node n)"""


AUTHOR_REPUTATION = f"""
WITH link AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY username) AS share FROM ({_EDGES})),
node AS MATERIALIZED (SELECT username FROM link UNION SELECT author FROM link),
size AS MATERIALIZED (SELECT count(*) FROM node),
score0 AS (SELECT username, 1 / (FROM size) AS score FROM node)
{"".join(map(_pagerank_iteration_sql, range(20)))}
SELECT username, score AS reputation,
       (SELECT count(*) FROM link WHERE author = s.username) AS supporters
FROM score20 s
"""

VOTE_RINGS = f"""
WITH RECURSIVE link AS (SELECT username, author FROM ({_EDGES}) WHERE weight >= 2),
partner AS (
    SELECT a.* FROM link a JOIN link b ON a.username = b.author AND a.author = b.username),
reach AS (
    SELECT username, username AS member FROM partner
    UNION
    SELECT r.username, p.author FROM reach r JOIN partner p ON p.username = r.member)
SELECT username, min(member) AS ring, count(*) AS ring_size,
       (SELECT count(*) FROM partner p WHERE p.username = r.username) AS partners
FROM reach r GROUP BY username
"""

DENSE_VOTE_CORE = f"""
WITH RECURSIVE liked AS ({_LIKES}),
peeled AS (
    SELECT 0 AS step, id_article, username, false AS settled FROM liked
    UNION ALL
    SELECT step + 1, id_article, username, all_strong FROM (
        SELECT *, bool_and(strong) OVER () AS all_strong FROM (
            SELECT *, least(count(*) OVER (PARTITION BY id_article),
                            count(*) OVER (PARTITION BY username)) >= 5 AS strong
            FROM peeled WHERE NOT settled))
    WHERE strong)
SELECT id_article, count(*) AS core_likes,
       (SELECT count(*) FROM liked l WHERE l.id_article = p.id_article) AS all_likes
FROM peeled p WHERE settled GROUP BY id_article
"""
