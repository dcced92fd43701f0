"""DuckDB SQL equivalents of the :mod:`tallypress.plans.votes` jobs."""

COUNTS = """count(*) FILTER (like_status = 1) AS nblikes,
    count(*) FILTER (like_status = -1) AS nbdislikes"""

LOGGED_VOTES = """
SELECT DISTINCT * FROM vote_log WHERE username IS NOT NULL AND like_status IN (1, -1)
"""

CURRENT_VOTES = f"""
SELECT id_article, username, arg_max(like_status, seq) AS like_status, max(seq) AS last_seq
FROM ({LOGGED_VOTES}) GROUP BY ALL
"""

VOTE_COUNTS = f"SELECT id_article, {COUNTS} FROM liker GROUP BY ALL"

VOTER_LISTS = """
SELECT id_article,
    string_agg(DISTINCT username, ',' ORDER BY username) FILTER (like_status = 1) AS users_liked,
    string_agg(DISTINCT username, ',' ORDER BY username) FILTER (like_status = -1) AS users_disliked
FROM liker GROUP BY ALL
"""

VOTER_PAGES = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id_article, like_status ORDER BY username) AS n
    FROM (SELECT DISTINCT * FROM liker WHERE username IS NOT NULL AND like_status IN (1, -1)))
SELECT id_article, like_status, (n - 1) // 1000 + 1 AS page, count(*) AS voters,
       to_json(list(username ORDER BY username))::VARCHAR AS names
FROM numbered GROUP BY ALL
"""

VOTE_TOTALS = """
SELECT id_article,
       count(username) FILTER (like_status = 1) AS nb_likes,
       count(username) FILTER (like_status = -1) AS nb_dislikes
FROM (SELECT DISTINCT id_article FROM request_log WHERE id_article IS NOT NULL)
LEFT JOIN (SELECT * FROM liker SEMI JOIN article USING (id_article)) USING (id_article)
GROUP BY ALL
"""

VOTE_LOOKUP = "SELECT * FROM liker SEMI JOIN vote_log USING (id_article, username)"

ARTICLES_WITH_VOTES = """
SELECT a.*, l.username AS voter, l.like_status FROM article a LEFT JOIN liker l USING (id_article)
"""

ARTICLE_TURNOUT = f"""
SELECT id_article, date_publication, contenu, username, {COUNTS},
       count(DISTINCT voter) FILTER (like_status IN (1, -1)) AS voters
FROM ({ARTICLES_WITH_VOTES}) GROUP BY ALL
"""

COUNTS_AFTER_VOTE_LOG = f"""
WITH last_vote AS ({CURRENT_VOTES}),
standing AS (
    SELECT id_article, like_status FROM liker ANTI JOIN last_vote USING (id_article, username)
    UNION ALL SELECT id_article, like_status FROM last_vote)
SELECT a.*, {COUNTS} FROM article a LEFT JOIN standing USING (id_article) GROUP BY ALL
"""

VOTE_TRANSITIONS = f"""
WITH vote AS (
    SELECT *, lag(like_status) OVER (PARTITION BY id_article, username ORDER BY seq) AS earlier
    FROM ({LOGGED_VOTES})),
replaced AS (
    SELECT seq, earlier AS old FROM vote WHERE earlier IS NOT NULL
    UNION ALL
    SELECT seq, l.like_status FROM vote JOIN liker l USING (id_article, username)
    WHERE earlier IS NULL)
SELECT v.seq, id_article, username, like_status,
       CASE WHEN count(r.seq) = 0 THEN 'new'
            WHEN count(r.seq) = count(*) FILTER (old = like_status) THEN 'repeat'
            ELSE 'change' END AS transition,
       (like_status = 1)::BIGINT - count(*) FILTER (old = 1) AS like_delta,
       (like_status = -1)::BIGINT - count(*) FILTER (old = -1) AS dislike_delta
FROM vote v LEFT JOIN replaced r ON r.seq = v.seq
GROUP BY v.seq, id_article, username, like_status
"""

DAILY_VOTE_TOTALS = f"""
WITH vote AS ({LOGGED_VOTES}),
active AS (SELECT id_article, ts::DATE AS day, count(*) AS votes_cast FROM vote GROUP BY ALL),
logged AS (
    SELECT d.id_article, day, username, arg_max(like_status, seq) AS like_status
    FROM active d JOIN vote v ON v.id_article = d.id_article AND v.ts::DATE <= day GROUP BY ALL),
stored AS (SELECT id_article, day, username, like_status FROM active JOIN liker USING (id_article)),
standing AS (
    SELECT * FROM logged
    UNION ALL SELECT * FROM stored ANTI JOIN logged USING (id_article, day, username))
SELECT id_article, day, votes_cast, {COUNTS}
FROM active JOIN standing USING (id_article, day) GROUP BY ALL
"""
