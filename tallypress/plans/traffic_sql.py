"""DuckDB SQL equivalents of the :mod:`tallypress.plans.traffic` jobs."""

from tallypress.plans.logins_sql import SIGNED_IN_REQUESTS
from tallypress.plans.votes_sql import LOGGED_VOTES

TRAFFIC_ROLLUP = """
WITH labelled AS (
    SELECT DISTINCT *, ts::DATE AS day,
        CASE WHEN auth = 'none' THEN 'anonymous'
             WHEN auth <> 'valid' OR username IS NULL THEN 'invalid'
             WHEN role IN ('publisher', 'moderator') THEN role
             ELSE 'other_role' END AS caller
    FROM request_log)
SELECT day, method, caller, count(*) AS requests, count(DISTINCT username) AS users,
       count(DISTINCT id_article) AS articles
FROM labelled GROUP BY ROLLUP (day, method, caller)
"""

AUDIT_SAMPLE = """
SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM (SELECT DISTINCT seq, ts::DATE AS day, method, username, id_article FROM request_log)
WINDOW stratum AS (PARTITION BY day, method)
QUALIFY row_number() OVER (stratum ORDER BY sha256(seq::VARCHAR)) <= 20
"""

READ_TO_VOTE_FUNNEL = f"""
WITH action AS (
    SELECT * FROM {SIGNED_IN_REQUESTS} WHERE role = 'publisher' AND id_article IS NOT NULL),
reading AS (
    SELECT *, EXISTS (
        SELECT 1 FROM action v
        WHERE v.method = 'PATCH' AND v.has_like <> v.has_dislike AND v.id_article = r.id_article
          AND v.username = r.username AND v.seq > r.seq
          AND v.ts BETWEEN r.ts AND r.ts + INTERVAL 30 MINUTE) AS followed
    FROM action r WHERE method = 'GET')
SELECT id_article, count(*) AS reads, count(DISTINCT username) AS readers,
       count(DISTINCT username) FILTER (followed) AS converted, converted / readers AS conversion
FROM reading GROUP BY id_article
"""

ID_SCAN_RUNS = f"""
WITH step AS (
    SELECT *, id_article::HUGEINT - lag(id_article) OVER (PARTITION BY username ORDER BY seq) AS gap
    FROM {SIGNED_IN_REQUESTS} WHERE method = 'GET' AND id_article IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 1) OVER (PARTITION BY username ORDER BY seq)
           AS run
    FROM step)
SELECT username, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(id_article, seq) AS first_id,
       arg_max(id_article, seq) AS last_id, count(*) AS reads
FROM numbered GROUP BY username, run HAVING reads >= 10
"""

DISLIKE_BURSTS = f"""
WITH vote AS ({LOGGED_VOTES}),
ending AS (SELECT DISTINCT id_article, ts AS window_end FROM vote WHERE like_status = -1)
SELECT id_article, window_end, count(*) FILTER (like_status = -1) AS dislikes,
       count(*) FILTER (like_status = 1) AS likes,
       count(DISTINCT username) FILTER (like_status = -1) AS dislikers
FROM ending JOIN vote USING (id_article)
WHERE ts > window_end - INTERVAL 10 MINUTE AND ts <= window_end
GROUP BY id_article, window_end HAVING dislikes >= 10
QUALIFY row_number() OVER (PARTITION BY id_article ORDER BY dislikes DESC, window_end) = 1
"""
