"""DuckDB SQL equivalents of the final results of the :mod:`tallypress.plans.streams` jobs."""

from tallypress.plans.changes_sql import build_replay_sql
from tallypress.plans.decoding_sql import INSPECTED_TOKENS
from tallypress.plans.logins_sql import SIGNED_IN_REQUESTS, SUCCESSFUL_LOGINS
from tallypress.plans.votes_sql import COUNTS_AFTER_VOTE_LOG, LOGGED_VOTES

_IS_WRITE = "method IN ('POST', 'PUT', 'PATCH', 'DELETE')"

CURRENT_VOTES = f"""
SELECT id_article, username, like_status, seq AS last_seq FROM ({LOGGED_VOTES})
QUALIFY seq = max(seq) OVER (PARTITION BY id_article, username)
"""

CURRENT_COUNTS = (
    f"SELECT id_article, nblikes, nbdislikes FROM ({COUNTS_AFTER_VOTE_LOG})"
)

TRENDING_ARTICLES = f"""
WITH windowed AS (
    SELECT id_article, date_trunc('hour', ts) - to_hours(unnest(range(6))) AS window_start
    FROM ({LOGGED_VOTES}) WHERE like_status = 1)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, id_article))::INT
       AS place, id_article, count(*) AS likes
FROM windowed GROUP BY window_start, id_article QUALIFY place <= 5
"""

HOURLY_TOKEN_STATES = f"""
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (auth = 'none') AS anonymous_requests,
       count(*) FILTER (auth = 'valid') AS valid_requests,
       count(*) FILTER (auth = 'invalid') AS invalid_requests
FROM {INSPECTED_TOKENS} GROUP BY ALL
"""

LOGIN_ALERTS = """
WITH attempt AS (
    SELECT DISTINCT *, username IN (SELECT username FROM utilisateur) AS known_account
    FROM login_log WHERE method = 'POST' AND username IS NOT NULL)
SELECT username, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS failures,
       known_account
FROM attempt WHERE password_ok IS NOT TRUE OR NOT known_account GROUP BY ALL HAVING failures >= 5
"""

SESSION_WRITES = f"""
SELECT w.seq, username, w.method, l.seq AS login_seq, l.ts AS login_ts
FROM {SIGNED_IN_REQUESTS} w JOIN {SUCCESSFUL_LOGINS} l USING (username)
WHERE w.{_IS_WRITE} AND w.second BETWEEN l.second AND l.second + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY w.seq ORDER BY l.ts DESC, l.seq DESC) = 1
"""

USER_VISITS = f"""
WITH spaced AS (
    SELECT *, lag(ts) OVER (PARTITION BY username ORDER BY ts) AS before FROM {SIGNED_IN_REQUESTS}),
numbered AS (
    SELECT *, count(*) FILTER (ts > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY username ORDER BY ts) AS visit
    FROM spaced)
SELECT username, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(*) FILTER ({_IS_WRITE}) AS write_requests
FROM numbered GROUP BY username, visit
"""

LIVE_ARTICLES = f"""{build_replay_sql()}
SELECT a.*, count(l.username) FILTER (like_status = 1) AS nb_likes,
       count(l.username) FILTER (like_status = -1) AS nb_dislikes
FROM final_article a LEFT JOIN final_liker l USING (id_article) GROUP BY ALL
"""
