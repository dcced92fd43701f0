"""DuckDB reference queries for :mod:`tallypress.plans.logins`."""

_ATTEMPTS = """(
SELECT DISTINCT *, date_trunc('second', ts) AS second
FROM login_log SEMI JOIN utilisateur USING (username) WHERE method = 'POST'
)"""

SUCCESSFUL_LOGINS = f"(SELECT * FROM {_ATTEMPTS} WHERE password_ok)"

SIGNED_IN_REQUESTS = """(
SELECT DISTINCT *, date_trunc('second', ts) AS second
FROM request_log WHERE auth = 'valid' AND username IS NOT NULL
)"""

USER_ROLES = (
    "SELECT username, role FROM utilisateur SEMI JOIN login_log USING (username)"
)

LOGIN_SESSIONS = """
SELECT DISTINCT seq, ts,
    CASE WHEN method <> 'POST' THEN 501 WHEN u.username IS NOT NULL AND password_ok THEN 200
         ELSE 400 END AS status,
    if(status = 200, u.username, NULL) AS utilisateur,
    if(status = 200, u.role, NULL) AS role,
    if(status = 200, epoch(date_trunc('second', ts))::BIGINT + 3600, NULL) AS exp
FROM login_log l LEFT JOIN utilisateur u ON u.username = l.username
"""

CONCURRENT_SESSIONS = f"""
WITH login AS {SUCCESSFUL_LOGINS},
moment AS (
    SELECT second FROM login UNION SELECT date_trunc('hour', second + INTERVAL 1 HOUR) FROM login),
load AS (
    SELECT m.second, count(*) AS sessions, count(*) FILTER (l.second = m.second) AS opened
    FROM moment m JOIN login l ON m.second BETWEEN l.second AND l.second + INTERVAL 1 HOUR
    GROUP BY ALL)
SELECT date_trunc('hour', second) AS hour_start, sum(opened)::BIGINT AS logins,
       max(sessions) AS peak_sessions, first(second ORDER BY sessions DESC, second) AS peak_at
FROM load GROUP BY ALL
"""

SUSPICIOUS_LOGINS = f"""
SELECT s.seq, s.ts, username, count(*) AS failures, min(f.ts) AS first_failure
FROM {SUCCESSFUL_LOGINS} s JOIN {_ATTEMPTS} f USING (username)
WHERE f.password_ok IS NOT TRUE AND f.ts >= s.ts - INTERVAL 10 MINUTE AND f.ts < s.ts
GROUP BY ALL HAVING failures >= 5
"""

REQUESTS_WITHOUT_LOGIN = f"""
SELECT r.seq, r.ts, r.username, r.method, l.second AS last_login
FROM {SIGNED_IN_REQUESTS} r
ASOF LEFT JOIN {SUCCESSFUL_LOGINS} l ON l.username = r.username AND r.second >= l.second
WHERE l.second IS NULL OR l.second < r.second - INTERVAL 1 HOUR
"""

STALE_ROLE_REQUESTS = f"""
SELECT seq, ts, method, r.username, r.role AS token_role, u.role AS account_role,
       if(u.username IS NULL, 'no_account', 'role_differs') AS finding
FROM {SIGNED_IN_REQUESTS} r LEFT JOIN utilisateur u ON u.username = r.username
WHERE u.username IS NULL OR r.role IS DISTINCT FROM u.role
"""
