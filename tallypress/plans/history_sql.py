"""DuckDB reference queries for :mod:`tallypress.plans.history`."""

from tallypress.plans.changes_sql import build_replay_sql
from tallypress.plans.feeds_sql import PUBLISHER_FEED, VIEWER, build_feed_sql

FINAL_FEED = f"""
SELECT * EXCLUDE (users_disliked, users_liked) FROM ({build_feed_sql("final_article", "final_liker")})
"""

_WITH_SIZES = f"""{build_replay_sql()},
size AS (
    SELECT seq, ((SELECT count(*) FROM article)
        + count(b.born_seq) OVER (ORDER BY seq) - count(d.died_seq) OVER (ORDER BY seq)) AS articles
    FROM request LEFT JOIN life b ON b.born_seq = seq LEFT JOIN life d ON d.died_seq = seq)
"""

_WITH_OUTCOMES = f"""{_WITH_SIZES},
judged AS (
    SELECT r.*, CASE
        WHEN auth = 'none' AND method <> 'GET' THEN (401, 'anonymous')
        WHEN auth <> 'none' AND (auth <> 'valid' OR username IS NULL) THEN (401, 'invalid_token')
        WHEN method NOT IN ('GET', 'POST', 'PUT', 'PATCH', 'DELETE') THEN (501, 'bad_method')
        WHEN auth = 'valid' AND (
            role = 'publisher' OR role = 'moderator' AND method IN ('GET', 'DELETE')) IS NOT TRUE
            THEN (if(method IN ('PUT', 'PATCH'), 401, NULL), 'wrong_role')
        WHEN id_article IS NULL AND method IN ('PUT', 'PATCH') THEN (401, 'missing_id')
        WHEN id_article IS NULL AND method = 'DELETE' THEN (400, 'missing_id')
        WHEN method <> 'POST' AND id_article IS NOT NULL AND f.seq IS NULL THEN (404, 'not_found')
        WHEN method = 'GET' AND id_article IS NULL AND auth = 'valid' AND role = 'publisher'
            AND articles = 0 THEN (404, 'not_found')
        WHEN method IN ('PUT', 'DELETE') AND role = 'publisher' AND (author = username) IS NOT TRUE
            THEN (if(method = 'PUT', NULL, 404), 'not_owner')
        WHEN method = 'POST' AND contenu IS NULL THEN (NULL, 'bad_content')
        WHEN method = 'PUT' AND coalesce(contenu, '') = '' THEN (400, 'bad_content')
        WHEN method = 'PATCH' AND has_like = has_dislike THEN (400, 'bad_vote')
        ELSE (if(method = 'POST', 201, 200), 'ok')
        END::STRUCT(status INT, reason VARCHAR) AS verdict
    FROM request r JOIN size s ON s.seq = r.seq
    LEFT JOIN (SELECT seq, author FROM found) f ON f.seq = r.seq),
outcome AS (SELECT *, verdict.status, verdict.reason FROM judged)
"""


def _build_state_sql(events_sql: str) -> str:
    """Build the ``state`` CTE: the article state as of each (seq, id_article) in ``events_sql``."""
    return f"""{build_replay_sql()},
moment AS ({events_sql}),
vote_span AS (
    SELECT l.*, NULL::BIGINT AS from_seq, (
        SELECT min(seq) FROM vote v WHERE v.id_article = l.id_article AND v.username = l.username
        ) AS to_seq
    FROM liker l
    UNION ALL
    SELECT id_article, username, like_status, seq,
           lead(seq) OVER (PARTITION BY id_article, username ORDER BY seq)
    FROM vote),
tally AS (
    SELECT seq, count(*) FILTER (like_status = 1) AS likes,
           count(*) FILTER (like_status = -1) AS dislikes,
           count(username) FILTER (like_status = 1) AS named_likes,
           count(username) FILTER (like_status = -1) AS named_dislikes
    FROM moment m LEFT JOIN vote_span v
    ON v.id_article = m.id_article AND (from_seq > seq OR to_seq <= seq) IS NOT TRUE
    GROUP BY seq),
state AS (
    SELECT m.*, t.* EXCLUDE (seq), date_publication, username, coalesce(
        (SELECT arg_max(e.contenu, e.seq) FROM edit e
         WHERE e.id_article = m.id_article AND e.seq <= m.seq), contenu) AS contenu
    FROM moment m JOIN life USING (id_article) JOIN tally t USING (seq))
"""


_WRITE_EVENTS = """
SELECT born_seq AS seq, id_article, 'POST' AS method FROM life WHERE born_seq IS NOT NULL
UNION ALL SELECT seq, id_article, method FROM edit
UNION ALL SELECT seq, id_article, method FROM vote
"""

_READ_EVENTS = (
    f"SELECT seq, id_article, {VIEWER} AS viewer FROM found WHERE method = 'GET'"
)

_FIRST_HALF = """(SELECT * FROM request_log
    WHERE 2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM request_log))"""

REQUEST_OUTCOMES = f"{_WITH_OUTCOMES} SELECT seq, method, status, reason FROM outcome"

AFFECTED_ROWS = f"""{_WITH_OUTCOMES}
SELECT ts::DATE AS day, method, reason, status, count(*) AS requests,
       count(DISTINCT coalesce(l.id_article, o.id_article))
           FILTER (reason = 'ok' AND method <> 'GET') AS articles_touched
FROM outcome o LEFT JOIN life l ON born_seq = seq GROUP BY ALL
"""

ARTICLE_LIFETIMES = f"""{build_replay_sql()}
SELECT l.id_article, l.username AS author, date_publication, born_seq, died_seq,
       r.ts AS deleted_at, r.username AS deleted_by, r.role AS deleted_as
FROM life l LEFT JOIN request r ON r.seq = died_seq
"""

LIST_SIZES = f"""{_WITH_SIZES}
SELECT seq, {VIEWER} AS viewer, articles,
       if(articles = 0 AND viewer = 'publisher', 404, 200) AS status
FROM request JOIN size USING (seq)
WHERE method = 'GET' AND id_article IS NULL AND viewer IS NOT NULL
"""

STATE_AFTER_WRITE = f"""{_build_state_sql(_WRITE_EVENTS)}
SELECT seq, method, id_article, date_publication, contenu, username,
       named_likes AS nb_likes, named_dislikes AS nb_dislikes
FROM state
"""

READ_RESPONSES = f"""{_build_state_sql(_READ_EVENTS)}
SELECT seq, viewer, id_article, date_publication, contenu, username,
    CASE viewer WHEN 'publisher' THEN named_likes WHEN 'moderator' THEN likes END AS nb_likes,
    CASE viewer WHEN 'publisher' THEN named_dislikes WHEN 'moderator' THEN dislikes END
        AS nb_dislikes
FROM state WHERE viewer IS NOT NULL
"""

ARTICLE_VERSIONS = f"""{build_replay_sql()},
changed AS (
    SELECT * FROM (
        SELECT id_article, born_seq AS seq, contenu FROM life
        UNION ALL SELECT id_article, seq, contenu FROM edit)
    QUALIFY contenu IS DISTINCT FROM
        lag(contenu) OVER (PARTITION BY id_article ORDER BY seq NULLS FIRST))
SELECT id_article, (row_number() OVER versions)::INT AS version, c.contenu, seq AS from_seq,
       coalesce(lead(seq) OVER versions, died_seq) AS to_seq
FROM changed c JOIN life USING (id_article)
WINDOW versions AS (PARTITION BY id_article ORDER BY seq NULLS FIRST)
"""

OUTDATED_VOTES = f"""{build_replay_sql()},
rewritten AS (
    SELECT id_article, count(*) AS rewrites, max(from_seq) AS last_rewrite_seq
    FROM ({ARTICLE_VERSIONS}) WHERE version > 1 GROUP BY ALL),
standing AS (
    SELECT l.id_article, like_status, EXISTS (
        SELECT 1 FROM vote v
        WHERE v.id_article = l.id_article AND v.username = l.username AND seq > last_rewrite_seq
        ) AS is_current
    FROM final_liker l JOIN rewritten USING (id_article))
SELECT id_article, username, rewrites, last_rewrite_seq,
       count(*) FILTER (like_status = 1 AND NOT is_current) AS outdated_likes,
       count(*) FILTER (like_status = -1 AND NOT is_current) AS outdated_dislikes,
       count(*) FILTER (like_status = 1 AND is_current) AS current_likes,
       count(*) FILTER (like_status = -1 AND is_current) AS current_dislikes
FROM rewritten JOIN final_article USING (id_article) LEFT JOIN standing USING (id_article)
GROUP BY ALL
"""

FEED_AT_MIDPOINT = build_replay_sql(_FIRST_HALF) + FINAL_FEED

FEED_CHANGES = f"""{build_replay_sql()}
SELECT CASE WHEN b.id_article IS NULL THEN 'created' WHEN a.id_article IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       coalesce(a.id_article, b.id_article) AS id_article, a.* EXCLUDE (id_article)
FROM ({PUBLISHER_FEED}) b FULL JOIN ({FINAL_FEED}) a ON a.id_article = b.id_article
WHERE (a.contenu = b.contenu AND a.nblikes = b.nblikes AND a.nbdislikes = b.nbdislikes) IS NOT TRUE
"""

MODERATOR_ACTIONS = f"""{build_replay_sql()}
SELECT r.username, count(*) AS attempts, count(died_seq) AS deletions,
       count(DISTINCT l.username) AS authors,
       median(epoch(date_trunc('second', ts)) - epoch(date_trunc('second', date_publication)))
       AS median_age_seconds
FROM signed r LEFT JOIN life l ON died_seq = seq
WHERE method = 'DELETE' AND role = 'moderator' GROUP BY ALL
"""
