"""DuckDB reference queries for :mod:`tallypress.plans.changes`."""

from tallypress.plans.decoding_sql import DECODED_REQUESTS
from tallypress.plans.feeds_sql import build_feed_sql


def build_replay_sql(log: str = "request_log", discard_condition: str = "false") -> str:
    """Build a WITH clause that replays ``log`` into ``final_article`` and ``final_liker``.

    New articles that match ``discard_condition`` consume an id but are discarded.
    """
    return f"""
WITH request AS (SELECT DISTINCT * FROM {log}),
signed AS (SELECT * FROM request WHERE auth = 'valid' AND username IS NOT NULL),
greatest_id AS (
    SELECT coalesce(max(id_article), 0)
    FROM (SELECT id_article FROM article UNION ALL SELECT id_article FROM liker)),
born AS (
    SELECT *, NULL::BIGINT AS born_seq FROM article
    UNION ALL
    SELECT (FROM greatest_id) + row_number() OVER (ORDER BY seq), date_trunc('second', ts),
           contenu, username, seq
    FROM signed WHERE method = 'POST' AND role = 'publisher' AND contenu IS NOT NULL),
life AS (
    SELECT *, (
        SELECT min(seq) FROM signed d
        WHERE d.method = 'DELETE' AND d.id_article = b.id_article AND (seq <= born_seq) IS NOT TRUE
          AND (role = 'moderator' OR role = 'publisher' AND d.username = b.username)) AS died_seq
    FROM born b WHERE ({discard_condition}) IS NOT TRUE),
found AS (
    SELECT r.*, l.username AS author FROM request r JOIN life l USING (id_article)
    WHERE (seq <= born_seq OR seq > died_seq) IS NOT TRUE),
edit AS (
    SELECT * FROM found SEMI JOIN signed USING (seq)
    WHERE method = 'PUT' AND role = 'publisher' AND username = author AND contenu <> ''),
vote AS (
    SELECT *, if(has_like, 1, -1) AS like_status FROM found SEMI JOIN signed USING (seq)
    WHERE method = 'PATCH' AND role = 'publisher' AND has_like <> has_dislike),
final_article AS (
    SELECT id_article, date_publication, coalesce(
        (SELECT arg_max(e.contenu, seq) FROM edit e WHERE e.id_article = l.id_article),
        contenu) AS contenu, username
    FROM life l WHERE died_seq IS NULL),
final_liker AS (
    SELECT * FROM liker ANTI JOIN vote USING (id_article, username)
    UNION ALL SELECT id_article, username, arg_max(like_status, seq) FROM vote GROUP BY ALL)
"""


def _requests_by_role_sql(role: str, method: str) -> str:
    return f"""(SELECT * FROM request_log
    WHERE auth = 'valid' AND username IS NOT NULL AND role = '{role}' AND method = '{method}')"""


ARTICLES_AFTER_INSERTS = f"{build_replay_sql()} SELECT * EXCLUDE (born_seq) FROM born"

ARTICLES_AFTER_EDITS = f"""
SELECT * REPLACE (coalesce(
    (SELECT arg_max(e.contenu, seq) FROM {_requests_by_role_sql("publisher", "PUT")} e
     WHERE e.id_article = a.id_article AND e.username = a.username AND e.contenu <> ''),
    contenu) AS contenu)
FROM article a
"""

VOTES_AFTER_UPSERTS = f"""
WITH vote AS (
    SELECT DISTINCT seq, id_article, username, if(has_like, 1, -1) AS like_status
    FROM {_requests_by_role_sql("publisher", "PATCH")} SEMI JOIN article USING (id_article)
    WHERE has_like <> has_dislike),
repeated AS (SELECT id_article, username FROM liker GROUP BY 1, 2 HAVING count(*) > 1),
last_vote AS (
    SELECT id_article, username, arg_max(like_status, seq)
    FROM vote ANTI JOIN repeated USING (id_article, username) GROUP BY ALL)
SELECT * FROM liker ANTI JOIN last_vote USING (id_article, username)
UNION ALL SELECT * FROM last_vote
UNION ALL SELECT * EXCLUDE (seq) FROM vote SEMI JOIN repeated USING (id_article, username)
"""

ARTICLES_AFTER_MODERATOR_DELETES = f"""
SELECT * FROM article ANTI JOIN {_requests_by_role_sql("moderator", "DELETE")} USING (id_article)
"""

ARTICLES_AFTER_OWNER_DELETES = f"""
SELECT * FROM article ANTI JOIN {_requests_by_role_sql("publisher", "DELETE")} USING (id_article, username)
"""

FINAL_ARTICLES = f"{build_replay_sql()} SELECT * FROM final_article"

FINAL_VOTES = f"{build_replay_sql()} SELECT * FROM final_liker"

BATCH_LEDGER = f"""{build_replay_sql()},
numbered AS (
    SELECT seq, 4 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () + 1 AS batch
    FROM request),
accepted AS (
    SELECT born_seq AS seq FROM life UNION SELECT died_seq FROM life
    UNION SELECT seq FROM edit UNION SELECT seq FROM vote),
run AS (
    SELECT batch::INT AS batch, count(*) AS requests, max(n.seq) AS last_seq,
           count(a.seq) AS accepted_writes
    FROM numbered n LEFT JOIN accepted a ON a.seq = n.seq GROUP BY ALL),
first_vote AS (SELECT id_article, username, min(seq) AS seq FROM vote GROUP BY ALL)
SELECT *,
    (SELECT count(*) FROM life WHERE (born_seq > last_seq OR died_seq <= last_seq) IS NOT TRUE)
        AS article_rows,
    (SELECT count(*) FROM first_vote WHERE seq <= last_seq)
    + (SELECT count(*) FROM liker LEFT JOIN first_vote USING (id_article, username)
       WHERE (seq <= last_seq) IS NOT TRUE) AS vote_rows,
    (FROM greatest_id) + (SELECT count(*) FROM life WHERE born_seq <= last_seq) AS last_id
FROM run
"""

FEED_AFTER_RAW_LOG = build_replay_sql(f"({DECODED_REQUESTS})") + build_feed_sql(
    "final_article", "final_liker"
)
