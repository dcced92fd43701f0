"""DuckDB SQL equivalents of the :mod:`tallypress.plans.recovery` jobs expressible in SQL."""

from tallypress.plans.changes_sql import build_replay_sql
from tallypress.plans.history_sql import FINAL_FEED
from tallypress.plans.logins_sql import REQUESTS_WITHOUT_LOGIN

_SUSPECTS = f"(SELECT seq FROM ({REQUESTS_WITHOUT_LOGIN}))"
_TRUSTED_LOG = f"(FROM request_log WHERE method = 'POST' OR seq NOT IN {_SUSPECTS})"

REPAIRED_ARTICLES = f"""
SELECT a.*, CASE
    WHEN b.id_article IS NULL THEN 'restored'
    WHEN (a.contenu, a.nblikes, a.nbdislikes) = (b.contenu, b.nblikes, b.nbdislikes)
        THEN 'unchanged'
    ELSE 'corrected' END AS repair
FROM ({build_replay_sql(_TRUSTED_LOG, f"born_seq IN {_SUSPECTS}")} {FINAL_FEED}) a
LEFT JOIN ({build_replay_sql()} {FINAL_FEED}) b ON b.id_article = a.id_article
"""

RECOVERY_LOG = f"""{build_replay_sql()}
SELECT * FROM request WHERE seq IN (
    SELECT born_seq FROM life
    UNION SELECT died_seq FROM life
    UNION SELECT max(seq) FROM edit SEMI JOIN final_article USING (id_article) GROUP BY id_article
    UNION SELECT max(seq) FROM vote GROUP BY id_article, username)
"""
