"""DuckDB reference queries for :mod:`tallypress.plans.feeds`."""


def build_feed_sql(article: str = "article", liker: str = "liker") -> str:
    """Build the moderator feed query for the given article and vote relations."""
    usernames_agg = "string_agg(DISTINCT l.username, ',' ORDER BY l.username)"
    return f"""
SELECT a.id_article, a.date_publication, a.contenu, a.username,
       count(*) FILTER (like_status = 1) AS nblikes,
       count(*) FILTER (like_status = -1) AS nbdislikes,
       {usernames_agg} FILTER (like_status = -1) AS users_disliked,
       {usernames_agg} FILTER (like_status = 1) AS users_liked
FROM {article} a LEFT JOIN {liker} l USING (id_article)
GROUP BY ALL
"""


VIEWER = """CASE WHEN auth = 'none' THEN 'anonymous'
    WHEN auth = 'valid' AND username IS NOT NULL AND role IN ('publisher', 'moderator') THEN role
    END"""


def _requested_by_sql(viewer: str) -> str:
    return f"""id_article IN (
    SELECT id_article FROM request_log WHERE method = 'GET' AND {VIEWER} = '{viewer}')"""


_DETAIL_COLUMNS = """id_article, date_publication, contenu, username,
    nblikes AS nb_likes, nbdislikes AS nb_dislikes"""

PUBLIC_FEED = "SELECT * FROM article"

MODERATOR_FEED = build_feed_sql()

PUBLISHER_FEED = (
    f"SELECT * EXCLUDE (users_disliked, users_liked) FROM ({MODERATOR_FEED})"
)

PUBLIC_DETAIL = f"SELECT * FROM article WHERE {_requested_by_sql('anonymous')}"

PUBLISHER_DETAIL = f"""
SELECT {_DETAIL_COLUMNS}
FROM ({build_feed_sql(liker="(SELECT * FROM liker WHERE username IS NOT NULL)")})
WHERE {_requested_by_sql("publisher")}
"""

MODERATOR_DETAIL = f"""
SELECT {_DETAIL_COLUMNS}, users_disliked, users_liked
FROM ({MODERATOR_FEED}) WHERE {_requested_by_sql("moderator")}
"""

ROLE_VIEW = f"""
WITH demand AS (
    SELECT {VIEWER} AS viewer, id_article, count(DISTINCT seq) AS requests
    FROM request_log WHERE method = 'GET' GROUP BY ALL)
SELECT viewer, id_article, date_publication, contenu, username,
       if(viewer <> 'anonymous', nblikes, NULL) AS nblikes,
       if(viewer <> 'anonymous', nbdislikes, NULL) AS nbdislikes,
       if(viewer = 'moderator', users_disliked, NULL) AS users_disliked,
       if(viewer = 'moderator', users_liked, NULL) AS users_liked,
       requests
FROM demand JOIN ({MODERATOR_FEED}) USING (id_article) WHERE viewer IS NOT NULL
"""
