"""DuckDB reference queries for :mod:`tallypress.plans.decoding` on the sample logs.

DuckDB's JSON parser accepts trailing commas and NaN, so results match only for logs without them.
"""

from tallypress.plans.sample_logs import SAMPLE_KEY


def _padded_key_sql(pad: int) -> str:
    return f"unhex('{bytes(byte ^ pad for byte in SAMPLE_KEY.encode().ljust(64, bytes(1))).hex()}')"


def _last_json_member_sql(json: str, name: str) -> str:
    position = f"list_position(list_reverse(json_keys({json})), '{name}')"
    return f"list_reverse(json_extract({json}, '$.*'))[{position}]"


def _json_string_sql(member: str) -> str:
    return f"if(json_type({member}) = 'VARCHAR', {member} ->> '$', NULL)"


INSPECTED_TOKENS = rf"""(
WITH header AS (
    SELECT DISTINCT seq, ts, method,
        list_filter(map_entries(headers), lambda e: lower(e.key) = 'authorization')[1].value AS text
    FROM raw_log),
split AS (
    SELECT *, coalesce(regexp_matches(text, '[^[:space:]]'), false) AS has_header,
        nullif(regexp_extract(text, 'Bearer[[:space:]]([^[:space:]]+)', 1), '') AS token,
        string_split(token, '.') AS part,
        if(regexp_full_match(part[2], '[A-Za-z0-9_-]+'), translate(part[2], '-_', '+/'), NULL) AS b,
        try(decode(from_base64(b || repeat('=', (4 - length(b) % 4) % 4)))) AS payload
    FROM header),
parsed AS (SELECT *, if(json_valid(payload), payload, NULL) AS claims FROM split),
members AS (
    SELECT *, {_last_json_member_sql("claims", "utilisateur")} AS user_member,
        {_last_json_member_sql("claims", "role")} AS role_member,
        {_last_json_member_sql("claims", "exp")} AS exp_member,
        unhex(sha256({_padded_key_sql(0x36)} || encode(part[1] || '.' || part[2]))) AS inner_hash
    FROM parsed),
claimed AS (
    SELECT *, {_json_string_sql("user_member")} AS username, {_json_string_sql("role_member")} AS role,
        if(json_type(exp_member) LIKE '%BIGINT', try_cast(exp_member AS BIGINT), NULL) AS exp,
        coalesce(len(part) = 3 AND part[3] = translate(
            to_base64(unhex(sha256({_padded_key_sql(0x5C)} || inner_hash))), '+/=', '-_'), false)
            AS genuine
    FROM members)
SELECT seq, ts, method, has_header, token, part, username, role, exp, genuine,
    CASE WHEN NOT has_header THEN 'no_header'
         WHEN token IS NULL THEN 'no_token'
         WHEN len(part) <> 3 THEN 'malformed'
         WHEN NOT genuine THEN 'bad_signature'
         WHEN exp IS NULL OR exp < epoch(date_trunc('second', ts)) THEN 'expired'
         ELSE 'ok' END AS reason,
    CASE reason WHEN 'no_header' THEN 'none' WHEN 'ok' THEN 'valid' ELSE 'invalid' END AS auth
FROM claimed
)"""

URL_PARAMETERS = """
WITH split AS (
    SELECT DISTINCT seq, string_split(if('?' IN url, url[strpos(url, '?') + 1:], ''), '&') AS params
    FROM raw_log),
named AS (
    SELECT seq, list_transform(params, lambda p: split_part(p, '=', 1)) AS names,
        list_filter(params, lambda p: split_part(p, '=', 1) = 'id')[-1][4:] AS id,
        try(url_decode(id)) AS decoded
    FROM split)
SELECT seq,
    CASE WHEN regexp_full_match(decoded, '[0-9]+') THEN coalesce(try_cast(decoded AS BIGINT), 0)
         WHEN id IS NOT NULL THEN 0 END AS id_article,
    list_contains(names, 'like') AS has_like, list_contains(names, 'dislike') AS has_dislike
FROM named
"""

DECODED_BODIES = f"""
WITH parsed AS (SELECT DISTINCT seq, body, if(json_valid(body), body, NULL) AS value FROM raw_log),
found AS (SELECT *, {_last_json_member_sql("value", "contenu")} AS member FROM parsed)
SELECT seq,
    CASE WHEN coalesce(body, '') = '' THEN 'no_body'
         WHEN value IS NULL THEN 'malformed'
         WHEN coalesce(json_type(member), 'NULL') = 'NULL' THEN 'missing'
         WHEN json_type(member) <> 'VARCHAR' THEN 'not_text'
         ELSE 'text' END AS body_state,
    {_json_string_sql("member")} AS contenu
FROM found
"""

CLAIMS = f"""
SELECT seq, has_header, token IS NOT NULL AS has_token, username, role, exp FROM {INSPECTED_TOKENS}
"""

TOKEN_VERDICTS = f"""
SELECT seq, auth, reason,
       if(auth = 'valid', username, NULL) AS username, if(auth = 'valid', role, NULL) AS role
FROM {INSPECTED_TOKENS}
"""

DECODED_REQUESTS = f"""
SELECT seq, ts, method, auth, username, role, id_article, has_like, has_dislike, contenu
FROM (SELECT DISTINCT seq, ts, method FROM raw_log)
JOIN ({TOKEN_VERDICTS}) USING (seq)
JOIN ({URL_PARAMETERS}) USING (seq)
JOIN ({DECODED_BODIES}) USING (seq)
"""

TOKEN_USAGE = f"""
SELECT sha256(token) AS token_hash, username, role, exp, count(*) AS requests,
       count(*) FILTER (exp IS NULL OR epoch(date_trunc('second', ts)) > exp) AS expired_requests,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {INSPECTED_TOKENS} WHERE genuine GROUP BY ALL
"""

TAMPERED_TOKENS = f"""
WITH signed AS (SELECT *, part[3] AS signature FROM {INSPECTED_TOKENS} WHERE len(part) = 3)
SELECT DISTINCT f.seq, f.username AS claimed_user, f.role AS claimed_role, f.exp AS claimed_exp,
       g.username AS real_user, g.role AS real_role, g.exp AS real_exp
FROM signed f JOIN signed g USING (signature) WHERE g.genuine AND NOT f.genuine
"""
