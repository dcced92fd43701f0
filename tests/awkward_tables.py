"""Small tables of edge cases: hot keys, duplicates, nulls, near-identical names, boundary timestamps
and timestamps that are out of order relative to ``seq``. All names, texts and tokens are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from tests.helpers import timestamp_at, to_epoch_seconds, make_token, make_request

NAMES = [
    "ana",
    "Ana",
    "ana ",
    "",
    "é",
    "e\u0301",
    "a,b",
    "😀",
    "\uffff",
    'q"',
    "bo",
    "cy",
    "di",
]
ROLES = dict.fromkeys(NAMES[:-1], "publisher") | {
    "mod": "moderator",
    "gus": "guest",
    "nil": None,
}
TEXTS = ["", " ", "0", "NULL", "un", "deux", 'l\'été\n"a\\b"\t😀\u2028', "x" * 40_000]
FIRST_ID, ARTICLES = 2**31 + 5, 30

# Gaps in seconds at, just below and just above the thresholds that the jobs use.
_GAP_SECONDS = [
    0,
    0,
    0.000001,
    0.5,
    1,
    599.999999,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    3600.9,
    3601,
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    requests = _generate_requests(rng)
    return {
        "utilisateur": list(ROLES.items()),
        "article": _generate_articles(rng),
        "liker": _generate_stored_votes(rng),
        "request_log": _shuffle_with_duplicates(rng, requests),
        "raw_log": _shuffle_with_duplicates(
            rng, [_to_raw_log_row(rng, *row) for row in requests]
        ),
        "vote_log": _shuffle_with_duplicates(rng, _generate_vote_log(rng)),
        "login_log": _shuffle_with_duplicates(rng, _generate_logins(rng)),
    }


def _random_username(rng):
    return "ana" if rng.random() < 0.3 else rng.choice([*NAMES, None])


def _random_article_id(rng, beyond=2):
    return (
        FIRST_ID if rng.random() < 0.35 else FIRST_ID + rng.randrange(ARTICLES + beyond)
    )


def _random_like_status(rng):
    return rng.choice([1] * 8 + [-1] * 5 + [0, 2, None])


def _random_timestamp(rng):
    return timestamp_at(
        rng.choice([0, 0, 0, 1800, 9000, 80_000, 400_000]) + rng.choice(_GAP_SECONDS)
    )


def _generate_seqs(rng, count):
    """Return sorted, unevenly spaced sequence numbers: some negative, most dense, a few huge."""
    return sorted({*rng.sample(range(-20, 3 * count), count), 2**40, 2**62})


def _shuffle_with_duplicates(rng, rows):
    """Return the rows shuffled, with some duplicated once and one duplicated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 40
    rng.shuffle(rows)
    return rows


def _generate_articles(rng):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2023, 1, 31),
        datetime(2023, 3, 12, 2),
    ]
    return [
        (
            FIRST_ID + n,
            rng.choice(timestamps),
            rng.choice(TEXTS[:-1]) if n != 7 else TEXTS[-1],
            author,
        )
        for n in range(ARTICLES)
        for author in [_random_username(rng) if n else "ana"]
    ]


def _generate_stored_votes(rng):
    votes = [
        (_random_article_id(rng), _random_username(rng), _random_like_status(rng))
        for _ in range(900)
    ]
    vote_pattern = [(FIRST_ID + n, rng.choice([1, -1])) for n in range(14)]
    correlated_votes = [
        (id_, f"twin{n}", status)
        for n in range(5)
        for id_, status in vote_pattern[n // 2 : 10 + n]
    ]
    return (
        votes
        + correlated_votes
        + [(FIRST_ID, "bo", 1)] * 60
        + [(FIRST_ID, None, -1)] * 30
    )


def _generate_requests(rng):
    rows = []
    methods = (
        ["GET"] * 9 + ["PATCH"] * 9 + ["PUT"] * 5 + ["POST", "POST", "DELETE", "patch"]
    )
    for seq in _generate_seqs(rng, 900):
        method = rng.choice(methods)
        user = _random_username(rng)
        role = rng.choice(
            ["publisher"] * 12 + ["moderator", "moderator", "Publisher", None]
        )
        auth = rng.choice(["valid"] * 10 + ["none", "invalid"])
        article_id = rng.choice([_random_article_id(rng, beyond=25)] * 10 + [None, 0])
        if method == "DELETE":
            role = rng.choice([role, "moderator"])
            article_id = article_id if article_id != FIRST_ID or seq > 2400 else None
        rows.append(
            make_request(
                seq,
                method,
                id=article_id,
                text=rng.choice([*TEXTS[:-1], None]),
                ts=_random_timestamp(rng),
                auth=auth,
                user=user if auth == "valid" else None,
                role=role,
                has_like=rng.random() < 0.6,
                has_dislike=rng.random() < 0.4,
            )
        )
    scraped_ids = [*range(5, 17), 16, *range(17, 25), *range(40, 50), 2**63 - 1, 3]
    return rows + [
        make_request(5000 + n, "GET", "scraper", id=id_)
        for n, id_ in enumerate(scraped_ids)
    ]


def _to_raw_log_row(
    rng, seq, ts, method, auth, user, role, id_, has_like, has_dislike, text
):
    expiry = to_epoch_seconds(ts) // 3600 * 3600 + 3600
    claims = {"utilisateur": user, "role": role, "exp": expiry}
    token = make_token(claims)
    if auth == "invalid":
        valid_token = make_token(
            {"utilisateur": "ana", "role": "publisher", "exp": expiry}
        )
        token = rng.choice(
            [
                make_token(claims | {"exp": to_epoch_seconds(ts) - 1}),
                make_token(claims, key="another made-up key"),
                f"{token.rpartition('.')[0]}.{valid_token.rpartition('.')[2]}",
                "a.b",
            ]
        )
    headers = [] if auth == "none" else [("AUTHORIZATION", f"Bearer {token}")]
    params = {f"id={id_}": id_ is not None, "like": has_like, "dislike=": has_dislike}
    query = "&".join(
        ["unlike", *[param for param, is_present in params.items() if is_present]]
    )
    return seq, ts, method, f"/articles?{query}", headers, json.dumps({"contenu": text})


def _generate_vote_log(rng):
    return [
        (
            seq,
            _random_timestamp(rng),
            _random_article_id(rng),
            _random_username(rng),
            _random_like_status(rng),
        )
        for seq in _generate_seqs(rng, 700)
    ]


def _generate_logins(rng):
    methods = ["POST"] * 9 + ["GET"]
    auth_results = [True, True, False, False, False, None]
    return [
        (
            seq,
            _random_timestamp(rng),
            rng.choice(methods),
            _random_username(rng),
            rng.choice(auth_results),
        )
        for seq in _generate_seqs(rng, 300)
    ]
