"""Tests for URL, body and token decoding. All tokens, keys and corrupted inputs are synthetic."""

import hashlib
import hmac
import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallypress.operators import decoding
from tallypress.plans import changes, logins
from tallypress.plans.sample_logs import SAMPLE_KEY
from tallypress.sources.outputs import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    base64url,
    to_epoch_seconds,
    make_token,
    table,
    write_tables,
)

NOW = timestamp_at(1800.75)
CLAIMS = {"utilisateur": "zoé~?~?>", "role": "publisher", "exp": to_epoch_seconds(NOW)}
TOKEN = make_token(CLAIMS)


def raw_log(spark, column, values):
    defaults = {"method": "GET", "url": "/articles", "headers": None, "body": None}
    rows = [
        (seq, NOW, *(defaults | {column: value}).values())
        for seq, value in enumerate(values)
    ]
    return table(spark, "raw_log", rows + rows[:2])


def assert_cases(spark, operator, column, cases):
    result_df = operator(raw_log(spark, column, [case[0] for case in cases]))
    assert_rows_equal(result_df, [(seq, *case[1:]) for seq, case in enumerate(cases)])


def make_bearer_headers(token):
    return [("Host", "example.test"), ("Authorization", f"Bearer {token}")]


def test_parses_url_parameters(spark):
    cases = [
        ("/articles", None, False, False),
        ("/id=4&like", None, False, False),
        ("/a?id=007&like", 7, True, False),
        ("/a?dislike&id=1", 1, False, True),
        ("/a?like=0&dislike=", None, True, True),
        ("/a?ID=1&uid=2&id2=3&unlike&liked&Like&x=like&%69d=4", None, False, False),
        ("/a?id=1&id=2", 2, False, False),
        ("/a?id=1&id", 0, False, False),
        ("/a?id=", 0, False, False),
        ("/a?id=-4", 0, False, False),
        ("/a?id=+4", 0, False, False),
        ("/a?id=12abc", 0, False, False),
        ("/a?id=1=2", 0, False, False),
        ("/a?id=٣", 0, False, False),
        ("/a?id=5\n&like\n", 0, False, False),
        ("/a?id=%34%32", 42, False, False),
        ("/a?id=%2531", 0, False, False),
        ("/a?id=%%331", 0, False, False),
        ("/a?id=4%", 0, False, False),
        (f"/a?id={'0' * 30}{2**63 - 1}", 2**63 - 1, False, False),
        (f"/a?id={2**63}", 0, False, False),
        ("/a?q=a b|%zz\n&id=3&back=/a?id=9", 3, False, False),
        ("/a??id=3", None, False, False),
    ]
    assert_cases(spark, decoding.ingest_params, "url", cases)


def expected_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    if not body:
        return "no_body", None
    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    content = value.get("contenu") if isinstance(value, dict) else None
    if content is None:
        return "missing", None
    return ("text", content) if isinstance(content, str) else ("not_text", None)


def assert_bodies(spark, bodies):
    cases = [(body, *expected_body(body)) for body in bodies]
    assert_cases(spark, decoding.ingest_bodies, "body", cases)


def test_decodes_edge_case_bodies(spark):
    values = [
        '"0"',
        "0",
        '""',
        "null",
        "false",
        "[]",
        '{"a":1,"a":2}',
        "1e400",
        "NaN",
        "01",
    ]
    values += ["'a'", "[,]", "[1,,2]", "tru", '{"a":}']
    values += [
        r'"\u00e9\ud83d\ude00 \"\\"',
        '"\t"',
        r'"\x"',
        json.dumps('é\n"' * 100_000),
    ]
    values += ['"a","contenu":0', '0,"contenu":"b"', '"a","contenu":null', "9" * 2000]
    suffixes = [" \n", " x", "}", ",1", ',"end"]', ',{"end":true}]', "{}", "\f"]
    other_bodies = [
        None,
        "",
        " ",
        "null",
        '"zo"',
        "{}",
        '[{"contenu":"a"}]',
        '{"x":{"contenu":"a"}}',
    ]
    other_bodies += [
        r'{"\u0063ontenu":"a"}',
        '{"Contenu":"a"}',
        '{"contenu":"' + r"\"" * 100_000,
    ]
    assert_bodies(
        spark,
        [f'{{"contenu":{value}}}' for value in values]
        + ['{"contenu":"a"}' + suffix for suffix in suffixes]
        + other_bodies,
    )


def test_json_validation_is_independent_of_size_and_depth(spark):
    nested_array = "[" * 50_000 + "]" * 50_000
    digits = "7" * 2_000_000
    long_key = "n\\t" * 60_000
    valid_values = [
        nested_array,
        '{"a":' * 1100 + "0" + "}" * 1100,
        digits,
        f"-0.{digits}e{digits}",
    ]
    valid_values += [f'{{"{long_key}" : 1}}']
    malformed_values = [
        nested_array[1:],
        f"0{digits}",
        f'{{"{long_key}\\x":1}}',
        f"[{digits}\x01]",
        f'["{long_key}":1]',
    ]
    cases = [
        (f'{{"other":{value},"contenu":"a"}}', "text", "a") for value in valid_values
    ]
    cases += [(f'{{"contenu":{value}}}', "not_text", None) for value in valid_values]
    cases += [(value, "missing", None) for value in valid_values]
    cases += [
        (f'{{"other":{value},"contenu":"a"}}', "malformed", None)
        for value in malformed_values
    ]
    text = f'"{digits}": [{{'
    cases += [(f'{{"{long_key}":0,"contenu":{json.dumps(text)}}}', "text", text)]
    assert_cases(spark, decoding.ingest_bodies, "body", cases)


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["contenu", "end", "s"]), children),
    max_leaves=4,
)


@st.composite
def damaged_json(draw):
    value = draw(json_values | st.fixed_dictionaries({"contenu": json_values}))
    text = json.dumps(value, ensure_ascii=False)
    offset = draw(st.integers(0, len(text)))
    inserted = draw(st.sampled_from(["", "", "", '"', "\\", ",", "]", "}", " ", "0"]))
    return text[:offset] + inserted + text[offset + draw(st.sampled_from([0, 0, 1])) :]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_json(), min_size=80, max_size=80))
def test_body_decoding_matches_strict_json_parser(spark, bodies):
    assert_bodies(spark, bodies + [" " * 1000 + body for body in bodies])


def test_validates_tokens(spark):
    def invalid_result(reason):
        return "invalid", reason, None, None

    valid_result = ("valid", "ok", "zoé~?~?>", "publisher")
    anonymous_result = ("none", "no_header", None, None)
    header, payload, signature = TOKEN.split(".")
    assert {"-", "_"} & set(payload)
    escalated_payload = base64url(json.dumps(CLAIMS | {"role": "moderator"}).encode())
    cases = [
        (None, *anonymous_result),
        ([("authorization", None)], *anonymous_result),
        (
            [("authorization", " \t\x0b"), *make_bearer_headers(TOKEN)],
            *anonymous_result,
        ),
        (make_bearer_headers(TOKEN), *valid_result),
        ([("AUTHORIZATION", f"Bearer  x Bearer\t{TOKEN} more")], *valid_result),
        ([("authorization", f"bearer {TOKEN}")], *invalid_result("no_token")),
        (make_bearer_headers(f" {TOKEN}"), *invalid_result("no_token")),
        (make_bearer_headers(f"{header}.{payload}"), *invalid_result("malformed")),
        (make_bearer_headers(f"{TOKEN}."), *invalid_result("malformed")),
        (make_bearer_headers(".."), *invalid_result("bad_signature")),
        (make_bearer_headers(f"{TOKEN}="), *invalid_result("bad_signature")),
        (
            make_bearer_headers(f"{header}.{escalated_payload}.{signature}"),
            *invalid_result("bad_signature"),
        ),
        (
            make_bearer_headers(make_token(CLAIMS, key="another key")),
            *invalid_result("bad_signature"),
        ),
        (
            make_bearer_headers(
                make_token(CLAIMS | {"exp": to_epoch_seconds(NOW) - 1})
            ),
            *invalid_result("expired"),
        ),
        (
            make_bearer_headers(make_token(CLAIMS | {"exp": str(2**40)})),
            *invalid_result("expired"),
        ),
        (
            make_bearer_headers(make_token(CLAIMS | {"exp": float(2**40)})),
            *invalid_result("expired"),
        ),
        (
            make_bearer_headers(make_token({"utilisateur": "ana"})),
            *invalid_result("expired"),
        ),
        (make_bearer_headers(make_token(b"\xff not json")), *invalid_result("expired")),
        (
            make_bearer_headers(make_token(CLAIMS | {"utilisateur": 7, "role": ["x"]})),
            "valid",
            "ok",
            None,
            None,
        ),
    ]
    assert_cases(
        spark,
        lambda log_df: decoding.audit_tokens(log_df, SAMPLE_KEY),
        "headers",
        cases,
    )


def test_extracts_claims_without_verification(spark):
    def make_claim_headers(payload):
        return make_bearer_headers(f"x.{base64url(payload)}")

    no_claims = (True, True, None, None, None)
    cases = [
        ([], False, False, None, None, None),
        ([("authorization", "Basic eA")], True, False, None, None, None),
        (make_bearer_headers("undotted"), *no_claims),
        (make_bearer_headers("x.e30*"), *no_claims),
        (make_bearer_headers("x.e"), *no_claims),
        (make_claim_headers(b'{"utilisateur":"\xff"}'), *no_claims),
        (make_claim_headers(b'{"role":"a"} and more'), *no_claims),
        (make_claim_headers(b'{"exp":9223372036854775808}'), *no_claims),
        (make_claim_headers(b'{"exp":17e8}'), *no_claims),
        (make_claim_headers(b'{"exp":5.0}'), *no_claims),
        (make_claim_headers(b'{"exp":true}'), *no_claims),
        (
            make_claim_headers(rb'{"utilisateur":"\u00e9","role":"","exp":-3}'),
            True,
            True,
            "é",
            "",
            -3,
        ),
    ]
    assert_cases(spark, decoding.extract_claims, "headers", cases)


@pytest.mark.parametrize("key", ["k", "é" * 32, "long " * 20])
def test_verifies_tokens_with_any_key_length(spark, key):
    log_df = raw_log(spark, "headers", [make_bearer_headers(make_token(CLAIMS, key))])
    assert decoding.audit_tokens(log_df, key).first().auth == "valid"


def test_successful_login_responses_contain_token_hash(spark, tmp_path):
    accounts = [
        ("ana", "publisher"),
        ('é/"\\😀\b\f\n\r\t\x1f\x7f%s' * 9, None),
        ("", "rôle"),
    ]
    attempts = [("POST", name, True) for name, _ in accounts]
    attempts += [("POST", "ana", False), ("POST", "ana", None), ("POST", "Ana", True)]
    attempts += [("POST", None, True), ("post", "ana", True)]
    log = [(seq, NOW, *attempt) for seq, attempt in enumerate(attempts)]
    source = write_tables(tmp_path, utilisateur=accounts, login_log=log + log)

    def compute_token_hash(name, role):
        claims = {
            "utilisateur": name,
            "role": role,
            "exp": to_epoch_seconds(NOW) + 3600,
        }
        payload = (
            json.dumps(claims, separators=",:")
            .replace("/", r"\/")
            .replace(r"\u007f", "\x7f")
        )
        parts = b'{"alg":"HS256","typ":"JWT"}', payload.encode()
        signing_input = ".".join(map(base64url, parts))
        signature = base64url(
            hmac.digest(SAMPLE_KEY.encode(), signing_input.encode(), "sha256")
        )
        return hashlib.sha256(f"{signing_input}.{signature}".encode()).hexdigest()

    responses = [
        (200, "connexion établie", compute_token_hash(*account)) for account in accounts
    ]
    responses += [(400, "username ou mot de passe invalide", None)] * 4
    responses += [(501, "requete http reçue non traitée par le serveur", None)]
    expected = [(seq, *response) for seq, response in enumerate(responses)]
    assert_rows_equal(logins.login_responses(spark, source, SAMPLE_KEY), expected)


def test_rejects_empty_signing_key(spark):
    with pytest.raises(ValueError, match="key"):
        decoding.audit_tokens(raw_log(spark, "headers", [None]), "")


def test_query_plans_do_not_leak_signing_key(spark, capsys):
    decoding.audit_tokens(raw_log(spark, "headers", [None]), SAMPLE_KEY).explain(
        extended=True
    )
    plans = capsys.readouterr().out.lower()
    assert SAMPLE_KEY not in plans
    for pad in (0, 0x36, 0x5C):
        assert bytes(byte ^ pad for byte in SAMPLE_KEY.encode()).hex() not in plans


def test_published_tables_do_not_leak_tokens_or_signing_key(
    spark, awkward_tables, tmp_path
):
    changes.raw_log_to_feed(spark, awkward_tables, SAMPLE_KEY, tmp_path)
    folder = OutputFolder(spark, tmp_path)
    assert set(folder) == {
        "applied_requests",
        "outcomes",
        "article",
        "liker",
        "moderator_feed",
    }
    assert folder.facts["last_id"] >= max(folder.read("article").collect()).id_article
    published = str([folder.facts, *[folder.read(name).collect() for name in folder]])
    assert SAMPLE_KEY not in published and TOKEN.split(".")[0] not in published
