"""Tests that the join-based replay matches sequential request processing."""

from unittest import mock

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tallypress.operators import history
from tallypress.operators.changes import get_max_article_id
from tallypress.operators.replay import Replay, audit_requests, build_response_messages
from tallypress.plans import changes, changes_sql, quality, streams
from tallypress.plans.sample_logs import SAMPLE_KEY
from tallypress.sources.outputs import OutputFolder
from tallypress.streaming.live_tables import LiveTables, compute_batch_ranges
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_request,
    table,
    write_tables,
)
from tests.one_by_one import SequentialReplay

ARTICLES = [
    (1, timestamp_at(-400), "Bonjour", "ana"),
    (2, timestamp_at(-300), "Été", "bo"),
    (3, timestamp_at(-200), "", "ana"),
    (4, timestamp_at(-100), "a/b", "cy"),
]
# Article 5 was deleted earlier; its orphan vote prevents the id from being reused.
VOTES = [
    (1, "ana", 1),
    (1, "bo", 1),
    (1, "cy", -1),
    (2, "ana", -1),
    (4, "bo", 1),
    (5, "ana", 1),
]
REQUEST_CASES = [
    (make_request(1, "GET", id=1), 200, "ok"),
    (make_request(2, "POST", text="x"), 401, "anonymous"),
    (make_request(3, "GET", auth="invalid"), 401, "invalid_token"),
    (make_request(4, "PATCH", "ana", id=6, vote=1), 404, "not_found"),
    (make_request(5, "POST", "bo", text=""), 201, "ok"),
    (make_request(6, "POST", "mo", "moderator", text="x"), None, "wrong_role"),
    (make_request(7, "POST", "ana"), None, "bad_content"),
    (make_request(8, "PUT", "bo", id=6, text="v2"), 200, "ok"),
    (make_request(9, "PUT", "ana", id=6, text="x"), None, "not_owner"),
    (make_request(10, "PUT", "bo", id=6, text=""), 400, "bad_content"),
    (make_request(11, "PUT", "bo", text="x"), 401, "missing_id"),
    (make_request(12, "PATCH", "ana", id=6, vote=1), 200, "ok"),
    (make_request(13, "PATCH", "cy", id=1, vote=1), 200, "ok"),
    (make_request(14, "PATCH", "cy", id=1, vote=1), 200, "ok"),
    (make_request(15, "PATCH", "ana", id=1, vote=1, has_dislike=True), 400, "bad_vote"),
    (make_request(16, "PATCH", "ana", id=99), 404, "not_found"),
    (make_request(17, "PATCH", "mo", "moderator", id=1, vote=1), 401, "wrong_role"),
    (make_request(18, "DELETE", "ana", id=2), 404, "not_owner"),
    (make_request(19, "DELETE", "bo", id=2), 200, "ok"),
    (make_request(20, "DELETE", "mo", "moderator", id=2), 404, "not_found"),
    (make_request(21, "DELETE", "mo", "moderator", id=4), 200, "ok"),
    (make_request(22, "PUT", "cy", id=4, text="x"), 404, "not_found"),
    (make_request(23, "DELETE", "mo", "moderator"), 400, "missing_id"),
    (make_request(24, "GET", "gus", "guest"), None, "wrong_role"),
    (make_request(25, "OPTIONS", "ana"), 501, "bad_method"),
    (make_request(26, "DELETE", "gus", "guest", id=1), None, "wrong_role"),
    (make_request(27, "GET", auth="valid"), 401, "invalid_token"),
]


def build_replay(spark, articles, votes, log):
    article = table(spark, "article", articles)
    liker = table(spark, "liker", votes)
    return Replay(
        article,
        liker,
        table(spark, "request_log", log),
        get_max_article_id(article, liker),
    )


def assert_matches_sequential_replay(spark, articles, votes, log):
    replay = build_replay(spark, articles, votes, log)
    expected = SequentialReplay(articles, votes, log)
    accepted_df = (
        audit_requests(replay.outcomes()).filter("reason = 'ok'").select("seq")
    )
    assert_rows_equal(replay.final_articles(), expected.articles.values())
    assert_rows_equal(replay.final_votes(), expected.votes)
    assert_rows_equal(accepted_df, expected.accepted)
    assert_rows_equal(history.state_after_write(replay), expected.answers)
    return replay, expected


def test_replay_matches_hand_computed_results(spark):
    replay = build_replay(
        spark, ARTICLES, VOTES, [row for row, _, _ in reversed(REQUEST_CASES)]
    )
    expected = [
        (row[0], row[2], status, reason) for row, status, reason in REQUEST_CASES
    ]
    assert_rows_equal(audit_requests(replay.outcomes()), expected)
    assert_rows_equal(
        replay.rejected_writes().select("seq", "method", "status", "reason"),
        [
            row
            for row in expected
            if row[1] not in ("GET", "OPTIONS") and row[3] != "ok"
        ],
    )
    assert_rows_equal(
        replay.final_articles(),
        [ARTICLES[0], ARTICLES[2], (6, timestamp_at(5), "v2", "bo")],
    )
    assert_rows_equal(
        replay.final_votes(), [*VOTES[:2], (1, "cy", 1), *VOTES[3:], (6, "ana", 1)]
    )
    assert replay.last_id == 6


def test_builds_expected_response_messages(spark):
    log = [row for row, _, _ in REQUEST_CASES] + [
        make_request(28, "GET", "ana", id=1),
        make_request(29, "GET", "ana"),
        make_request(30, "GET", "mo", "moderator", id=1),
        make_request(31, "GET", "mo", "moderator"),
        make_request(32, "GET"),
    ]
    expected = {
        None: [6, 7, 9, 24, 26],
        "GET OK": [1, 30, 32],
        "Get ok !": [28],
        "get ok": [29, 31],
        "article ajouté avec succès": [5],
        "update success": [8],
        "Ok": [12, 13, 14],
        "OK : suppression effectuée avec succès": [19, 21],
        "Bad request": [15],
        "Bad request : contenu null": [10],
        "Bad request : Saisir l'identifiant": [23],
        "Unauthorized : insufficient permissions": [2],
        "Unauthorized : expired or invalid token": [3, 27],
        "Unauthorized : seul un utilisateur publisher peut modifier son article": [11],
        "Unauthorized: Only a publisher can like a content": [17],
        "Not found": [4, 16, 20, 22],
        "Not found or insufficient permissions": [18],
        "Not Implemented : Méthode non supportée": [25],
    }
    responses_df = build_response_messages(
        build_replay(spark, ARTICLES, VOTES, log + log).outcomes()
    )
    assert_rows_equal(
        responses_df.select("seq", "status_message"),
        [(seq, message) for message, seqs in expected.items() for seq in seqs],
    )


def test_empty_article_list_returns_404_only_for_publishers(spark):
    log = [
        make_request(1, "GET", "bo"),
        make_request(2, "DELETE", "ana", id=1),
        make_request(3, "GET", "bo"),
        make_request(4, "GET", "mo", "moderator"),
        make_request(5, "GET"),
        make_request(6, "POST", "bo", text="again"),
        make_request(7, "GET", "bo"),
    ]
    outcomes_df = audit_requests(
        build_replay(spark, ARTICLES[:1], [], log + log).outcomes()
    )
    assert [row.status for row in sorted(outcomes_df.collect())] == [
        200,
        200,
        404,
        200,
        200,
        201,
        200,
    ]


def test_edge_case_log_matches_sequential_replay(spark):
    rows = generate_edge_case_rows(seed=1)
    articles = rows["article"]
    votes = rows["liker"]
    log = rows["request_log"]
    replay, expected = assert_matches_sequential_replay(spark, articles, votes, log)
    assert_rows_equal(history.read_responses(replay), expected.reads)
    assert_rows_equal(history.article_versions(replay), expected.versions())
    assert_rows_equal(history.feed_changes(replay), expected.feed_changes())
    assert_rows_equal(history.moderator_actions(replay), expected.moderator_actions())
    assert_rows_equal(replay.list_sizes(), expected.list_sizes)

    snapshot = replay.article, replay.liker
    as_of_df = history.feed_as_of(
        *snapshot, replay.requests, 1000, get_max_article_id(*snapshot)
    )
    expected_as_of = SequentialReplay(
        articles, votes, [row for row in log if row[0] <= 1000]
    )
    assert_rows_equal(as_of_df, expected_as_of.feed().values())


requests = st.fixed_dictionaries(
    {
        "method": st.sampled_from(["DELETE", "PATCH", "PUT", "POST", "GET"]),
        "user": st.sampled_from(["ana", "bo", None]),
        "role": st.sampled_from(["publisher", "publisher", "moderator", None]),
        "id": st.sampled_from([1, 2, 6, 7, None]),
        "vote": st.sampled_from([1, -1, 0]),
        "text": st.sampled_from(["a", "b", "", None]),
    }
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(requests, min_size=40, max_size=60))
def test_generated_log_matches_sequential_replay(spark, generated_requests):
    log = [make_request(seq, **fields) for seq, fields in enumerate(generated_requests)]
    assert_matches_sequential_replay(spark, ARTICLES[:2], VOTES + VOTES[:1], log)


def test_deleted_article_id_is_not_reused_across_runs(spark, tmp_path):
    monday_log = [
        make_request(1, "POST", "ana", text="a"),
        make_request(2, "DELETE", "ana", id=1),
    ]
    tuesday_log = [make_request(3, "POST", "bo", text="b")]
    state_path = tmp_path / "state"
    changes.apply_changes(
        spark, write_tables(tmp_path / "monday", request_log=monday_log), state_path
    )
    sources = [state_path, write_tables(tmp_path / "tuesday", request_log=tuesday_log)]
    assert_rows_equal(
        changes.apply_changes(spark, sources, state_path),
        [(2, timestamp_at(3), "b", "bo")],
    )


@pytest.mark.parametrize(
    "clean_up", [quality.load_snapshot, quality.live_votes, quality.repair_votes]
)
def test_cleanup_preserves_id_high_water_mark(spark, tmp_path, clean_up):
    # The only remaining reference to article 9 is an invalid vote.
    source = write_tables(tmp_path / "stored", article=ARTICLES, liker=[(9, None, 1)])
    clean_up(spark, source, tmp_path / "once")
    clean_up(spark, [tmp_path / "once", source], tmp_path / "twice")
    log_source = write_tables(
        tmp_path / "log", request_log=[make_request(1, "POST", "bo", text="new")]
    )
    articles_df = changes.insert_articles(
        spark, [tmp_path / "twice", log_source], tmp_path / "out"
    )
    assert_rows_equal(
        articles_df.filter("contenu = 'new'").select("id_article"), [(10,)]
    )
    assert OutputFolder(spark, tmp_path / "out").facts["last_id"] == 10


def raw_log_to_feed(spark, source, output):
    return changes.raw_log_to_feed(spark, source, SAMPLE_KEY, output)


@pytest.mark.parametrize(
    "job", [changes.insert_articles, changes.apply_changes, raw_log_to_feed]
)
def test_reapplied_log_is_routed_to_late_requests(spark, awkward_tables, tmp_path, job):
    first_run_rows = job(spark, awkward_tables, tmp_path).collect()
    assert_rows_equal(job(spark, [tmp_path, awkward_tables], tmp_path), first_run_rows)
    late_df = (
        OutputFolder(spark, tmp_path).read("late_requests").select("seq").distinct()
    )
    assert_rows_equal(
        late_df, {row[:1] for row in generate_edge_case_rows()["request_log"]}
    )


def test_rejected_writes_are_published_with_their_reason(spark, tmp_path):
    log = [row for row, _, _ in REQUEST_CASES]
    source = write_tables(
        tmp_path / "in", article=ARTICLES, liker=VOTES, request_log=log
    )
    changes.apply_changes(spark, source, tmp_path / "out")
    rejected_df = OutputFolder(spark, tmp_path / "out").read("rejected_writes")
    writes = [case for case in REQUEST_CASES if case[0][2] not in ("GET", "OPTIONS")]
    assert_rows_equal(
        rejected_df,
        [(*row, reason, status) for row, status, reason in writes if reason != "ok"],
    )


@pytest.mark.parametrize(
    "job", [changes.apply_changes_in_batches, streams.stream_apply_changes]
)
def test_late_request_is_quarantined_once(spark, tmp_path, job):
    first_post, late_post, next_post = (
        make_request(seq, "POST", "ana", text=str(seq)) for seq in (10, 5, 11)
    )
    job(
        spark,
        write_tables(tmp_path / "first", request_log=[first_post]),
        tmp_path / "state",
    )
    second_source = write_tables(
        tmp_path / "second", request_log=[late_post, next_post]
    )
    for _ in range(2):
        job(spark, second_source, tmp_path / "state")
        folder = OutputFolder(spark, tmp_path / "state")
        assert_rows_equal(folder.read("late_requests"), [late_post])
        assert_rows_equal(
            folder.read("article").select("id_article", "contenu"),
            [(1, "10"), (2, "11")],
        )


def test_batches_resume_from_stored_state_and_match_single_run(
    spark, awkward_tables, tmp_path
):
    state_path = tmp_path / "state"
    partial_ledger_df = changes.apply_changes_in_batches(
        spark, awkward_tables, state_path, 2, stop_after=1
    )
    assert partial_ledger_df.count() == 1
    log = generate_edge_case_rows()["request_log"]
    log_source = write_tables(tmp_path / "log", request_log=log)
    ledger_rows = changes.apply_changes_in_batches(
        spark, log_source, state_path, 2
    ).collect()

    live = LiveTables(OutputFolder(spark, state_path))
    live.apply(table(spark, "request_log", log), batch=2)
    assert live.folder.read("late_requests").isEmpty()
    live.apply(table(spark, "request_log", log), batch=3)
    assert_rows_equal(live.folder.read("late_requests"), log)

    assert_rows_equal(live.folder.read("ledger"), ledger_rows)
    assert_matches_sql(
        live.folder.read("article"), changes_sql.FINAL_ARTICLES, awkward_tables
    )
    assert_matches_sql(
        live.folder.read("liker"), changes_sql.FINAL_VOTES, awkward_tables
    )


def test_failed_batch_can_be_retried_in_same_process(spark, tmp_path):
    live = LiveTables(OutputFolder(spark, tmp_path))
    live.start_from(
        table(spark, "article", ARTICLES[:1]), table(spark, "liker", []), last_id=1
    )
    log = [
        make_request(1, "PATCH", "bo", id=1, vote=1),
        make_request(2, "DELETE", "ana", id=1),
    ]
    with mock.patch.object(OutputFolder, "commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        live.apply(table(spark, "request_log", log), batch=1)
    live.apply(table(spark, "request_log", log), batch=1)
    assert_rows_equal(live.folder.read("ledger"), [(1, 2, 2, 2, 0, 1, 1)])
    assert_rows_equal(live.folder.read("counts"), [(1, 1, 0)])


@pytest.mark.parametrize(
    "job", [changes.update_articles, changes.upsert_votes, changes.delete_as_owner]
)
def test_applying_batch_is_idempotent(spark, awkward_tables, tmp_path, job):
    first_run_rows = job(spark, awkward_tables, tmp_path).collect()
    assert_rows_equal(job(spark, [tmp_path, awkward_tables], tmp_path), first_run_rows)


def test_delete_reports_removed_article_count(spark, tmp_path):
    log = [
        make_request(n, "DELETE", "mo", "moderator", id=id_)
        for n, id_ in enumerate([1, 1, 4, 9])
    ]
    source = write_tables(tmp_path / "in", article=ARTICLES, request_log=log)
    changes.delete_as_moderator(spark, source, tmp_path / "out")
    assert OutputFolder(spark, tmp_path / "out").facts == {"removed": 2, "last_id": 4}


def test_batch_ranges_are_computed_without_sorting_all_requests(spark, scratch_writes):
    seqs = [-(2**63), *range(-70, 500), *range(1000, 9000, 777), 2**63 - 1]
    log_df = table(
        spark, "request_log", [make_request(seq, "GET") for seq in seqs + seqs[::7]]
    )
    batches = [
        [seq for i, seq in enumerate(seqs) if 4 * i // len(seqs) == n] for n in range(4)
    ]
    expected = [
        (batch_id, batch[0], batch[-1]) for batch_id, batch in enumerate(batches, 1)
    ]
    assert [row[:3] for row in compute_batch_ranges(log_df, 4)] == expected
    [sorted_df] = scratch_writes("seqs")
    assert sorted_df.count() == len({seq // 64 for seq in seqs})
