"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallypress.plans import (
    changes,
    changes_sql,
    decoding,
    decoding_sql,
    engagement,
    engagement_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    logins,
    logins_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    recovery,
    recovery_sql,
    sample_logs,
    screening,
    screening_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    votes,
    votes_sql,
)
from tallypress.support.scratch import scratch_scope
from tallypress.support.session import using_settings
from tests.helpers import FORCE_SKEW_SETTINGS, assert_matches_sql

JOBS_WITH_SQL = [
    (feeds.moderator_feed, feeds_sql.MODERATOR_FEED),
    (feeds.publisher_feed, feeds_sql.PUBLISHER_FEED),
    (feeds.public_feed, feeds_sql.PUBLIC_FEED),
    (feeds.moderator_detail, feeds_sql.MODERATOR_DETAIL),
    (feeds.publisher_detail, feeds_sql.PUBLISHER_DETAIL),
    (feeds.public_detail, feeds_sql.PUBLIC_DETAIL),
    (feeds.role_view, feeds_sql.ROLE_VIEW),
    (votes.vote_counts, votes_sql.VOTE_COUNTS),
    (votes.voter_lists, votes_sql.VOTER_LISTS),
    (votes.voter_pages, votes_sql.VOTER_PAGES),
    (votes.vote_totals, votes_sql.VOTE_TOTALS),
    (votes.vote_lookup, votes_sql.VOTE_LOOKUP),
    (votes.articles_with_votes, votes_sql.ARTICLES_WITH_VOTES),
    (votes.article_turnout, votes_sql.ARTICLE_TURNOUT),
    (votes.counts_after_vote_log, votes_sql.COUNTS_AFTER_VOTE_LOG),
    (votes.vote_transitions, votes_sql.VOTE_TRANSITIONS),
    (votes.daily_vote_totals, votes_sql.DAILY_VOTE_TOTALS),
    (screening.screen_requests, screening_sql.SCREEN_REQUESTS),
    (screening.check_role, screening_sql.ROLE_CHECKS),
    (screening.check_exists, screening_sql.EXISTENCE_CHECKS),
    (screening.check_owner, screening_sql.OWNER_CHECKS),
    (screening.check_content, screening_sql.CONTENT_CHECKS),
    (screening.decode_vote, screening_sql.REQUESTED_VOTES),
    (changes.insert_articles, changes_sql.ARTICLES_AFTER_INSERTS),
    (changes.update_articles, changes_sql.ARTICLES_AFTER_EDITS),
    (changes.upsert_votes, changes_sql.VOTES_AFTER_UPSERTS),
    (changes.delete_as_moderator, changes_sql.ARTICLES_AFTER_MODERATOR_DELETES),
    (changes.delete_as_owner, changes_sql.ARTICLES_AFTER_OWNER_DELETES),
    (changes.apply_changes, changes_sql.FINAL_ARTICLES),
    (changes.apply_changes_votes, changes_sql.FINAL_VOTES),
    (changes.apply_changes_in_batches, changes_sql.BATCH_LEDGER),
    (sample_logs.raw_log_to_feed, changes_sql.FEED_AFTER_RAW_LOG),
    (history.audit_requests, history_sql.REQUEST_OUTCOMES),
    (history.affected_rows, history_sql.AFFECTED_ROWS),
    (history.article_lifetimes, history_sql.ARTICLE_LIFETIMES),
    (history.list_sizes, history_sql.LIST_SIZES),
    (history.state_after_write, history_sql.STATE_AFTER_WRITE),
    (history.read_responses, history_sql.READ_RESPONSES),
    (history.article_versions, history_sql.ARTICLE_VERSIONS),
    (history.feed_as_of, history_sql.FEED_AT_MIDPOINT),
    (history.feed_changes, history_sql.FEED_CHANGES),
    (history.moderator_actions, history_sql.MODERATOR_ACTIONS),
    (history.outdated_votes, history_sql.OUTDATED_VOTES),
    (recovery.compact_request_log, recovery_sql.RECOVERY_LOG),
    (recovery.rollback_forged_writes, recovery_sql.REPAIRED_ARTICLES),
    (decoding.ingest_params, decoding_sql.URL_PARAMETERS),
    (decoding.ingest_bodies, decoding_sql.DECODED_BODIES),
    (decoding.extract_claims, decoding_sql.CLAIMS),
    (sample_logs.audit_tokens, decoding_sql.TOKEN_VERDICTS),
    (sample_logs.decode_raw_log, decoding_sql.DECODED_REQUESTS),
    (sample_logs.token_usage, decoding_sql.TOKEN_USAGE),
    (sample_logs.tampered_tokens, decoding_sql.TAMPERED_TOKENS),
    (logins.user_roles, logins_sql.USER_ROLES),
    (logins.login_sessions, logins_sql.LOGIN_SESSIONS),
    (logins.concurrent_sessions, logins_sql.CONCURRENT_SESSIONS),
    (logins.suspicious_logins, logins_sql.SUSPICIOUS_LOGINS),
    (logins.requests_without_login, logins_sql.REQUESTS_WITHOUT_LOGIN),
    (logins.stale_role_requests, logins_sql.STALE_ROLE_REQUESTS),
    (quality.profile_tables, quality_sql.COLUMN_PROFILES),
    (quality.compact_log, quality_sql.DISTINCT_REQUESTS),
    (quality.load_snapshot, quality_sql.LOAD_OUTCOMES),
    (quality.live_votes, quality_sql.LIVE_VOTES),
    (quality.repair_votes, quality_sql.REPAIRED_VOTES),
    (quality.integrity_report, quality_sql.INTEGRITY_REPORT),
    (engagement.author_scorecard, engagement_sql.AUTHOR_SCORECARD),
    (engagement.voter_profile, engagement_sql.VOTER_PROFILE),
    (engagement.top_articles_by_month, engagement_sql.TOP_ARTICLES_BY_MONTH),
    (engagement.moderation_queue, engagement_sql.MODERATION_QUEUE),
    (engagement.author_retention, engagement_sql.AUTHOR_RETENTION),
    (traffic.traffic_rollup, traffic_sql.TRAFFIC_ROLLUP),
    (traffic.audit_sample, traffic_sql.AUDIT_SAMPLE),
    (traffic.read_to_vote_funnel, traffic_sql.READ_TO_VOTE_FUNNEL),
    (traffic.id_scan_runs, traffic_sql.ID_SCAN_RUNS),
    (traffic.dislike_bursts, traffic_sql.DISLIKE_BURSTS),
    (network.related_articles, network_sql.RELATED_ARTICLES),
    (network.lockstep_voters, network_sql.LOCKSTEP_VOTERS),
    (network.author_reputation, network_sql.AUTHOR_REPUTATION),
    (network.vote_rings, network_sql.VOTE_RINGS),
    (network.dense_vote_core, network_sql.DENSE_VOTE_CORE),
    (streams.stream_current_votes, streams_sql.CURRENT_VOTES),
    (streams.stream_vote_counts, streams_sql.CURRENT_COUNTS),
    (streams.stream_trending_articles, streams_sql.TRENDING_ARTICLES),
    (sample_logs.stream_token_audit, streams_sql.HOURLY_TOKEN_STATES),
    (streams.stream_login_alerts, streams_sql.LOGIN_ALERTS),
    (streams.stream_session_writes, streams_sql.SESSION_WRITES),
    (streams.stream_user_visits, streams_sql.USER_VISITS),
    (streams.stream_apply_changes, streams_sql.LIVE_ARTICLES),
]

TABLE_FIXTURES = ["sample_tables", "awkward_tables", "empty_tables"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle.

    On the edge-case tables, hot keys are split and every job must return at least one row.
    """

    def compare(job, sql, source, is_edge_case):
        session = spark.newSession()
        with scratch_scope(), using_settings(
            session, FORCE_SKEW_SETTINGS if is_edge_case else {}
        ):
            assert_matches_sql(
                job(session, source), sql, source, at_least=int(is_edge_case)
            )

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.function is test_job_matches_sql:
            job, sql, tables = (
                item.callspec.params[name] for name in ("job", "sql", "tables")
            )
            source = request.getfixturevalue(tables)
            futures[job, tables] = pool.submit(
                compare, job, sql, source, tables == TABLE_FIXTURES[1]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL]
)
def test_job_matches_sql(comparisons, job, sql, tables):
    comparisons[job, tables].result()
