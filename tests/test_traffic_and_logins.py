"""Test time window boundaries and sampling in the log reports."""

import pytest

from tallypress.operators import abuse, traffic
from tallypress.plans import traffic_sql
from tallypress.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_request,
    table,
)

MICROSECOND = 0.000001


@pytest.fixture
def users(spark):
    return table(spark, "utilisateur", [("ana", "publisher")])


def login_log(spark, *attempts):
    """Build a login log for one account from (seconds, password_ok) pairs, duplicating each row."""
    rows = [
        (seq, timestamp_at(seconds), "POST", "ana", ok)
        for seq, (seconds, ok) in enumerate(attempts)
    ]
    return table(spark, "login_log", rows + rows)


@pytest.mark.parametrize("margin", [0.5, 3])
def test_audit_sample_is_unchanged_when_first_pass_undersamples(
    spark, awkward_tables, margin
):
    sample_df = traffic.draw_audit_sample(
        read_table(spark, awkward_tables, "request_log"), margin=margin
    )
    assert_matches_sql(sample_df, traffic_sql.AUDIT_SAMPLE, awkward_tables)


def test_conversion_requires_vote_within_30_minutes_after_read(spark):
    def make_read(seq, id_, seconds):
        return make_request(seq, "GET", "ana", id=id_, ts=timestamp_at(seconds))

    def make_vote(seq, id_, seconds):
        return make_request(
            seq, "PATCH", "ana", id=id_, vote=1, ts=timestamp_at(seconds)
        )

    log = [make_read(1, 1, 7), make_vote(2, 1, 1807)]
    log += [make_read(3, 2, 7), make_vote(4, 2, 1807 + MICROSECOND)]
    log += [make_vote(5, 3, 8), make_read(6, 3, 7)]
    log += [make_read(7, 4, 5), make_vote(8, 4, 9), make_read(9, 4, 6)]
    funnel_df = traffic.build_read_to_vote_funnel(table(spark, "request_log", log))
    assert_rows_equal(
        funnel_df.select("id_article", "converted"), [(1, 1), (2, 0), (3, 0), (4, 1)]
    )


def test_burst_excludes_window_start_and_reports_earliest_peak(spark):
    votes = [
        (0, -1),
        (0, 1),
        (MICROSECOND, -1),
        (600, -1),
        (600, -1),
        (600, 1),
        (601, -1),
    ]
    log = [
        (seq, timestamp_at(seconds), 1, "ana", status)
        for seq, (seconds, status) in enumerate(votes)
    ]
    bursts_df = abuse.find_dislike_bursts(table(spark, "vote_log", log), min_dislikes=3)
    assert_rows_equal(bursts_df, [(1, timestamp_at(600), 3, 1, 1)])
