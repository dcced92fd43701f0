"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tallypress.models.recommender import Recommender
from tallypress.operators import views
from tallypress.operators.traffic import draw_audit_sample
from tallypress.plans import (
    changes,
    engagement,
    history,
    logins,
    sample_logs,
    traffic,
    votes,
)
from tallypress.sources.outputs import OutputFolder, Upsert
from tallypress.sources.tables import read_tables
from tallypress.streaming.live_tables import LiveTables
from tallypress.support.session import using_settings
from tests.helpers import assert_rows_equal, timestamp_at, get_shuffle_keys, table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_feed_scans_and_shuffles_each_table_once(spark, sample_tables, plan_of):
    plan = plan_of(
        views.moderator_feed(*read_tables(spark, sample_tables, "article", "liker"))
    )
    assert steps(plan, "Scan") == 2 and steps(plan, "Exchange") == 2


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (votes.vote_counts, "username"),
        (engagement.author_scorecard, "contenu"),
        (traffic.traffic_rollup, "contenu"),
        (logins.user_roles, "password"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, plan_of, job, column):
    schemas = re.findall(r"ReadSchema: .*", plan_of(job(spark, sample_tables)))
    assert schemas and not any(column in schema for schema in schemas)


def test_vote_validation_does_not_read_content_column(spark, sample_tables, plan_of):
    assert "contenu" not in plan_of(
        changes.open_replay(spark, sample_tables).accepted_votes()
    )


def test_log_filters_are_pushed_down(spark, sample_tables, plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", plan_of(traffic.id_scan_runs(spark, sample_tables))
    )
    assert (
        "EqualTo(method,GET)" in pushed_filters
        and "EqualTo(auth,valid)" in pushed_filters
    )


def sample_by_sorting_all_requests(spark, source):
    return draw_audit_sample(*read_tables(spark, source, "request_log"), margin=0)


@pytest.mark.parametrize(
    "job", [engagement.top_articles_by_month, sample_by_sorting_all_requests]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_tables, plan_of, job
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(job(spark, sample_tables))
    )


def test_tokens_are_decoded_once_and_not_shuffled(spark, sample_tables, plan_of):
    plan = plan_of(sample_logs.token_usage(spark, sample_tables))
    assert plan.count("from_json(") == 1
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search(
        r"\b(token|headers|segments)#", str(shuffle_inputs)
    )


@pytest.mark.parametrize(
    "job",
    [
        history.read_responses,
        sample_logs.audit_tokens,
        logins.requests_without_login,
        logins.concurrent_sessions,
        traffic.read_to_vote_funnel,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(
    spark, sample_tables, plan_of, job
):
    assert not re.search(
        "Python|NestedLoop|Cartesian", plan_of(job(spark, sample_tables))
    )


def test_small_key_lookup_does_not_shuffle_stored_table(spark, tmp_path, capsys):
    folder = OutputFolder(spark, tmp_path)
    df = spark.range(100_000).selectExpr("id AS k", "id AS v")
    folder.commit({"t": df})
    folder.commit({"t": Upsert(df, ["k"])})
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        folder.read_matching("t", spark.range(3).toDF("k"), ["k"]).explain()
    lines = capsys.readouterr().out.splitlines()
    scan_parents = [
        parent for parent, line in zip(lines, lines[1:]) if "FileScan" in line
    ]
    assert scan_parents and not any("Exchange" in line for line in scan_parents)
    assert sum("BroadcastHashJoin" in line for line in lines) >= len(scan_parents)


def test_batch_lookup_prunes_key_range_partitions(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr("tallypress.sources.outputs._PLAIN_BYTES", 0)
    article = spark.range(0, 5 << 20, 1 << 18).selectExpr(
        "id AS id_article", "'ana' AS username"
    )
    live = LiveTables(OutputFolder(spark, tmp_path))
    live.start_from(article, article.selectExpr("*", "1 AS like_status"), last_id=0)
    keys_df = spark.range(1 << 20, 4 << 20, 2 << 20).toDF("id_article")
    live.folder.commit({"article": Upsert(article.limit(1), ["id_article"])})
    for name in ("article", "liker", "counts"):
        matched_df = live.folder.read_matching(name, keys_df, ["id_article"])
        filters = re.findall(r"PartitionFilters: .*", plan_of(matched_df))
        assert filters and all(
            re.search(r"key_range#\w+ IN \((1,3|3,1)\)", f) for f in filters
        )
        assert matched_df.count() == 2 and live.folder.read(name).count() == 20


def test_recommendation_candidates_are_merged_and_ranked_in_one_shuffle(spark):
    article = table(
        spark, "article", [(id_, timestamp_at(0), "", "ana") for id_ in (1, 2, 3)]
    )
    liker = table(spark, "liker", [(1, "ana", 1), (1, "bo", 1), (2, "bo", 1)])
    ranked_df = Recommender(liker, article).recommend()
    user_shuffles = [
        keys
        for keys in get_shuffle_keys(ranked_df)
        if "username" in keys and "top" not in keys
    ]
    assert user_shuffles == [["username"]]
    assert_rows_equal(
        ranked_df.drop("score"), [("ana", 1, 2), ("ana", 2, 3), ("bo", 1, 3)]
    )
