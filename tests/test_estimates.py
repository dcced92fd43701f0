"""Check that each estimate is within its error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallypress.operators import sketches
from tallypress.plans import estimates
from tallypress.sources.outputs import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_rows,
    make_request,
    write_tables,
)


@pytest.fixture(params=["larger_tables", "awkward_tables", "empty_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_estimates_active_users_for_any_window_size(spark, source, tmp_path):
    users_by_day = defaultdict(set)
    for _, ts, _, auth, name, *_ in read_rows(source, "request_log"):
        if auth == "valid" and name is not None:
            users_by_day[ts.date()].add(name)

    def expected_count(days, end_date):
        return approx_estimate(
            len(
                set().union(
                    *(
                        users_by_day.get(end_date - timedelta(n), ())
                        for n in range(days)
                    )
                )
            )
        )

    weekly_df = estimates.approx_active_users(spark, source, tmp_path)
    twenty_day_df = sketches.estimate_active_users(
        OutputFolder(spark, tmp_path).read("user_sketches"), days=20
    )
    for result_df, days in [(weekly_df, 7), (twenty_day_df, 20)]:
        expected = [
            (day, expected_count(1, day), expected_count(days, day))
            for day in sorted(users_by_day)
        ]
        assert sorted(map(tuple, result_df.collect())) == expected


def test_estimates_author_reach(spark, source):
    authors = {
        row[0]: row[3] for row in read_rows(source, "article") if row[3] is not None
    }
    interactions = [row[:2] for row in read_rows(source, "liker")]
    for _, _, method, auth, name, _, id_, *_ in read_rows(source, "request_log"):
        if (method, auth) == ("GET", "valid"):
            interactions.append((id_, name))
    audience = defaultdict(set)
    for id_, name in interactions:
        audience[authors.get(id_)].add(name)
    expected = [
        (author, count, approx_estimate(len(audience[author] - {None})))
        for author, count in sorted(Counter(authors.values()).items())
    ]
    assert (
        sorted(map(tuple, estimates.approx_author_reach(spark, source).collect()))
        == expected
    )


def test_estimates_vote_quantiles(spark, source):
    vote_counts = Counter(
        id_ for id_, _, status in read_rows(source, "liker") if status in (1, -1)
    )
    counts_by_month = defaultdict(list)
    for id_, published_at, *_ in read_rows(source, "article"):
        counts_by_month[published_at.date().replace(day=1)].append(vote_counts[id_])
    result = estimates.approx_vote_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (m, len(c)) for m, c in counts_by_month.items()
    )
    for month, num_articles, *values in result:
        for quantile, value in zip([0.5, 0.9, 0.99], values):
            assert value in counts_by_month[month]
            assert (
                sum(count < value for count in counts_by_month[month]) / num_articles
                <= quantile + 0.01
            )
            assert (
                sum(count <= value for count in counts_by_month[month]) / num_articles
                >= quantile - 0.01
            )


def assert_hot_articles(result_df, counts):
    estimated_counts = dict(result_df.collect())
    total = counts.total()
    assert {id_ for id_, count in counts.items() if count >= 0.005 * total} <= set(
        estimated_counts
    )
    for id_, estimate in estimated_counts.items():
        assert (
            counts[id_] >= 0.003 * total
            and abs(estimate - counts[id_]) <= 0.001 * total
        )


def test_finds_hot_articles(spark, source):
    counts = Counter(
        row[6] for row in read_rows(source, "request_log") if row[6] is not None
    )
    assert_hot_articles(estimates.approx_hot_articles(spark, source), counts)


def test_finds_hot_articles_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 190 = 0 THEN 0 WHEN id % 350 = 1 THEN 1 ELSE id END AS id_article"
    requests_df = spark.range(0, 400_000, numPartitions=8).selectExpr(id_expr)
    counts = Counter(requests_df.toArrow()["id_article"].to_pylist())
    assert_hot_articles(sketches.estimate_hot_articles(requests_df), counts)


def test_vote_filter_has_no_false_negatives_and_few_false_positives(
    spark, source, tmp_path
):
    stored_keys = {row[:2] for row in read_rows(source, "liker")}
    incoming_keys = {
        row[2:4] for row in read_rows(source, "vote_log") if row[3] is not None
    }
    result = estimates.approx_vote_exists(spark, source, tmp_path).collect()
    positive_keys = {row[:2] for row in result if row.maybe_stored}
    assert sorted(row[:2] for row in result) == sorted(incoming_keys)
    assert incoming_keys & stored_keys <= positive_keys
    assert (
        len(positive_keys - stored_keys) <= 0.02 * len(incoming_keys - stored_keys) + 10
    )

    repeat_votes = [
        (seq, timestamp_at(0), *key, 1)
        for seq, key in enumerate(stored_keys)
        if key[1] is not None
    ]
    next_source = write_tables(tmp_path / "later", vote_log=repeat_votes)
    screened_df = estimates.screen_votes(spark, next_source, vote_filter=tmp_path)
    assert screened_df.filter("maybe_stored").count() == len(repeat_votes)


def test_incremental_runs_merge_sketches_without_earlier_logs(spark, tmp_path):
    def run_daily_batch(day, *names):
        log = [
            make_request(n, "GET", name, ts=timestamp_at(day * 86_400))
            for n, name in enumerate(names)
        ]
        source = write_tables(tmp_path / "-".join(names), request_log=log)
        return estimates.approx_active_users(spark, source, tmp_path / "summaries")

    run_daily_batch(0, "ana", "bo")
    run_daily_batch(1, "bo", "cy")
    assert_rows_equal(run_daily_batch(1, "cy", "di").drop("day"), [(2, 2), (3, 4)])
