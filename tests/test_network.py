"""Tests for similarity joins and graph jobs on worst-case inputs for naive implementations."""

import random
import re
from itertools import combinations

import pytest

from tallypress.operators import graph, lockstep, related
from tallypress.plans import network, network_sql
from tallypress.sources.outputs import OutputFolder
from tallypress.sources.tables import read_tables
from tallypress.support import scratch
from tallypress.support.session import using_settings
from tallypress.support.skew import TASK_ROWS_SETTING
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    table,
    write_tables,
)


def articles(count):
    return [(n, timestamp_at(0), "", f"author{n % 7}") for n in range(count)]


@pytest.mark.parametrize("busy_above", [1, 30])
def test_blockwise_comparison_of_heavy_users_preserves_neighbours(
    spark, tmp_path, busy_above
):
    rng = random.Random(busy_above)
    like_probs = [1, 1, 0.9, 0.5, 0.3] + [0.02] * 60
    likes = [
        (n, f"u{u}", 1)
        for u, p in enumerate(like_probs)
        for n in range(200)
        if rng.random() < p
    ]
    source = write_tables(tmp_path, article=articles(200), liker=likes)
    liker, article = read_tables(spark, source, "liker", "article")
    related_df = related.find_related_articles(
        liker, article, busy_above=busy_above, block_size=70
    )
    assert_matches_sql(related_df, network_sql.RELATED_ARTICLES, source, at_least=1000)


def test_size_band_pruning_preserves_neighbours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(related, "_TILE_ROWS", 50)
    monkeypatch.setattr(related, "_TILE_COLUMNS", 8)
    rng = random.Random(3)
    like_probs = [rng.random() for _ in range(300)]
    likes = [
        (n, f"u{u}", 1)
        for n, p in enumerate(like_probs)
        for u in range(12)
        if rng.random() < p
    ]
    likes += [
        (n, f"fan{n}-{u}", 1)
        for n in range(300)
        for u in range(rng.choice([0, 0, 1, 9]))
    ]
    source = write_tables(tmp_path, article=articles(300), liker=likes)
    related_df = related.find_related_articles(
        *read_tables(spark, source, "liker", "article"), busy_above=9
    )
    assert_matches_sql(related_df, network_sql.RELATED_ARTICLES, source, at_least=1000)


def test_users_who_like_every_article_do_not_cause_pair_explosion(spark):
    count = 100_000
    article = spark.range(count).selectExpr("id AS id_article")
    liker = article.selectExpr(
        "*", "explode(array('a', 'b', 'c')) AS username", "1 AS like_status"
    )
    neighbours_df = related.find_related_articles(liker, article).filter(
        "id_article > 5"
    )
    assert_rows_equal(
        neighbours_df.groupBy("place", "related_id", "shared").count(),
        [(rank, rank - 1, 3, count - 6) for rank in range(1, 6)],
    )


def test_dissimilar_heavy_users_do_not_materialize_pairs(spark, tmp_path, monkeypatch):
    row_counts, original_store = [], scratch._store

    def store_spy(*args):
        stored_df, metrics = original_store(*args)
        row_counts[-1] += stored_df.count()
        return stored_df, metrics

    monkeypatch.setattr(scratch, "_store", store_spy)
    rng = random.Random(0)
    for count in (1200, 2400):
        row_counts.append(0)
        likes = [
            (n, f"u{u}", 1)
            for u in range(20)
            for n in range(count)
            if rng.random() < 0.5
        ]
        source = write_tables(
            tmp_path / str(count), article=articles(count), liker=likes
        )
        related_df = related.find_related_articles(
            *read_tables(spark, source, "liker", "article")
        )
        assert_matches_sql(
            related_df, network_sql.RELATED_ARTICLES, source, at_least=4 * count
        )
    assert row_counts[1] < 2.2 * row_counts[0] and row_counts[1] < 5 * len(likes)


@pytest.mark.parametrize(
    ("threshold", "sheet_votes"), [(0.7, 3), (0.35, 4096), (1.0, 8)]
)
def test_lockstep_voters_match_brute_force_jaccard(spark, threshold, sheet_votes):
    rng = random.Random(0)
    votes_by_user = {}
    for group in range(12):
        group_votes = {
            (rng.randrange(60), rng.choice([1, -1])) for _ in range(9 + 2 * group)
        }
        for member in range(8):
            extra_votes = {(rng.randrange(99), 1) for _ in range(member // 2)}
            sampled_votes = {
                vote for vote in group_votes if member < 2 or rng.random() < 0.9
            }
            votes_by_user[f"{group}-{member}"] = sampled_votes | extra_votes
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(votes_by_user.items()), 2)
        if min(len(x), len(y)) >= 10 and len(x & y) / len(x | y) >= threshold
    ]
    rows = [
        (id_, name, status)
        for name, votes in votes_by_user.items()
        for id_, status in votes
    ]
    liker = table(spark, "liker", rows + rows[:50])
    assert expected
    assert_rows_equal(
        lockstep.find_lockstep_voters(liker, threshold, sheet_votes=sheet_votes),
        expected,
    )


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain_df = spark.range(400).selectExpr(
        "concat('c', id) AS a", "concat('c', id + 1) AS b"
    )
    star_df = spark.range(300).selectExpr("'s' AS a", "concat('s', id) AS b")
    components_df = graph.connected_components(chain_df.union(star_df))
    nodes_df = components_df.selectExpr("component", "left(node, 1) AS kind", "degree")
    degree_sums_df = (
        nodes_df.groupBy("component", "kind").agg({"degree": "sum"}).drop("component")
    )
    assert_rows_equal(degree_sums_df, [("c", 800), ("s", 600)])


@pytest.mark.usefixtures("split_hot_keys")
def test_k_core_peeling_runs_to_convergence(spark, tmp_path):
    core_likes = [(n, f"core{u}", 1) for n in (0, 1) for u in (0, 1)]
    tail_likes = [(n + offset, f"tail{n}", 1) for n in range(1, 9) for offset in (0, 1)]
    source = write_tables(
        tmp_path / "in", liker=core_likes + tail_likes, article=articles(10)
    )
    core_articles_df = network.dense_vote_core(
        spark, source, tmp_path / "out", min_likes=2
    )
    core_voters_df = OutputFolder(spark, tmp_path / "out").read("core_voters")
    assert_rows_equal(core_articles_df, [(0, 2, 2), (1, 2, 3)])
    assert_rows_equal(core_voters_df, [("core0", 2, 2), ("core1", 2, 2)])


def test_later_k_core_iterations_prune_partitions_and_write_few_rows(
    spark, monkeypatch, capsys
):
    core_likes = [
        (100 + n, f"core{(n + offset) % 500}", 1)
        for n in range(500)
        for offset in (0, 1)
    ]
    tail_likes = [
        (n + offset, f"tail{n}", 1) for n in range(97, 100) for offset in (0, 1)
    ]
    iterations = []
    original_advance = scratch.IterationState.advance

    def advance_spy(state, rows, **measures):
        rows.explain("formatted")
        stored_df, metrics = original_advance(state, rows, **measures)
        iterations.append((capsys.readouterr().out, metrics["n"]))
        return stored_df, metrics

    monkeypatch.setattr(scratch.IterationState, "advance", advance_spy)
    liker = table(spark, "liker", core_likes + tail_likes)
    article = table(spark, "article", articles(600))
    with using_settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert graph.dense_vote_core(liker, article, min_likes=2)[0].count() == 500
    assert len(iterations) > 5 and all(row_count <= 4 for _, row_count in iterations)
    assert all(
        re.search(r"PartitionFilters: .*bucket#\d+ = \d", plan)
        for plan, _ in iterations[1:]
    )


def test_reputation_iterations_are_not_recomputed(spark, awkward_tables):
    liker, article = read_tables(spark, awkward_tables, "liker", "article")
    sc = spark.sparkContext

    def count_jobs(iterations):
        sc.setLocalProperty("spark.jobGroup.id", f"reputation-{iterations}")
        graph.author_reputation(liker, article, iterations)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"reputation-{iterations}"))

    assert count_jobs(10) - count_jobs(5) <= 2 * 5
