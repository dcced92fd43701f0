"""Evaluate models against held-out or synthetic ground truth, and on edge-case and empty tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tallypress.models.communities import BipartiteCommunities
from tallypress.plans import learning
from tallypress.sources.outputs import OutputFolder
from tallypress.support.session import using_settings
from tallypress.support.skew import TASK_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_rows,
    make_request,
    get_shuffle_keys,
    table,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def area_under_curve(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def is_held_out(id_, name):
    return hashlib.sha256(f"{id_}:{name}".encode()).hexdigest()[0] in "012"


def split_train_holdout(source):
    """Split unambiguous votes into training and holdout sets, each as {(id, name): status}."""
    article_ids = {row[0] for row in read_rows(source, "article")}
    statuses_by_key = defaultdict(set)
    for id_, name, status in read_rows(source, "liker"):
        if id_ in article_ids and name is not None and status in (1, -1):
            statuses_by_key[id_, name].add(status)
    splits = {}, {}
    for key, statuses in statuses_by_key.items():
        if len(statuses) == 1:
            splits[is_held_out(*key)][key] = statuses.pop()
    return splits


def test_vote_prediction_meets_auc_threshold(spark, sample_tables, tmp_path):
    predictions = learning.predict_vote(spark, sample_tables, tmp_path).collect()
    _, held_out = split_train_holdout(sample_tables)
    assert sorted((row[:2], row.like_status) for row in predictions) == sorted(
        held_out.items()
    )
    auc = area_under_curve(
        [row[2] == 1 for row in predictions], [row[3] for row in predictions]
    )
    assert auc >= 0.65
    reported_metrics = OutputFolder(spark, tmp_path).facts["vote_quality"]
    assert reported_metrics["auc"] == pytest.approx(auc, abs=0.005)


def test_held_out_votes_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    rows = generate_edge_case_rows()
    rows["liker"] = [
        (i, n, -s if s and is_held_out(i, n) else s) for i, n, s in rows["liker"]
    ]
    before, after = (
        {
            row[:2]: row.like_probability
            for row in learning.predict_vote(spark, source).collect()
        }
        for source in (awkward_tables, write_tables(tmp_path, **rows))
    )
    assert before and all(0 <= probability <= 1 for probability in before.values())
    assert after == pytest.approx(before)


def test_removal_model_meets_auc_threshold_and_can_be_reloaded(
    spark, larger_tables, tmp_path
):
    risks_pdf = learning.predict_removal(spark, larger_tables, tmp_path).toPandas()
    article_ids = [row[0] for row in read_rows(larger_tables, "article")]
    assert sorted(risks_pdf.id_article) == sorted(
        id_ for id_ in article_ids if id_ % 5 == 0
    )
    auc = area_under_curve(risks_pdf.targeted, risks_pdf.risk)
    assert auc >= 0.75
    reported_metrics = OutputFolder(spark, tmp_path).facts["removal_quality"]
    assert reported_metrics["auc"] == pytest.approx(auc, abs=0.005)

    scores = dict(learning.score_removal_risk(spark, larger_tables, tmp_path).collect())
    assert sorted(scores) == sorted(article_ids)
    assert [scores[id_] for id_ in risks_pdf.id_article] == pytest.approx(
        list(risks_pdf.risk)
    )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, awkward_tables, tmp_path):
    rows = generate_edge_case_rows()
    held_out = [row[0] for row in rows["article"] if row[0] % 5 == 0]
    rows["request_log"] += [
        make_request(id_, "DELETE", "mod", "moderator", id=id_) for id_ in held_out
    ]
    before, after = (
        sorted(learning.predict_removal(spark, source).collect())
        for source in (awkward_tables, write_tables(tmp_path, **rows))
    )
    assert [row.id_article for row in before] == held_out
    assert all(row.targeted for row in after) and not all(
        row.targeted for row in before
    )
    assert [row.risk for row in after] == pytest.approx([row.risk for row in before])


def validate_recommendations(result_df, source):
    """Check that recommendations are complete, unseen and ranked; return article ids by user."""
    training, _ = split_train_holdout(source)
    article_ids = {row[0] for row in read_rows(source, "article")}
    vote_counts = Counter(name for _, name in training)
    rows_by_user = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_user[row.username].append(row)
    assert set(rows_by_user) == {
        name for (_, name), status in training.items() if status == 1
    }
    for name, user_rows in rows_by_user.items():
        _, ranks, ids, scores = map(list, zip(*user_rows))
        assert ranks == list(
            range(1, min(10, len(article_ids) - vote_counts[name]) + 1)
        )
        assert len(article_ids.intersection(ids)) == len(ids)
        assert not any((id_, name) in training for id_ in ids)
        assert scores == sorted(scores, reverse=True)
    return {
        name: [row.id_article for row in user_rows]
        for name, user_rows in rows_by_user.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, sample_tables, tmp_path):
    recommendations_df = learning.recommend_articles(spark, sample_tables, tmp_path)
    recommendations = validate_recommendations(recommendations_df, sample_tables)
    training, held_out = split_train_holdout(sample_tables)
    like_counts = Counter(id_ for (id_, _), status in training.items() if status == 1)
    popular_ids = sorted(like_counts, key=lambda id_: (-like_counts[id_], id_))
    eval_users = {name for (_, name), status in held_out.items() if status == 1} & set(
        recommendations
    )

    def compute_metrics(ids_by_user):
        hits = [
            any(held_out.get((id_, name)) == 1 for id_ in ids_by_user[name])
            for name in eval_users
        ]
        distinct_articles = len(
            {id_ for name in eval_users for id_ in ids_by_user[name]}
        )
        return {
            "users": len(eval_users),
            "hit_rate": np.mean(hits),
            "distinct_articles": distinct_articles,
        }

    model_metrics = compute_metrics(recommendations)
    baseline_metrics = compute_metrics(
        {n: [i for i in popular_ids if (i, n) not in training][:10] for n in eval_users}
    )
    assert model_metrics["hit_rate"] >= 1.5 * baseline_metrics["hit_rate"]
    assert (
        model_metrics["distinct_articles"] >= 5 * baseline_metrics["distinct_articles"]
    )
    metadata = OutputFolder(spark, tmp_path).facts
    assert metadata["recommendation_quality"] == pytest.approx(model_metrics)
    assert metadata["baseline_quality"] == pytest.approx(baseline_metrics)


@pytest.mark.usefixtures("split_hot_keys")
def test_recommendation_lists_are_full_unless_candidates_are_exhausted(
    spark, awkward_tables
):
    assert validate_recommendations(
        learning.recommend_articles(spark, awkward_tables), awkward_tables
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_assigns_opposing_voters_to_different_communities(spark, tmp_path):
    rng = random.Random(0)
    votes = [(0, None, 1), (99, "left0", 1)]
    for group, sign in [("left", 1), ("right", -1)]:
        for name in (f"{group}{n}" for n in range(60)):
            votes.append((0, name, 1))
            votes += [
                (id_, name, sign * (-1) ** id_) for id_ in rng.sample(range(1, 13), 9)
            ]
    articles = [(id_, timestamp_at(0), "", None) for id_ in range(13)]
    source = write_tables(tmp_path / "in", article=articles, liker=votes)
    members = learning.voter_communities(spark, source, tmp_path / "out").collect()
    assert Counter((row.username[0], row.camp) for row in members) == {
        ("l", "left0"): 60,
        ("r", "right0"): 60,
    }
    assert (
        OutputFolder(spark, tmp_path / "out").facts["camp_quality"]["modularity"] > 0.4
    )


def test_community_detection_iterates_to_convergence_on_sparse_graphs(spark):
    rng = random.Random(0)
    votes = [
        (1000 * group + id_, f"{group}-{n}", 1)
        for group in range(6)
        for n in range(150)
        for id_ in rng.sample(range(60), 5)
    ]
    communities = BipartiteCommunities(table(spark, "liker", votes), ["id_article"])
    community_sizes = Counter(
        (row.username[0], row.label) for row in communities.voters.collect()
    )
    assert list(community_sizes.values()) == [150] * 6 and communities.passes > 5


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    source = request.getfixturevalue(tables)
    users_pdf = learning.segment_users(spark, source).toPandas().set_index("username")
    log = {row for row in read_rows(source, "request_log") if row[3] == "valid"}
    request_counts = Counter((row[4], row[2]) for row in log if row[4] is not None)
    assert sorted(users_pdf.index) == sorted({name for name, _ in request_counts})
    methods = ["GET", "POST", "PUT", "PATCH", "DELETE"]
    counts = users_pdf.drop(columns="segment").to_numpy()
    assert counts.tolist() == [
        [request_counts[name, method] for method in methods] for name in users_pdf.index
    ]

    features = np.log1p(counts)
    labels = users_pdf.segment.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (
        (features - features.mean(axis=0)) ** 2
    ).sum() / 2


def test_flags_activity_spikes_but_not_consistently_high_activity(spark, tmp_path):
    # All accounts and logins in this test are synthetic.
    rng = random.Random(0)
    daily_patterns = {f"user{n}": ["GET"] * 4 + ["PATCH"] for n in range(30)} | {
        "busy": ["DELETE"] * 40
    }
    actions = [
        (name, day, method)
        for name, methods in daily_patterns.items()
        for day in range(20)
        for method in methods
        if rng.random() < 0.8
    ]
    actions += [("user3", 11, "DELETE")] * 25
    logins = [(name, day, True) for name in daily_patterns for day in range(20)]
    logins += [("user7", 4, False)] * 30
    source = write_tables(
        tmp_path,
        utilisateur=[(name, "publisher") for name in daily_patterns],
        request_log=[
            make_request(
                seq, method, name, ts=timestamp_at((day + 0.5) * SECONDS_PER_DAY)
            )
            for seq, (name, day, method) in enumerate(actions)
        ],
        login_log=[
            (
                seq,
                timestamp_at((day + 0.5) * SECONDS_PER_DAY),
                "POST",
                name,
                password_ok,
            )
            for seq, (name, day, password_ok) in enumerate(logins)
        ],
    )
    daily_scores = learning.account_anomalies(spark, source).collect()
    assert len(daily_scores) == len(daily_patterns) * 20
    assert {
        (row.username, row.day, row.main_signal) for row in daily_scores if row.flagged
    } == {
        ("user3", timestamp_at(11.5 * SECONDS_PER_DAY).date(), "deletes"),
        ("user7", timestamp_at(4.5 * SECONDS_PER_DAY).date(), "failed_logins"),
    }


def test_anomaly_scores_are_finite_on_edge_case_tables(spark, awkward_tables):
    daily_scores = learning.account_anomalies(spark, awkward_tables).collect()
    assert daily_scores and len({row[:2] for row in daily_scores}) == len(daily_scores)
    assert all(0 <= row.score < float("inf") for row in daily_scores)


@pytest.mark.parametrize(
    "job",
    [
        learning.predict_vote,
        learning.predict_removal,
        learning.recommend_articles,
        learning.voter_communities,
        learning.segment_users,
        learning.account_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_label_propagation_groups_in_one_shuffle_and_is_unaffected_by_skew(
    spark, scratch_writes
):
    rows = [(id_, f"u{n}", 1) for n in range(12) for id_ in (0, 1 + n % 3, 11 + n % 3)]
    votes_df = table(spark, "liker", rows + [(id_, "busy", 1) for id_ in range(20)])
    communities = BipartiteCommunities(votes_df, ["id_article"])
    for labels_df in scratch_writes("voter-labels") + scratch_writes("item-labels"):
        assert max(map(len, get_shuffle_keys(labels_df))) == 1
    with using_settings(spark, {TASK_ROWS_SETTING: "6"}):
        assert_rows_equal(
            BipartiteCommunities(votes_df, ["id_article"]).voters,
            communities.voters.collect(),
        )
