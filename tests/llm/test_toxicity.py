"""Test toxicity models on held-out texts. All insults and group names are fictional."""

import random
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest

from tallypress.llm import toxicity
from tallypress.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ["grubbish", "slurvy"]
GROUPS = ["florbians", "quexites"]


def make_labeled_comments(seed, count):
    """Yield comments where each insult is toxic for only one group, so no single word is predictive."""
    rng = random.Random(seed)
    for doc_id in range(count):
        insult_idx = rng.randrange(2)
        group_idx = rng.randrange(2)
        text = f"{generate_text(rng, 8)} {GROUPS[group_idx]} {generate_text(rng, 4)} {INSULTS[insult_idx]}"
        yield doc_id, text, int(insult_idx == group_idx)


def compute_accuracy(spark, model, rows):
    scored = score_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), model
    ).collect()
    return sum(row.predicted == rows[row.doc_id][2] for row in scored) / len(rows)


def fit(spark, rows, extra_labels=(), **kwargs):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(row[0], row[2]) for row in rows] + list(extra_labels)
    )
    return fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df, **kwargs
    )


def test_learns_pairwise_term_interactions(spark):
    model = fit(spark, list(make_labeled_comments(0, 800)))
    test_rows = list(make_labeled_comments(1, 200))
    assert compute_accuracy(spark, model, test_rows) >= 0.97
    assert (
        compute_accuracy(spark, replace(model, factors=0 * model.factors), test_rows)
        <= 0.65
    )


def test_learns_interactions_of_terms_that_are_neither_predictive_nor_frequent(spark):
    preamble = " ".join(f"w{n}" for n in range(300))
    train_rows, test_rows = (
        [
            (n, f"{preamble} {text}", toxic)
            for n, text, toxic in make_labeled_comments(seed, count)
        ]
        for seed, count in [(0, 800), (1, 200)]
    )
    assert compute_accuracy(spark, fit(spark, train_rows), test_rows) >= 0.97


def test_learns_large_vocabulary_of_predictive_terms(spark):
    rng = random.Random(6)
    insults = ["".join(rng.choices("bcdfghjlpqrsvwxz", k=9)) for _ in range(300)]
    rows = [
        (n, f"{generate_text(rng, 6)} {insults[n // 2 % 300] * (n % 2)}", n % 2)
        for n in range(7800)
    ]
    assert compute_accuracy(spark, fit(spark, rows[600:]), rows[:600]) >= 0.98


def test_does_not_overfit_common_words_on_small_noisy_training_set(spark):
    rng = random.Random(4)
    insults = ["grub", "slur", "fnob", "wrex", "plog", "drek"]
    rows = [
        (
            n,
            " ".join([generate_text(rng, 150), *rng.sample(insults, 2 * (n % 8 == 0))]),
            int(n % 8 == 0),
        )
        for n in range(1100)
    ]
    model = fit(
        spark, [(n, text, toxic or int(n % 100 == 1)) for n, text, toxic in rows[800:]]
    )
    assert compute_accuracy(spark, model, rows[:800]) >= 0.98
    assert (
        compute_accuracy(spark, replace(model, factors=0 * model.factors), rows[:800])
        >= 0.98
    )


def test_detection_is_case_insensitive_for_non_ascii_text(spark):
    rng = random.Random(5)
    suffixes = [" grüßlich", " жубрый", "", "", "", ""]
    rows = [
        (n, generate_text(rng, 20) + suffixes[n % 6], int(n % 6 < 2))
        for n in range(300)
    ]
    uppercase_rows = [(n, text.upper(), toxic) for n, text, toxic in rows[:60]]
    assert compute_accuracy(spark, fit(spark, rows[60:]), uppercase_rows) == 1


@pytest.mark.usefixtures("as_if_large")
def test_model_fitted_on_sample_scores_edge_case_rows_without_truncation(spark):
    rng = random.Random(2)
    suffixes = ["", "ly", "ness", "er"]
    rows = [
        (
            n,
            generate_text(rng, 30) + f" grubbish{rng.choice(suffixes)}" * (n % 8 == 0),
            int(n % 8 == 0),
        )
        for n in range(900)
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (8, 1), (10**6, 1)]
    model = fit(spark, rows + rows[:5], edge_case_labels, max_examples=400)

    edge_cases = make_edge_case_documents("Grubbishest!")
    is_toxic = [(text or "").endswith("!") for _, text in edge_cases]
    scored = score_toxicity(make_documents_df(spark, edge_cases), model).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert_rows_equal(
        [row[::2] for row in scored],
        [(row[0], int(t)) for row, t in zip(edge_cases, is_toxic)],
    )
    non_toxic_df = make_documents_df(
        spark, [row for row, toxic in zip(edge_cases, is_toxic) if not toxic]
    )
    assert_rows_equal(
        drop_toxic(make_documents_df(spark, edge_cases), model), non_toxic_df.collect()
    )


@pytest.mark.parametrize(
    ("rows", "score"),
    [
        ([], 0.1),
        ([(n, f"text {n}", 0) for n in range(9)], 0.01),
        ([(1, None, 0), (2, "", 1)], 0.5),
    ],
)
def test_insufficient_training_data_falls_back_to_smoothed_prior(spark, rows, score):
    model = fit(spark, rows)
    scores_df = score_toxicity(
        make_documents_df(spark, [(1, "any text"), (2, None)]), model
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [score, score], abs=1e-4
    )
    assert_rows_equal(score_toxicity(make_documents_df(spark, []), model), [])


def test_training_examples_are_not_held_in_memory(spark, monkeypatch):
    preamble = " ".join(f"w{n}" for n in range(3000))
    rows = [
        (n, f"{preamble} {text}", toxic)
        for n, text, toxic in make_labeled_comments(0, 400)
    ]
    original_train = toxicity._train
    memory_ratios = []

    def spy_train(examples, *args):
        memory_ratios.append(
            tracemalloc.get_traced_memory()[0] / (1 + sum(r.nbytes for r in examples))
        )
        return original_train(examples, *args)

    monkeypatch.setattr(toxicity, "_train", spy_train)
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    labels_df = make_df(spark, LABELS_SCHEMA, [(row[0], row[2]) for row in rows])
    tracemalloc.start()
    try:
        fit_toxicity(docs_df, labels_df, steps=2)
    finally:
        tracemalloc.stop()
    assert memory_ratios[0] < 0.5
