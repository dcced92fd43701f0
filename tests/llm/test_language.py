"""Test language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from tallypress.llm import language
from tallypress.llm.language import drop_unrecognised, fit_languages, identify_languages
from tallypress.support.scratch import scratch_scope
from tallypress.support.session import using_settings
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    LARGE_INPUT_SETTINGS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# The second language uses two scripts, which a single centroid could not represent.
LANGUAGE_BY_STYLE = {"ka": "first", "schw": "second", "ру": "second"}


def make_labeled_texts(seed, count):
    rng = random.Random(seed)
    styles = rng.choices(list(LANGUAGE_BY_STYLE), k=count)
    return [
        (
            n,
            generate_text(rng, rng.choice([4, 20, 200]), style),
            LANGUAGE_BY_STYLE[style],
        )
        for n, style in enumerate(styles)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "first"),
        (1, "12 34", "digits"),
        (2, "unlabelled words", None),
    ]
    train_rows = make_labeled_texts(0, 300)
    with scratch_scope(), using_settings(spark, LARGE_INPUT_SETTINGS):
        docs_df = make_documents_df(
            spark, train_rows + train_rows[:1] * 100 + edge_cases
        )
        return fit_languages(docs_df, examples_per_language=80)


def test_identifies_held_out_texts_in_every_script(spark, model):
    assert model.languages == ["first"] * 4 + ["second"] * 4
    test_rows = make_labeled_texts(1, 150)
    mislabeled_df = make_documents_df(
        spark, [(n, text, "wrong") for n, text, _ in test_rows]
    )
    predictions_df = identify_languages(mislabeled_df, model)
    assert_rows_equal(
        predictions_df.drop("score"), [(n, lang, False) for n, _, lang in test_rows]
    )


def test_out_of_distribution_texts_are_rejected_but_still_get_a_prediction(
    spark, model
):
    known_rows = [
        (1, generate_text(random.Random(2), 50).upper()),
        (2, generate_text(random.Random(3), 50, "ру")),
    ]
    docs_df = make_documents_df(
        spark,
        [*known_rows, (3, "ελληνικό κείμενο " * 20), (4, "xqy bbl fjj zyx " * 20)],
    )
    predictions = sorted(identify_languages(docs_df, model).collect())
    assert [row.rejected for row in predictions] == [False, False, True, True]
    assert all(
        row.lang_pred in model.languages and 0 <= row.score <= 1 for row in predictions
    )
    assert_rows_equal(
        drop_unrecognised(docs_df, model),
        make_documents_df(spark, known_rows).collect(),
    )
    assert_rows_equal(
        drop_unrecognised(docs_df, model, wanted=["second"]).select("doc_id"), [(2,)]
    )


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_documents("kaki tona") + [(-7, "12 + 3 😀 ́")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    rows_without_letters = [
        (doc_id, "und", 0.0, True) for doc_id in (-1, -2, -3, -7, None)
    ]
    assert_rows_equal(
        [row for row in predictions if row.lang_pred == "und"], rows_without_letters
    )
    [long_doc] = [row for row in predictions if row.doc_id == -5]
    assert (long_doc.lang_pred, long_doc.rejected) == ("first", False)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(4), 40, "schw").encode()
    expected, _ = language._NgramCounter(1024).count(text)
    for chunk_size in range(1, 9):
        monkeypatch.setattr(language, "_PIECE_CHARS", chunk_size)
        assert np.array_equal(language._NgramCounter(1024).count(text)[0], expected)


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark):
    empty_model = fit_languages(make_documents_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "kaki"), (2, "?")]), empty_model
    )
    assert_rows_equal(predictions_df, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
    assert_rows_equal(identify_languages(make_documents_df(spark, []), empty_model), [])
