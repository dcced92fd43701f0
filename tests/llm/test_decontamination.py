"""Test the prefix-filtered join against a brute-force sliding-window reference implementation."""

import math
import random
import re

import pyarrow as pa
import pytest

from tallypress.llm import decontamination
from tallypress.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def window_matches(window, doc_window, containment):
    if containment == 1:
        return window == doc_window
    ngram_size = min(3, len(window))
    starts = range(len(window) - ngram_size + 1)
    matches = [
        window[i : i + ngram_size] == doc_window[i : i + ngram_size] for i in starts
    ]
    return sum(matches) >= math.ceil(containment * len(matches))


def expected_contamination(docs, items, containment=1.0):
    windows = [
        (item_id, words[i : i + 13])
        for item_id, text in items
        if (words := split_words(text))
        for i in range(max(1, len(words) - 12))
    ]
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, window in windows:
            for i in range(len(words) - len(window) + 1):
                if window_matches(window, words[i : i + len(window)], containment):
                    matched_positions.update(range(i, i + len(window)))
                    matched_item_ids.add(item_id)
        starts = sorted(i for i in matched_positions if i - 1 not in matched_positions)
        ends = sorted(
            i + 1 for i in matched_positions if i + 1 not in matched_positions
        )
        item_ids = sorted(map(str, matched_item_ids - {None}))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), item_ids, is_contaminated


def make_contaminated_corpus():
    rng = random.Random(0)
    first = generate_text(rng, 20).split()
    second = generate_text(rng, 15).split()
    items = [(2, " ".join(first)), (10, " ".join(first[3:])), (3, " ".join(second))]
    items += [(3, " ".join(second)), (4, "Zèbre"), (5, "two words")]
    items += [(6, "just these five short words")]
    items += [(None, "nameless item here"), (7, None), (8, "?!"), (9, "ha " * 14)]
    texts = [
        " ".join(first),
        ", ".join(first[2:15]).upper() + "!",
        " ".join(first[:12]),
        " ".join(first[12:]),
        " ".join(second[:7] + ["changed"] + second[8:]),
        f"{generate_text(rng, 247)} {' '.join(second[:13])}",
        f"{' '.join(second[:13])} {generate_text(rng, 248)}",
        f"{' '.join(second)} gap {' '.join(first)} {' '.join(second)}",
        "ZÈBRE zèbre_Zèbre two",
        "words: two\nwords, just these five short words; nameless item here",
        "ha " * 40,
    ]
    return list(enumerate(texts)), items


def test_exact_matching_agrees_with_sliding_window_reference(spark):
    docs, items = make_contaminated_corpus()
    docs += make_edge_case_documents(items[0][1])
    result_df = find_contamination(
        make_documents_df(spark, docs), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = list(expected_contamination(docs, items))
    assert [row[-1] for row in expected[5:7]] == [True, False]
    rows = [
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in result_df.collect()
    ]
    assert_rows_equal(rows, expected)


@pytest.mark.usefixtures("as_if_large")
def test_lower_containment_detects_edited_passages_with_saturated_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_CELLS", 1)
    docs, items = make_contaminated_corpus()
    docs += [(100 + n, docs[4][1]) for n in range(20)]
    input_dfs = make_documents_df(spark, docs), make_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(*input_dfs, min_containment=0.7).drop("spans")
    expected = [
        (*row[:3], *row[4:]) for row in expected_contamination(docs, items, 0.7)
    ]
    assert expected[4] == (4, 15, 15, ["3"], True)
    assert_rows_equal(result_df, expected)


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (2, "also clean"), (None, None)]
    docs_df = make_documents_df(
        spark, clean_rows + [(2, "a leaked answer"), (None, "A leaked answer.")]
    )
    result_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "a leaked answer")])
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df, make_documents_df(spark, clean_rows).collect())


def test_handles_empty_tables(spark):
    empty_benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_benchmark_df
    )
    assert_rows_equal(result_df, [(1, 2, 0, [], [], False)])
    assert_rows_equal(
        find_contamination(make_documents_df(spark, []), benchmark_df), []
    )
