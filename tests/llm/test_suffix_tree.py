"""Test the distributed suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark import Broadcast, SparkContext, cloudpickle

from tallypress.llm.suffix_tree import fit_suffix_tree, score_texts
from tallypress.support.session import using_settings
from tallypress.support.skew import TASK_ROWS_SETTING
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import make_documents_df, make_edge_case_documents

END_TOKEN = None


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def iter_context_token_pairs(text, max_depth):
    tokens = [END_TOKEN, *tokenize(text)]
    for i in range(1, len(tokens)):
        yield tuple(reversed(tokens[max(0, i - max_depth) : i])), tokens[i]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_count, min_divergence, discount):
        self.max_depth = max_depth
        self.discount = discount
        self.counts = defaultdict(Counter)
        for text in texts:
            for history, token in iter_context_token_pairs(text, max_depth):
                for depth in range(len(history) + 1):
                    self.counts[history[:depth]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.counts.items()
        }
        self.retained = {()}
        for context, total in self.totals.items():
            if context and total >= min_count:
                log_ratios = (
                    n
                    * math.log(
                        self.chance(context, t, 1) / self.chance(context[:-1], t, 1)
                    )
                    for t, n in self.counts[context].items()
                )
                if sum(log_ratios) / total >= min_divergence:
                    self.retained.update(
                        context[:depth] for depth in range(len(context) + 1)
                    )

    def chance(self, context, token, held_out_count=0):
        counts = self.counts[context]
        count = counts[token] - held_out_count
        total = self.totals[context] - held_out_count
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        distinct_count = len(counts) - (held_out_count and not count)
        backoff_mass = (
            self.discount
            * distinct_count
            * self.chance(context[:-1], token, held_out_count)
        )
        return (max(count - self.discount, 0) + backoff_mass) / total

    def score(self, text):
        tokens, score = tokenize(text), 0
        for history, token in iter_context_token_pairs(text, self.max_depth):
            while history not in self.retained:
                history = history[:-1]
            score += math.log10(self.chance(history, token))
        base_score = sum(math.log10(self.chance((), token)) for token in tokens)
        return (
            len(tokens),
            sum(token in self.counts[()] for token in tokens),
            base_score,
            score,
        )


def make_sentences(seed, count):
    rng = random.Random(seed)
    phrases = ["New York city", "old york minster", "a b", "b", "a", "the", "the"]
    phrases += [f"rare{n}" for n in range(60)]
    weights = [8] * 7 + [0.3] * 60
    return [
        " ".join(rng.choices(phrases, weights, k=rng.randint(0, 9)))
        for _ in range(count)
    ]


def count_nodes_by_depth(tree):
    return Counter(node.depth for node in tree.nodes.collect())


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_reference_tree(spark):
    train_texts = make_sentences(0, 300) + [None]
    min_count = math.ceil(0.01 * sum(len(tokenize(text)) for text in train_texts))
    params = {
        "max_depth": 3,
        "min_count": min_count,
        "min_divergence": 0.03,
        "discount": 0.75,
    }
    reference = ReferenceSuffixTree(train_texts, **params)
    tree = fit_suffix_tree(
        make_documents_df(spark, list(enumerate(train_texts))), **params
    )
    assert (b"york", b"new") in reference.retained and (
        b"the",
        b"the",
    ) not in reference.retained
    assert count_nodes_by_depth(tree) == Counter(map(len, reference.retained - {()}))
    for context in reference.retained:
        assert sum(
            reference.chance(context, t) for t in [*reference.counts[()], "new"]
        ) == pytest.approx(1)

    test_rows = list(enumerate(make_sentences(1, 60) + ["never seen words"]))
    expected = [(doc_id, *reference.score(text)) for doc_id, text in test_rows]
    for head_size in (0, 20):
        assert_rows_equal(
            score_texts(make_documents_df(spark, test_rows), tree, head_size), expected
        )


def test_retains_rare_informative_context_in_large_corpus(spark):
    rare_texts = ["north gate of the castle", "south gate of the garden"]
    train_texts = rare_texts * 6 + ["a b " * 500] * 100 + make_sentences(3, 300)
    reference = ReferenceSuffixTree(train_texts, 4, 5, 0.02, 1.0)
    assert (
        b"the",
        b"of",
        b"gate",
        b"north",
    ) in reference.retained and reference.totals[()] > 100_000
    test_rows = list(
        enumerate([*rare_texts, "north gate of the garden", *make_sentences(4, 20)])
    )
    expected = [(doc_id, *reference.score(text)) for doc_id, text in test_rows]

    docs_df = make_documents_df(spark, list(enumerate(train_texts)))
    assert_rows_equal(
        score_texts(make_documents_df(spark, test_rows), fit_suffix_tree(docs_df)),
        expected,
    )
    # With head_size=0 and saturated filters, the joins alone produce the same tree and scores.
    tree = fit_suffix_tree(docs_df, sieve_size=1)
    assert count_nodes_by_depth(tree) == Counter(map(len, reference.retained - {()}))
    assert_rows_equal(
        score_texts(make_documents_df(spark, test_rows), tree, head_size=0), expected
    )


def test_scores_edge_case_rows_independently(spark):
    rows = make_edge_case_documents("new york city") + list(
        enumerate(make_sentences(2, 50))
    )
    reference = ReferenceSuffixTree([text for _, text in rows], 2, 5, 0.02, 1.0)
    tree = fit_suffix_tree(make_documents_df(spark, rows), max_depth=2)
    assert tree.train_tokens == reference.totals[()]
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    assert_rows_equal(
        score_texts(make_documents_df(spark, rows), tree, head_size=100), expected
    )


def test_large_tree_is_applied_in_slices_without_broadcast(spark, scratch_writes):
    train_texts = make_sentences(5, 200)
    reference = ReferenceSuffixTree(train_texts, 2, 5, 0.02, 1.0)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tree = fit_suffix_tree(
            make_documents_df(spark, list(enumerate(train_texts))), max_depth=2
        )
        assert not any(
            "Broadcast" in get_physical_plan(df) for df in scratch_writes("tree")
        )

    test_rows = list(enumerate(make_sentences(6, 30)))
    docs_df = make_documents_df(spark, test_rows)
    scores_df = score_texts(docs_df.union(docs_df), tree, head_size=4)
    assert len(scratch_writes("text-sums")) == 3 and "Arrow" not in get_physical_plan(
        scores_df
    )
    assert_rows_equal(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in test_rows] * 2
    )


def test_broadcast_data_is_released_after_each_step(spark, monkeypatch):
    docs_df = make_documents_df(
        spark, [(1, " ".join(f"word{n}" for n in [*range(10_000)] * 5))]
    )
    closure_sizes, live_broadcasts = [], set()
    map_in_arrow = type(docs_df).mapInArrow
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy

    def spy_map_in_arrow(df, function, schema):
        closure_sizes.append(len(cloudpickle.dumps(function)))
        return map_in_arrow(df, function, schema)

    def spy_broadcast(sc, value):
        live_broadcasts.add(broadcast_var := broadcast(sc, value))
        assert len(live_broadcasts) <= 2
        return broadcast_var

    def spy_destroy(broadcast_var):
        live_broadcasts.remove(broadcast_var)
        destroy(broadcast_var)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    [scored] = score_texts(docs_df, fit_suffix_tree(docs_df, max_depth=1)).collect()
    assert scored.n_known == 50_001 and scored.score > scored.base_score
    # Capturing the filter in a closure would take eight bytes for each of the 10,000 contexts.
    assert max(closure_sizes) < 8 * 10_000 and not live_broadcasts


def test_splitting_skewed_contexts_across_buckets_preserves_scores(spark):
    train_texts = make_sentences(7, 300)
    reference = ReferenceSuffixTree(train_texts, 3, 5, 0.02, 1.0)
    assert (
        reference.totals[(b"b", b"a")]
        > 100
        > reference.totals[(b"b", b"a", b"the")]
        >= 5
    )
    docs_df = make_documents_df(spark, list(enumerate(train_texts)))
    with using_settings(spark, {TASK_ROWS_SETTING: "100"}):
        tree = fit_suffix_tree(docs_df, max_depth=3)
        scores_df = score_texts(docs_df, tree, head_size=200)
    assert count_nodes_by_depth(tree) == Counter(map(len, reference.retained - {()}))
    expected_counts = [
        n
        for c in reference.retained
        for n in reference.counts[c].values()
        if n > 1 or not c
    ]
    assert_rows_equal(tree.weights.select("count"), [(n,) for n in expected_counts])
    assert_rows_equal(
        scores_df,
        [(doc_id, *reference.score(text)) for doc_id, text in enumerate(train_texts)],
    )


def test_tree_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    tree = fit_suffix_tree(make_documents_df(spark, []))
    assert_rows_equal(
        score_texts(make_documents_df(spark, [(1, "a b")]), tree), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows_equal(score_texts(make_documents_df(spark, []), tree), [])
