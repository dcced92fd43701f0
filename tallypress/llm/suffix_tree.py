"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node represents a context: the last few tokens. Its parent is the same context without the
oldest token. Contexts that reach a minimum count are candidates, and a candidate is retained if its
next-token distribution diverges from its parent's. Each token is predicted from the longest
retained context.

The tree grows with the corpus, so its nodes and their distributions are stored in DataFrames and
are counted and pruned level by level. Tokens and contexts are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import (
    LARGE_BLOCK_BYTES,
    build_list_array,
    iter_text_blocks,
    encode_utf8,
)
from tallypress.llm.records import (
    LONG_ROW_SETTINGS,
    RecordType,
    BloomFilter,
    assign_buckets,
    apply_by_bucket,
    distinct,
    find,
    lent,
    build_record_schema,
    union_tables,
)
from tallypress.llm.words import WHITESPACE_TABLE, Words, extend_hashes
from tallypress.support.files import TemporaryFolder
from tallypress.support.frames import get_shuffle_partitions, union_by_name
from tallypress.support.scratch import (
    IterationState,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tallypress.support.session import using_settings
from tallypress.support.skew import task_rows

_ROOT_CONTEXT = 0
# Terminates every text and also serves as the context of its first word.
_END_TOKEN = 0x0E0D0E0D0E0D0E0D
# Every step materializes its output, so Spark can clean up the step's shuffle files.
_SPARK_SETTINGS = LONG_ROW_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Counting allocates about a dozen arrays with one element per token in the block.
_COUNT_BLOCK_BYTES = LARGE_BLOCK_BYTES // 4
# Hash each block in this many parts so that the arrays fit in the CPU cache.
_PARTS_PER_BLOCK = 16
# Target number of tokens per bucket when aggregating pairs. Each bucket sends a row to every
# other bucket, so small buckets would produce a very large number of short rows.
_TOKENS_PER_BUCKET = 1 << 20
# Above this many entries per 64-bit word, a Bloom filter has a high false positive rate.
_ENTRIES_PER_WORD = 4
# Each text in a block has two accumulator slots, and slot indices must fit in 16 bits.
_MAX_TEXTS_PER_BLOCK = 1 << 15
_SUM_COLUMNS = ["known", "base", "gain"]
_TEXT_SUMS_SCHEMA = "key long, tokens long, known double, base double, gain double"
# One bucket's partial sum over the next tokens of a hot context.
_SHARES_SCHEMA = "context long, share double"

# Fields that repeat together are adjacent to improve compression.
_PAIR_FIELDS = {
    "context": "i8",
    "total": "i8",
    "kinds": "i8",
    "count": "i8",
    "token": "i8",
}
_NODE_FIELDS = {
    "context": "i8",
    "entry": "i8",
    "parent": "i8",
    "token": "i8",
    "total": "i8",
}
_OCCURRENCES = RecordType("seen", count="i4", context="i8", token="i8")
_PAIR_COUNTS = RecordType("counted", parent="i8", **_PAIR_FIELDS)
_PAIRS = RecordType("pairs", **_PAIR_FIELDS, above="f8", unseen_above="f8")
_HOT_PAIRS = RecordType("hot_pairs", **_PAIR_FIELDS, above="f8", unseen_above="f8")
_CANDIDATES = RecordType("candidates", **_NODE_FIELDS)
_HOT_CANDIDATES = RecordType("hot_candidates", **_NODE_FIELDS)
_REQUIRED_CONTEXTS = RecordType("needed", context="i8")
_NODES = RecordType("nodes", **_NODE_FIELDS, depth="i4", backoff="f8", divergence="f8")
_WEIGHTS = RecordType("weights", context="i8", token="i8", count="i8", weight="f8")
_HEAD = RecordType("head", entry="i8", weight="f8")
_TAIL = RecordType("tail", entry="i8", weight="f8")
_LOOKUPS = RecordType("lookups", entry="i8", slot="u2")
_LOOKUP_RESULTS = RecordType("answers", weight="f8", slot="u2")
_LEVEL_SCHEMA = build_record_schema(_PAIRS, _HOT_PAIRS, _CANDIDATES, _HOT_CANDIDATES)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model whose :attr:`nodes` and :attr:`weights` are packed in ``records``.

    A token's log10 probability is :attr:`unknown_score` plus, for each suffix of its context, that
    suffix's log10 backoff and its weight for the token, if any.
    """

    records: DataFrame
    train_tokens: int
    vocabulary: int

    @property
    def nodes(self) -> DataFrame:
        """One row per non-root ``context``, with its ``total`` count and ``backoff`` mass.

        ``entry`` is the hash key used to look up the node's backoff during scoring.
        """
        columns = [
            "context",
            "parent",
            "depth",
            "total",
            "backoff",
            "divergence",
            "entry",
        ]
        return _NODES.unpacked(self.records).select(columns)

    @property
    def weights(self) -> DataFrame:
        """The ``weight`` of each (``context``, ``token``) pair with an explicit probability."""
        return _WEIGHTS.unpacked(self.records)

    @property
    def unknown_score(self) -> float:
        """The root's log10 probability of an out-of-vocabulary token."""
        return -math.log10(self.train_tokens + self.vocabulary + 1)


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 5,
    min_divergence: float = 0.02,
    discount: float = 1.0,
    sieve_size: int = 1 << 21,
) -> SuffixTree:
    """Fit a suffix tree on all texts in ``docs``, including duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A null or
    empty text has only the end token. A candidate context has up to ``max_depth`` tokens and occurs
    at least ``min_count`` times, regardless of corpus size. It is retained, along with its
    suffixes, if its Kullback-Leibler divergence from its parent is at least ``min_divergence``
    nats. The divergence is a leave-one-out estimate, because raw counts make every sparse context
    appear to diverge.

    The root uses add-one smoothing. Other nodes use absolute discounting: they subtract
    ``discount`` from each count and redistribute that mass according to the parent's distribution.
    Empty input produces a tree with an empty vocabulary.

    Tasks skip rare contexts using a Bloom filter capped at about ``sieve_size`` 64-bit words. The
    filter size affects performance but not the fitted tree.
    """
    if not (0 < discount <= 1 and min_count >= 2):
        raise ValueError(
            "The discount must lie in (0, 1], and the least count be 2 or more."
        )
    spark = docs.sparkSession
    texts = docs.select(encode_utf8())
    folder = create_scratch_folder(spark, "tree")
    candidate_count = F.sum(F.length(_CANDIDATES.name)) / _CANDIDATES.dtype.itemsize

    with scratch_scope(), using_settings(spark, _SPARK_SETTINGS):
        counts_state, level_state = IterationState("followers"), IterationState("level")
        counts, token_metrics = counts_state.advance(
            _count_tokens(texts), total=F.sum("count"), kinds=F.count("*")
        )
        train_tokens = token_metrics["total"] or 0
        vocab_size = token_metrics["kinds"]
        num_buckets = _buckets(texts, train_tokens)
        config = _FitConfig(
            max_depth,
            min_count,
            min_divergence,
            discount,
            num_buckets,
            task_rows(texts),
        )
        level = _LevelPartitioner(
            config, 0, _CANDIDATES.make(context=[_ROOT_CONTEXT], total=train_tokens)
        )
        level_df, level_metrics = level_state.advance(
            _build_root_level(counts, level, vocab_size), n=candidate_count
        )
        levels = [(level, level_df, level_state)]
        while level_metrics["n"]:
            parent_level, hot_parents = level, _HOT_PAIRS.collect(level_df)
            level = _LevelPartitioner(
                config, parent_level.depth + 1, _HOT_CANDIDATES.collect(level_df)
            )
            filter_size = min(int(level_metrics["n"]), sieve_size)
            with lent(
                spark,
                BloomFilter(level_df, _CANDIDATES, "context", num_buckets, filter_size),
            ) as bloom_filter:
                occurrences = _extract_pairs(texts, level, bloom_filter)
                counts, _ = counts_state.advance(
                    _aggregate_pair_counts(
                        occurrences, level_df, level, parent_level, hot_parents
                    )
                )
            level.add_up("repeats", counts)
            level_state = IterationState("level")
            level_df, level_metrics = level_state.advance(
                _with_parent_probabilities(counts, level_df, level, hot_parents),
                n=candidate_count,
            )
            level.add_up("evidence", level_df)
            counts_state.release()
            levels.append((level, level_df, level_state))
        records = _prune_tree(levels, folder)
    return SuffixTree(records, train_tokens, vocab_size)


def score_texts(
    docs: DataFrame, tree: SuffixTree, head_size: int = 1 << 21
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the tree, ``base_score`` is the same under the
    root alone, and ``n_known`` counts in-vocabulary tokens. Null texts are treated as empty. Rows
    with null or duplicate ids are each scored on their own text.

    The head (up to ``head_size`` of the most frequent contexts and weights) is broadcast so that
    all hot tokens are resolved map-side. The remaining lookups are joined to the tail (the rest of
    the tree), after a Bloom filter of up to ``head_size`` words drops those that cannot match.

    A large tree is applied one vocabulary slice at a time. Each slice's head, filter and shuffle
    files are released before the next slice starts. This limits disk usage to about one 10-byte
    lookup per token, regardless of tree size.
    """
    spark = docs.sparkSession
    entries_state = IterationState("entries")
    # xxhash64 skips null inputs, so include an explicit null flag for the id.
    key = F.xxhash64(F.isnull("doc_id"), "doc_id", encode_utf8()).alias("key")
    texts = docs.select(key, encode_utf8())
    slice_sums = []
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with using_settings(spark, _SPARK_SETTINGS):
        tier_sizes, max_depth = _compute_tree_stats(tree)
        min_head_tier, tail_size = _choose_head_cutoff(tier_sizes, head_size)
        num_slices = min(
            max_depth + 1, 1 + tail_size // (_ENTRIES_PER_WORD * head_size + 1)
        )
        num_buckets = _buckets(texts, (text_bytes // 4 + tail_size) // num_slices)
        filter_size = min(tail_size // num_slices, head_size)
        entries, _ = entries_state.advance(
            _partition_entries(tree, min_head_tier, num_slices, num_buckets)
        )
        for slice_id in range(num_slices):
            slice_entries = entries.where(F.col("slice") == slice_id)
            with (
                lent(spark, _HEAD.collect(slice_entries)) as head,
                lent(
                    spark,
                    BloomFilter(
                        slice_entries, _TAIL, "entry", num_buckets, filter_size
                    ),
                ) as tail_filter,
            ):
                lookups_df = _look_up_head(
                    texts,
                    max_depth,
                    (slice_id, num_slices),
                    head,
                    tail_filter,
                    num_buckets,
                )
                slice_sums.append(
                    materialize(
                        _look_up_tail(lookups_df, _TAIL.of(slice_entries)), "text-sums"
                    )
                )
        entries_state.release()
    text_sums = (
        union_by_name(*slice_sums)
        .groupBy("key")
        .agg(
            F.max("tokens").alias("n_tokens"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
    )
    base_score = F.col("base") + F.col("n_tokens") * tree.unknown_score
    return (
        docs.select("doc_id", key)
        .join(text_sums, "key")
        .select(
            "doc_id",
            "n_tokens",
            F.col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )
    )


@dataclass(frozen=True)
class _FitConfig:
    """Fit parameters. Contexts and pairs that occur more than ``hot_count`` times are hot keys."""

    max_depth: int
    min_count: int
    min_divergence: float
    discount: float
    buckets: int
    hot_count: int


class _LevelPartitioner:
    """Assigns the contexts of one tree level and their next tokens to buckets.

    A context's pairs are normally co-located in one bucket. The few ``hot`` contexts are salted
    across consecutive buckets. Every task has a copy of these contexts, and Spark aggregates their
    partial sums.
    """

    def __init__(self, config: _FitConfig, depth: int, hot_candidates: np.ndarray):
        self.rules = config
        self.depth = depth
        self.hot = hot_candidates
        self.sums = {"children": np.zeros(len(hot_candidates))}

    def hot_place(self, contexts: np.ndarray) -> np.ndarray:
        return find(contexts, self.hot["context"])

    def home(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the bucket of each (context, token) pair."""
        bucket = assign_buckets(contexts, self.rules.buckets)
        hot_idx = self.hot_place(contexts)
        idx = np.flatnonzero(hot_idx >= 0)
        num_salts = self.hot["total"] // self.rules.hot_count + 1
        bucket[idx] = (
            bucket[idx] + tokens[idx] % num_salts[hot_idx[idx]]
        ) % self.rules.buckets
        return bucket

    def nodes_in(self, rows: pa.Table) -> np.ndarray:
        """Return all hot candidates, followed by the bucket's non-hot candidates."""
        candidates = _CANDIDATES.read(rows)
        return np.concatenate(
            [self.hot, candidates.compress(candidates["total"] <= self.rules.hot_count)]
        )

    def shares(
        self, contexts: np.ndarray, values: np.ndarray | None = None
    ) -> pa.Table:
        """Return one bucket's partial sum of ``values`` for each hot context."""
        sums = np.bincount(self.hot_place(contexts) + 1, values, len(self.hot) + 1)[1:]
        idx = np.flatnonzero(sums)
        return pa.table(
            {"context": self.hot["context"][idx], "share": sums[idx].astype(float)}
        )

    def add_up(self, name: str, df: DataFrame) -> None:
        """Aggregate the partial sums in ``df`` and store them under ``name`` for later steps."""
        totals_df = df.where("share IS NOT NULL").groupBy("context").sum("share")
        sums = dict(totals_df.collect()) if len(self.hot) else {}
        self.sums[name] = np.array(
            [sums.get(context, 0.0) for context in self.hot["context"]]
        )

    def summed(
        self, name: str, num_nodes: int, node_idx: np.ndarray, values: np.ndarray | None
    ) -> np.ndarray:
        """Return the global sum for each of the ``num_nodes`` nodes from :meth:`nodes_in`."""
        return np.concatenate(
            [self.sums[name], np.bincount(node_idx, values, num_nodes)[len(self.hot) :]]
        )

    def rows(self, pairs: np.ndarray, parents: np.ndarray) -> pa.Table:
        """Pack the completed pairs and the next level's candidates into bucketed rows.

        A context plus its next token is the context of the next position, so one level's counts
        are the next level's totals. Only a single-token context may end in an end token.
        """
        config, is_root = self.rules, not self.depth
        is_extendable = (pairs["count"] >= config.min_count) & (
            (pairs["token"] != _END_TOKEN) | is_root
        )
        idx = np.flatnonzero(is_extendable & (self.depth < config.max_depth))
        context = pairs["context"][idx]
        token = pairs["token"][idx]
        extended_context = extend_hashes(context, token)
        candidates = _CANDIDATES.make(
            context=extended_context,
            entry=extended_context if is_root else context ^ token,
            parent=_ROOT_CONTEXT if is_root else extend_hashes(parents[idx], token),
            token=token,
            total=pairs["count"][idx],
        )
        return union_tables(
            _PAIRS.deal(pairs, self.home(pairs["context"], pairs["token"])),
            _HOT_PAIRS.deal(pairs.compress(pairs["count"] > config.hot_count)),
            _CANDIDATES.deal(
                candidates, assign_buckets(extended_context, config.buckets)
            ),
            _HOT_CANDIDATES.deal(
                candidates.compress(candidates["total"] > config.hot_count)
            ),
        )


def _buckets(df: DataFrame, num_records: int) -> int:
    min_buckets = min(2 * get_shuffle_partitions(df), num_records // task_rows(df) + 1)
    return max(min_buckets, num_records // _TOKENS_PER_BUCKET)


def _iter_token_parts(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened token hashes and per-text token counts for each part of a block."""
    for part in batched(texts, len(texts) // _PARTS_PER_BLOCK + 1):
        words = Words(part, WHITESPACE_TABLE)
        yield np.insert(words.hashes(), words.first[1:], _END_TOKEN), words.counts + 1


def _hash_contexts(
    tokens: np.ndarray, depth: int, positions: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the ``depth`` tokens preceding each of ``positions``.

    Padding wraps around, so the first token is correctly preceded by the final end token. A context
    that extends back past an end token is never a candidate, so it matches nothing.
    """
    padded = np.concatenate([tokens.take(np.arange(-depth, 0), mode="wrap"), tokens])
    contexts = np.full(1, _ROOT_CONTEXT)
    for start in range(depth):
        contexts = extend_hashes(
            contexts, padded[start : start + len(tokens)][positions]
        )
    return contexts


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``token`` (the root's unigram counts)."""

    def count_partition(batches):
        for _, block in iter_text_blocks(batches, LARGE_BLOCK_BYTES):
            tokens = np.concatenate([tokens for tokens, _ in _iter_token_parts(block)])
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    return (
        texts.mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _build_root_level(
    counts: DataFrame, level: _LevelPartitioner, vocab_size: int
) -> DataFrame:
    def build_root_rows(batches):
        for batch in batches:
            token, count = (column.to_numpy() for column in batch.columns)
            pairs = _PAIRS.make(
                token=token,
                count=count,
                context=_ROOT_CONTEXT,
                total=level.hot["total"],
                kinds=vocab_size,
            )
            yield from level.rows(pairs, pairs["context"]).to_batches()

    return counts.mapInArrow(build_root_rows, _LEVEL_SCHEMA)


def _extract_pairs(
    texts: DataFrame, level: _LevelPartitioner, bloom_filter: Broadcast
) -> DataFrame:
    """Extract the (``context``, ``token``) occurrences whose context passes the Bloom filter.

    Pairs with a hot context are pre-aggregated within each block to avoid skewed buckets.
    """

    def filter_pairs(tokens):
        contexts = _hash_contexts(tokens, level.depth)
        idx = np.flatnonzero(bloom_filter.value.passes(contexts))
        return contexts[idx], tokens[idx]

    def extract_partition(batches):
        for _, block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
            parts = [filter_pairs(tokens) for tokens, _ in _iter_token_parts(block)]
            context, token = map(np.concatenate, zip(*parts))
            is_hot = level.hot_place(context) >= 0
            hot_rows = np.flatnonzero(is_hot)
            cold_rows = np.flatnonzero(~is_hot)
            codes, unique_idx = distinct(context[hot_rows] ^ token[hot_rows])
            output_idx = np.concatenate([hot_rows[unique_idx], cold_rows])
            context = context[output_idx]
            token = token[output_idx]
            hot_range = slice(len(unique_idx))
            occurrences = _OCCURRENCES.make(context=context, token=token, count=1)
            occurrences["count"][hot_range] = np.bincount(codes)
            bucket = assign_buckets(context, level.rules.buckets)
            bucket[hot_range] = level.home(context[hot_range], token[hot_range])
            yield from _OCCURRENCES.deal(occurrences, bucket).to_batches()

    return texts.mapInArrow(extract_partition, build_record_schema(_OCCURRENCES))


def _aggregate_pair_counts(
    occurrences_df: DataFrame,
    parent_df: DataFrame,
    level: _LevelPartitioner,
    parent_level: _LevelPartitioner,
    hot_parents: np.ndarray,
) -> DataFrame:
    """Compute exact next-token counts for the candidates in ``parent_df``.

    Only counts above the discount are kept. Each is routed to the bucket of its parent pair, unless
    that pair is hot and so available to every task. A context's number of distinct next tokens
    (``kinds``) is its total minus the repeat occurrences of those tokens.
    """

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        nodes = level.nodes_in(rows)
        occurrences = _OCCURRENCES.read(rows)
        codes, unique_idx = distinct(occurrences["context"] ^ occurrences["token"])
        count = np.bincount(codes, occurrences["count"])
        pair_idx = np.flatnonzero(count > level.rules.discount)
        node_idx = find(occurrences["context"][unique_idx[pair_idx]], nodes["context"])
        pair_idx = pair_idx[node_idx >= 0]
        node_idx = node_idx[node_idx >= 0]
        token = occurrences["token"][unique_idx[pair_idx]]
        count = count[pair_idx]
        num_distinct = nodes["total"] - np.bincount(node_idx, count - 1, len(nodes))
        pairs = _PAIR_COUNTS.make(
            nodes.take(node_idx), token=token, count=count, kinds=num_distinct[node_idx]
        )
        has_hot_parent = (
            find(pairs["parent"] ^ token, hot_parents["context"] ^ hot_parents["token"])
            >= 0
        )
        bucket = np.where(
            has_hot_parent,
            rows["bucket"][0].as_py(),
            parent_level.home(pairs["parent"], token),
        )
        return union_tables(
            _PAIR_COUNTS.deal(pairs, bucket), level.shares(pairs["context"], count - 1)
        )

    return apply_by_bucket(
        aggregate_bucket,
        f"{build_record_schema(_PAIR_COUNTS)}, {_SHARES_SCHEMA}",
        occurrences_df,
        _CANDIDATES.of(parent_df),
    )


def _with_parent_probabilities(
    counts: DataFrame,
    parent_df: DataFrame,
    level: _LevelPartitioner,
    hot_parents: np.ndarray,
) -> DataFrame:
    """Join pair counts to ``parent_df`` to add each token's probabilities under the parent."""
    discount = level.rules.discount

    def join_bucket(rows: pa.Table) -> pa.Table:
        pair_counts = _PAIR_COUNTS.read(rows)
        parents = np.concatenate([hot_parents, _PAIRS.read(rows)])
        parent_idx = find(
            pair_counts["parent"] ^ pair_counts["token"],
            parents["context"] ^ parents["token"],
        )
        parents = parents.take(parent_idx)
        parent_probs, leave_one_out_probs = (
            _smoothed_probabilities(parents, discount)
            if level.depth > 1
            else _root_probabilities(parents)
        )
        pairs = _PAIRS.make(
            pair_counts, above=parent_probs, unseen_above=leave_one_out_probs
        )
        hot_idx = level.hot_place(pairs["context"])
        hot_rows = np.flatnonzero(hot_idx >= 0)
        pairs["kinds"][hot_rows] = (level.hot["total"] - level.sums["repeats"])[
            hot_idx[hot_rows]
        ]
        evidence = level.shares(
            pairs["context"][hot_rows], _evidence(pairs.take(hot_rows), discount)
        )
        return union_tables(level.rows(pairs, pair_counts["parent"]), evidence)

    return apply_by_bucket(
        join_bucket,
        f"{_LEVEL_SCHEMA}, {_SHARES_SCHEMA}",
        _PAIR_COUNTS.of(counts),
        _PAIRS.of(parent_df),
    )


def _root_probabilities(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mass = pairs["total"] + pairs["kinds"]
    return (pairs["count"] + 1) / (mass + 1), pairs["count"] / mass


def _smoothed_probabilities(
    pairs: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's smoothed probability and its leave-one-out probability.

    These values compress poorly, so they are computed on read instead of being stored.
    """
    count = pairs["count"]
    total = pairs["total"]
    num_distinct = pairs["kinds"]
    leave_one_out_backoff = (
        discount * (num_distinct - (count == 1)) * pairs["unseen_above"]
    )
    return (
        (count - discount) / total + _backoff_shares(pairs, discount),
        (np.maximum(count - 1 - discount, 0) + leave_one_out_backoff) / (total - 1),
    )


def _backoff_shares(pairs: np.ndarray, discount: float) -> np.ndarray:
    """Return each token's share of its node's backoff mass."""
    return discount * pairs["kinds"] / pairs["total"] * pairs["above"]


def _singleton_log_ratio(
    num_distinct: np.ndarray, total: np.ndarray, discount: float
) -> np.ndarray:
    """Return the leave-one-out node-to-parent log probability ratio for a token seen once."""
    return np.log(discount * np.maximum(num_distinct - 1, 1) / (total - 1))


def _evidence(pairs: np.ndarray, discount: float) -> np.ndarray:
    """Return each pair's log-likelihood ratio gain over the same number of singleton tokens."""
    log_ratio = np.log(
        _smoothed_probabilities(pairs, discount)[1] / pairs["unseen_above"]
    )
    gain = log_ratio - _singleton_log_ratio(pairs["kinds"], pairs["total"], discount)
    return np.where(pairs["count"] > 1, pairs["count"] * gain, 0)


def _prune_tree(
    levels: Sequence[tuple[_LevelPartitioner, DataFrame, IterationState]],
    folder: TemporaryFolder,
) -> DataFrame:
    """Write the nodes that diverge or have a diverging descendant, along with their weights.

    Each level's intermediate data is released as soon as its weights are written, so the tree is
    never on disk twice.
    """

    def materialize_level(df: DataFrame, depth: int) -> DataFrame:
        df.write.parquet(folder.path(f"depth-{depth}"))
        return df.sparkSession.read.schema(df.schema).parquet(
            folder.path(f"depth-{depth}")
        )

    def compute_root_weights(batches):
        for pairs in map(_PAIRS.read, batches):
            weights = _WEIGHTS.make(pairs, weight=np.log10(pairs["count"] + 1))
            yield from _WEIGHTS.deal(weights).to_batches()

    pruned_levels = []
    for (level, level_df, level_state), (parent_level, parent_df, _) in reversed(
        list(zip(levels[1:], levels))
    ):
        inputs = [_PAIRS.of(level_df), _CANDIDATES.of(parent_df)]
        if pruned_levels:
            level.add_up("children", pruned_levels[-1])
            inputs.append(_REQUIRED_CONTEXTS.of(pruned_levels[-1]))
        pruned_levels.append(
            materialize_level(_prune_level(inputs, level, parent_level), level.depth)
        )
        level_state.release()
    root_df = _PAIRS.of(levels[0][1]).mapInArrow(
        compute_root_weights, build_record_schema(_WEIGHTS)
    )
    pruned_levels.append(
        materialize_level(
            root_df.withColumn(_NODES.name, F.lit(None).cast("binary")), 0
        )
    )
    return union_by_name(
        *[df.select("bucket", _NODES.name, _WEIGHTS.name) for df in pruned_levels]
    )


def _prune_level(
    inputs: Sequence[DataFrame],
    level: _LevelPartitioner,
    parent_level: _LevelPartitioner,
) -> DataFrame:
    """Return a level's retained nodes, their weights, and the parent contexts they require.

    A node's divergence is its mean leave-one-out log probability ratio to its parent.
    """
    config = level.rules
    discount = level.rules.discount

    def prune_bucket(rows: pa.Table) -> pa.Table:
        nodes = level.nodes_in(rows)
        pairs = _PAIRS.read(rows)
        node_idx = find(pairs["context"], nodes["context"])
        total = nodes["total"]
        num_distinct = total - level.summed(
            "repeats", len(nodes), node_idx, pairs["count"] - 1
        )
        evidence = level.summed(
            "evidence", len(nodes), node_idx, _evidence(pairs, discount)
        )
        divergence = (
            _singleton_log_ratio(num_distinct, total, discount) + evidence / total
        )
        required_idx = find(_REQUIRED_CONTEXTS.read(rows)["context"], nodes["context"])
        child_refs = level.summed("children", len(nodes), required_idx, None)
        is_retained = (divergence >= config.min_divergence) | (child_refs > 0)

        pairs = pairs.compress(is_retained[node_idx])
        weight = np.log10(
            _smoothed_probabilities(pairs, discount)[0]
            / _backoff_shares(pairs, discount)
        )
        in_bucket = (
            assign_buckets(nodes["context"], config.buckets)
            == rows["bucket"][0].as_py()
        )
        nodes = _NODES.make(
            nodes,
            depth=level.depth,
            backoff=discount * num_distinct / total,
            divergence=divergence,
        ).compress(is_retained & in_bucket)
        parents = np.unique(nodes["parent"])
        return union_tables(
            _NODES.deal(nodes),
            _WEIGHTS.deal(_WEIGHTS.make(pairs, weight=weight)),
            _REQUIRED_CONTEXTS.deal(
                _REQUIRED_CONTEXTS.make(context=parents),
                assign_buckets(parents, config.buckets),
            ),
            parent_level.shares(parents),
        )

    return apply_by_bucket(
        prune_bucket,
        f"{build_record_schema(_NODES, _WEIGHTS, _REQUIRED_CONTEXTS)}, {_SHARES_SCHEMA}",
        *inputs,
    )


def _frequency_tiers(weights: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the frequency tier, ``floor(2 * log2(count))``, of each weight and then each node."""
    return (2 * np.log2(np.concatenate([weights["count"], nodes["total"]]))).astype(
        np.int64
    )


def _compute_tree_stats(tree: SuffixTree) -> tuple[dict[int, int], int]:
    """Return the number of entries per frequency tier and the maximum depth of the tree."""

    def count_tiers(batches):
        for batch in batches:
            nodes = _NODES.read(batch)
            sizes = np.bincount(_frequency_tiers(_WEIGHTS.read(batch), nodes))
            depth = np.full(len(sizes), nodes["depth"].max(initial=0))
            yield pa.record_batch(
                {"tier": np.arange(len(sizes)), "size": sizes, "depth": depth}
            )

    tier_stats = (
        tree.records.mapInArrow(count_tiers, "tier long, size long, depth int")
        .groupBy("tier")
        .agg(F.sum("size"), F.max("depth"))
        .collect()
    )
    return {tier: size for tier, size, _ in tier_stats}, max(
        (depth for *_, depth in tier_stats), default=0
    )


def _choose_head_cutoff(
    tier_sizes: dict[int, int], head_size: int
) -> tuple[float, int]:
    """Return the lowest tier that fits in a head of ``head_size`` entries, and the tail size."""
    cumulative_size = 0
    tail_size = 0
    min_head_tier = math.inf
    for tier, size in sorted(tier_sizes.items(), reverse=True):
        cumulative_size += size
        if cumulative_size <= head_size:
            min_head_tier = tier
        else:
            tail_size += size
    return min_head_tier, tail_size


def _assign_slices(tokens: np.ndarray, num_slices: int) -> np.ndarray:
    """Assign tokens to slices by their high bits only, so each slice spans all buckets."""
    return assign_buckets(tokens >> 30, num_slices)


def _partition_entries(
    tree: SuffixTree, min_head_tier: float, num_slices: int, num_buckets: int
) -> DataFrame:
    """Split all weights and backoffs, keyed by hash, into a head and a tail per ``slice``."""

    def split_entries(batches):
        for batch in batches:
            weights = _WEIGHTS.read(batch)
            nodes = _NODES.read(batch)
            entries = _TAIL.make(
                entry=np.concatenate(
                    [weights["context"] ^ weights["token"], nodes["entry"]]
                ),
                weight=np.concatenate([weights["weight"], np.log10(nodes["backoff"])]),
            )
            in_head = _frequency_tiers(weights, nodes) >= min_head_tier
            slice_ids = _assign_slices(
                np.concatenate([weights["token"], nodes["token"]]), num_slices
            )
            for slice_id in range(num_slices):
                in_slice = slice_ids == slice_id
                head = entries.compress(in_slice & in_head)
                tail = entries.compress(in_slice & ~in_head)
                tail = _TAIL.deal(tail, assign_buckets(tail["entry"], num_buckets))
                rows = union_tables(_HEAD.deal(head), tail)
                yield from rows.append_column(
                    "slice", pa.repeat(slice_id, len(rows))
                ).to_batches()

    return tree.records.mapInArrow(
        split_entries, f"{build_record_schema(_HEAD, _TAIL)}, slice long"
    )


def _sum_weights_by_entry(entries: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Return an index of the distinct entries and the total weight of each."""
    entry_index = pd.Index(entries["entry"].copy())
    if entry_index.is_unique:
        return entry_index, entries["weight"]
    codes, entry_index = entry_index.factorize()
    return entry_index, np.bincount(codes, entries["weight"])


def _accumulate_weights(
    sums: np.ndarray, slots: np.ndarray, weights: np.ndarray
) -> None:
    """Add weights in place to ``sums``, which has a row per ``_SUM_COLUMNS`` and a column per text.

    Text ``i`` uses slot ``2 * i`` for root weights and slot ``2 * i + 1`` for everything else.
    """
    num_slots = 2 * sums.shape[1]
    sums[0] += np.bincount(slots, minlength=num_slots)[::2]
    sums[1:] += np.bincount(slots, weights, num_slots).reshape(-1, 2).T


def _look_up_head(
    texts: DataFrame,
    max_depth: int,
    slice_spec: tuple[int, int],
    head: Broadcast,
    tail_filter: Broadcast,
    num_buckets: int,
) -> DataFrame:
    """Resolve lookups against the broadcast head and emit the unresolved ones by ``bucket``.

    Each block of texts also emits one row with no lookups, which carries its partial sums in
    ``settled``. The ``block`` id is a hash of the block's text keys.

    A context plus its token is the context of the next position, so one entry retrieves both weight
    and backoff. A token with no entry for a context has none for any longer context.
    """
    slice_id, num_slices = slice_spec

    def look_up_block(tokens, lengths, head_index, weights):
        sums = np.zeros((len(_SUM_COLUMNS), len(lengths)))
        pending_lookups = []
        slots = np.repeat(np.arange(0, 2 * len(lengths), 2, dtype=np.uint16), lengths)

        def probe_entries(entries, positions, slot_offset):
            match_idx = head_index.get_indexer(entries)
            slot = slots[positions] + slot_offset
            may_exist = match_idx >= 0
            hits = np.flatnonzero(may_exist)
            misses = np.flatnonzero(~may_exist)
            _accumulate_weights(sums, slot[hits], weights[match_idx[hits]])
            misses = misses[tail_filter.value.passes(entries[misses])]
            pending_lookups.append(
                _LOOKUPS.make(entry=entries[misses], slot=slot[misses])
            )
            may_exist[misses] = True
            return positions.compress(may_exist)

        positions = np.flatnonzero(_assign_slices(tokens, num_slices) == slice_id)
        positions = probe_entries(_ROOT_CONTEXT ^ tokens[positions], positions, 0)
        # A text has an end token on both sides, so its single-token contexts equal its tokens.
        probe_entries(
            extend_hashes(np.full(1, _ROOT_CONTEXT), tokens[positions]), positions, 1
        )
        for depth in range(1, max_depth + 1):
            positions = probe_entries(
                _hash_contexts(tokens, depth, positions) ^ tokens[positions],
                positions,
                1,
            )
        return sums, np.concatenate(pending_lookups)

    def look_up_partition(batches):
        head_index, weights = _sum_weights_by_entry(head.value)
        chunks = (
            batch.slice(start, _MAX_TEXTS_PER_BLOCK)
            for batch in batches
            for start in range(0, len(batch), _MAX_TEXTS_PER_BLOCK)
        )
        for block, block_texts in iter_text_blocks(chunks, _COUNT_BLOCK_BYTES):
            tokens, lengths = map(np.concatenate, zip(*_iter_token_parts(block_texts)))
            sums, lookups = look_up_block(tokens, lengths, head_index, weights)
            keys = block["key"].to_numpy()
            block_id = int(extend_hashes(keys, np.arange(len(keys))).sum())
            sums_batch = pa.record_batch(
                [keys, lengths, *sums], ["key", "tokens", *_SUM_COLUMNS]
            )
            head_sums = build_list_array(sums_batch.to_struct_array(), [len(keys)])
            rows = _LOOKUPS.deal(lookups, assign_buckets(lookups["entry"], num_buckets))
            rows = rows.append_column("block", pa.array(np.full(len(rows), block_id)))
            rows = rows.append_column("settled", pa.nulls(len(rows), head_sums.type))
            yield from rows.to_batches()
            yield pa.record_batch(
                [[block_id % num_buckets], [b""], [block_id], head_sums], rows.schema
            )

    schema = f"{build_record_schema(_LOOKUPS)}, block long, settled array<struct<{_TEXT_SUMS_SCHEMA}>>"
    return texts.mapInArrow(look_up_partition, schema)


def _look_up_tail(lookups_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Join unresolved lookups to ``tail_df`` by bucket and add the matches to each text's sums."""

    def join_bucket(rows: pa.Table) -> pa.Table:
        (tail_index, weights), lookups = _sum_weights_by_entry(
            _TAIL.read(rows)
        ), _LOOKUPS.read(rows)
        match_idx = tail_index.get_indexer(lookups["entry"].copy())
        hits = np.flatnonzero(match_idx >= 0)
        lengths = (
            pc.binary_length(rows[_LOOKUPS.name]).fill_null(0).to_numpy()
            // lookups.itemsize
        )
        source_rows = np.repeat(np.arange(len(rows)), lengths)
        results = _LOOKUP_RESULTS.make(
            weight=weights[match_idx[hits]], slot=lookups["slot"][hits]
        )
        results = _LOOKUP_RESULTS.deal(results, source_rows[hits])
        blocks = rows.select(["block", "settled"])
        matched_rows = blocks.take(results["bucket"]).append_column(
            _LOOKUP_RESULTS.name, results[1]
        )
        return union_tables(matched_rows, blocks.drop_null())

    def aggregate_block(rows: pa.Table) -> pa.Table:
        # Duplicate blocks share an id and emit identical lookups, so divide by the copy count.
        copies = rows["settled"].drop_null()
        results = _LOOKUP_RESULTS.read(rows)
        keys, token_counts, *head_sums = copies[0].values.flatten()
        tail_sums = np.zeros((len(_SUM_COLUMNS), len(keys)))
        _accumulate_weights(tail_sums, results["slot"], results["weight"])
        sums = np.array([column.to_numpy() for column in head_sums]) + tail_sums / len(
            copies
        )
        return pa.table([keys, token_counts, *sums], ["key", "tokens", *_SUM_COLUMNS])

    results_schema = f"block long, settled array<struct<{_TEXT_SUMS_SCHEMA}>>, {_LOOKUP_RESULTS.name} binary"
    return (
        apply_by_bucket(join_bucket, results_schema, lookups_df, tail_df)
        .groupBy("block")
        .applyInArrow(aggregate_block, _TEXT_SUMS_SCHEMA)
        .dropDuplicates(["key"])
    )
