"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot
product of their vectors to the score. The model can therefore learn that an insult and a group name
are toxic together even if each is harmless alone, which a linear model cannot always express.

Terms are the Unicode case-folded words of a text and their stems. Word counts are capped at two,
and a term's feature value is its count normalized by the expected count in a non-toxic text of the
same length. This avoids penalizing long texts for an occasional benign word with a suspicious stem.

Terms associated with the label get dedicated features, as do the most frequent terms. All others
are hashed into shared buckets, so any term can take part in a pairwise interaction.

On small training sets, spurious interactions between common words fit the labels as well as insults
do. Weights are therefore penalized less the more their term is associated with one class (adaptive
lasso; Zou, 2006), so interactions only capture what individual terms cannot explain.
"""

from __future__ import annotations

import math
import tempfile
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import iter_text_blocks, apply_text_udf, encode_utf8
from tallypress.llm.joins import join_texts
from tallypress.llm.words import ALPHANUMERIC_TABLE, Words, extend_hashes
from tallypress.support.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)

DEFAULT_THRESHOLD = 0.3

# Stems are word prefixes of these byte lengths. They let the model generalize across suffixes.
_STEM_SIZES = range(4, 9)
# Critical value of the G-test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
# Quantization step used to store each feature value in one byte.
_STRENGTH_STEP = np.float32(1 / 32)
# A strong penalty selects features, then a weak one refits them without over-shrinking.
_PENALTIES = (0.25, 0.06)
# Interactions grow quadratically with the factors, so factors also get a squared L2 penalty.
_FACTOR_DECAY = 8
_BATCH_ROWS, _STEP_SIZE = 512, 0.05


@dataclass(frozen=True)
class FeatureSpace:
    """Maps term hashes to feature IDs: dedicated ``own`` terms first, then ``shared`` hash buckets.

    ``rates`` holds each active feature's frequency per counted word of non-toxic text, by ID.
    """

    own: pd.Index
    shared: int
    rates: pd.Series

    def columns(self, terms: np.ndarray) -> np.ndarray:
        """Return the position of each term's feature in ``rates``, or -1 if it is inactive."""
        feature_ids = self.own.get_indexer(terms)
        feature_ids = np.where(
            feature_ids >= 0, feature_ids, len(self.own) + terms % self.shared
        )
        return self.rates.index.get_indexer(feature_ids)


@dataclass(frozen=True)
class _SparseRows:
    """Sparse feature matrix stored as row lengths, column indices and quantized values."""

    lengths: np.ndarray
    columns: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> _SparseRows:
        """Build a matrix from rows produced by :meth:`packed`."""
        entries = np.concatenate(rows)
        lengths = np.array([len(row) for row in rows])
        return cls(lengths, (entries >> 8).astype(np.intp), entries.astype(np.uint8))

    def packed(self) -> list[np.ndarray]:
        """Return one array per row: column index in the high bits, value in the low byte."""
        return np.split(self.columns << 8 | self.steps, np.cumsum(self.lengths)[:-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with one row of ``weights`` and ``factors`` per active feature."""

    features: FeatureSpace
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""
        return apply_text_udf("double", lambda: self._score_block, text)

    def _score_block(self, texts: list[bytes]) -> pa.Array:
        matrix = _vectorize_texts(texts, self.features)
        return pa.array(
            _predict_probabilities(matrix, self.bias, self.weights, self.factors)[0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_buckets: int = 1 << 14,
    num_frequent_terms: int = 256,
    rank: int = 8,
    steps: int = 700,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Examples are deduplicated by text and label, then sampled by text hash down to ``max_examples``.
    Terms significantly associated with the label and the top ``num_frequent_terms`` terms get
    dedicated features; the rest are hashed into ``num_buckets`` shared features. Training stores
    examples sparsely and shrinks uninformative features to zero.

    Other label values, null IDs and labels without a matching document are ignored. Unless both
    classes are present, every text scores the smoothed toxic rate. This is 0.1 when there are no
    examples, so missing labels do not cause the whole corpus to be filtered out.
    """
    examples, metrics = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples),
        "examples",
        n=F.count("*"),
        toxic=F.count_if("toxic"),
    )
    bias = math.log((metrics["toxic"] + 0.1) / (metrics["n"] - metrics["toxic"] + 0.9))
    if not 0 < metrics["toxic"] < metrics["n"]:
        empty_features = FeatureSpace(
            pd.Index([], np.int64), num_buckets, pd.Series(dtype=float)
        )
        return ToxicityModel(empty_features, np.zeros(0), np.zeros((0, rank)), bias)

    features = _build_feature_space(
        examples, metrics["n"], metrics["toxic"], num_frequent_terms, num_buckets
    )
    rows, toxic = _collect_examples(examples, features)
    for penalty in _PENALTIES:
        num_features = len(features.rates)
        bias, weights, factors = _train(
            rows, toxic, num_features, bias, rank, steps, penalty
        )
        active = (weights != 0) | factors.any(1)
        features = replace(features, rates=features.rates[active])
        rows = _select_columns(rows, active)
    return ToxicityModel(features, weights[active], factors[active], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each score depends only on the document's full text. Null and empty texts use only the bias.
    """
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(model.score(docs["text"]) < threshold)


def _extract_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence, and each text's capped word count."""
    casefolded = [text.decode(errors="replace").casefold().encode() for text in texts]
    words = Words(casefolded, ALPHANUMERIC_TABLE)
    word_text_ids = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = words.hashes()
    word_keys = pd.Series(extend_hashes(word_hashes, word_text_ids))
    word_indices = np.flatnonzero(
        ~(word_keys.duplicated("first") & word_keys.duplicated("last"))
    )
    text_ids = [word_text_ids[word_indices]]
    hashes = [word_hashes[word_indices]]
    for size in _STEM_SIZES:
        word_indices = word_indices[words.lengths[word_indices] >= size]
        text_ids.append(word_text_ids[word_indices])
        hashes.append(words.stems(word_indices, size))
    word_counts = np.bincount(text_ids[0], minlength=len(texts))
    return np.concatenate(text_ids), np.concatenate(hashes), word_counts


def _vectorize_texts(texts: Sequence[bytes], features: FeatureSpace) -> _SparseRows:
    """Build a sparse matrix with one row per text and one column per active feature."""
    text_ids, hashes, word_counts = _extract_terms(texts)
    columns = features.columns(hashes)
    rates = features.rates.to_numpy()
    pairs, counts = np.unique(
        (text_ids * len(rates) + columns)[columns >= 0], return_counts=True
    )
    row_idx, col_idx = np.divmod(pairs, len(rates))
    values = np.log2(1 + counts / (1 + rates[col_idx] * word_counts[row_idx]))
    quantized = np.minimum(np.rint(values / _STRENGTH_STEP), 255).astype(np.uint8)
    return _SparseRows(np.bincount(row_idx, minlength=len(texts)), col_idx, quantized)


def _select_columns(rows: Sequence[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Filter packed rows to the columns selected by ``mask`` and reindex those columns."""
    offsets = (np.cumsum(~mask) << 8).astype(rows[0].dtype)
    filtered_rows = (row[mask[row >> 8]] for row in rows)
    return _spill_to_disk(
        (row - offsets[row >> 8] for row in filtered_rows), offsets.dtype
    )


def _spill_to_disk(rows: Iterable[np.ndarray], entry: np.dtype) -> list[np.ndarray]:
    """Write rows of dtype ``entry`` to a temporary file and return memory-mapped views.

    The file lives as long as the views do. Each training step reads only a few rows.
    """
    with tempfile.TemporaryFile() as file:
        row_ends = (
            np.cumsum([file.write(row.tobytes()) for row in rows]) // entry.itemsize
        )
        # Add padding because an empty file cannot be memory-mapped.
        file.write(bytes(entry.itemsize))
        file.flush()
        return np.split(np.asarray(np.memmap(file, entry, "r")), row_ends)[:-1]


def _predict_probabilities(
    rows: _SparseRows, bias: float, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted probability and the weighted sum of its latent factors."""
    squared_norms = (factors**2).sum(1)
    row_ends = np.cumsum(rows.lengths).tolist()
    params = np.column_stack([weights, squared_norms, factors])
    values = rows.steps.astype(params.dtype) * _STRENGTH_STEP
    powers = np.stack([values, values**2])
    sums = np.empty((len(row_ends), 2, params.shape[1]))
    for row, (start, end) in enumerate(pairwise([0, *row_ends])):
        sums[row] = powers[:, start:end] @ params.take(rows.columns[start:end], 0)
    linear = sums[:, 0, 0]
    factor_sums = sums[:, 0, 2:]
    self_interactions = sums[:, 1, 1]
    # The squared sum includes each pairwise interaction twice and each self-interaction once.
    interactions = ((factor_sums**2).sum(1) - self_interactions) / 2
    return (1 + np.tanh((bias + linear + interactions) / 2)) / 2, factor_sums


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .distinct()
    )
    labelled, count = materialize_with_count(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(valid_labels, "doc_id")
        .select("text_hash", F.col("toxic").cast("boolean"))
        .distinct(),
        "labelled",
    )
    if count > max_examples:
        # Downsample first to keep the sort small regardless of the number of labels.
        sample_key = F.pmod("text_hash", F.lit(1 << 52)) / (1 << 52)
        labelled = labelled.where(sample_key < (2 * max_examples + 100) / count)
        labelled = labelled.orderBy(sample_key, "toxic").limit(max_examples)
    return join_texts(labelled, docs).select("text_hash", "toxic", encode_utf8())


def _build_feature_space(
    examples: DataFrame,
    num_rows: int,
    num_toxic: int,
    num_frequent_terms: int,
    num_buckets: int,
) -> FeatureSpace:
    """Assign every term to a feature and compute each feature's rate in non-toxic text."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        """Return the Bernoulli log-likelihood at the observed positive rate."""
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    def g_statistic(count_col: str) -> Column:
        total = F.col(count_col)
        toxic = F.col(f"toxic_{count_col}")
        split_ll = log_likelihood(toxic, total) + log_likelihood(
            num_toxic - toxic, num_rows - total
        )
        return 2 * (split_ll - log_likelihood(F.lit(num_toxic), F.lit(num_rows)))

    counts = materialize(_count_terms(examples), "terms")
    candidates = counts.where("once > 1")
    significant = candidates.where(
        F.greatest(g_statistic("once"), g_statistic("twice")) >= _MIN_CHI_SQUARED
    )
    frequent = candidates.orderBy(F.desc("once"), "term").limit(num_frequent_terms)
    selected = dict(significant.union(frequent).select("term", "harmless").collect())
    vocab_counts = pd.Series(selected, pd.Index(sorted(selected), np.int64), float)

    bucket_counts = dict(
        counts.groupBy(F.pmod("term", F.lit(num_buckets))).sum("harmless").collect()
    )
    num_words = max(1, bucket_counts.pop(None))
    oov_counts = np.array(
        [bucket_counts.get(bucket, 0) for bucket in range(num_buckets)], float
    )
    oov_counts -= np.bincount(
        vocab_counts.index % num_buckets, vocab_counts, num_buckets
    )
    return FeatureSpace(
        vocab_counts.index,
        num_buckets,
        pd.Series(np.concatenate([vocab_counts, oov_counts]) / num_words),
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the texts, overall and toxic, containing each ``term`` at least ``once`` and ``twice``.

    ``harmless`` counts occurrences in non-toxic texts. The null term holds the total capped word
    count of those texts.
    """
    count_cols = ["once", "toxic_once", "twice", "toxic_twice", "harmless"]

    def count_partition_terms(batches):
        for block, texts in iter_text_blocks(batches):
            text_ids, hashes, word_counts = _extract_terms(texts)
            codes, terms = pd.factorize(hashes)
            pairs, counts = np.unique(codes * len(texts) + text_ids, return_counts=True)
            term_idx, text_idx = np.divmod(pairs, len(texts))
            labels = block["toxic"].to_numpy(zero_copy_only=False)
            is_toxic = labels[text_idx]
            is_repeated = counts > 1
            weights = [
                None,
                is_toxic,
                is_repeated,
                is_toxic & is_repeated,
                counts * ~is_toxic,
            ]
            totals = [
                np.bincount(term_idx, w, len(terms)).astype(np.int64) for w in weights
            ]
            yield pa.record_batch([terms, *totals], ["term", *count_cols])
            total_row = [
                pa.nulls(1, pa.int64()),
                [0],
                [0],
                [0],
                [0],
                [word_counts[~labels].sum()],
            ]
            yield pa.record_batch(total_row, ["term", *count_cols])

    return (
        examples.select("toxic", "text")
        .mapInArrow(
            count_partition_terms,
            ", ".join(f"{name} long" for name in ["term", *count_cols]),
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def _collect_examples(
    examples: DataFrame, features: FeatureSpace
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect packed rows and labels, sorted by text hash and label for determinism."""
    dtype = np.min_scalar_type(len(features.rates) << 8)

    def vectorize_partition(batches):
        for block, texts in iter_text_blocks(batches):
            rows = _vectorize_texts(texts, features).packed()
            compressed = [zlib.compress(row.astype(dtype), 1) for row in rows]
            yield block.drop_columns("text").append_column(
                "steps", pa.array(compressed, pa.binary())
            )

    vectorized = examples.mapInArrow(
        vectorize_partition, "text_hash long, toxic boolean, steps binary"
    )
    sort_keys = []

    def iter_rows():
        for text_hash, toxic, compressed in materialize(
            vectorized, "strengths"
        ).toLocalIterator():
            sort_keys.append((text_hash, toxic))
            yield np.frombuffer(zlib.decompress(compressed), dtype)

    with scratch_scope():
        rows = _spill_to_disk(iter_rows(), dtype)
    order = sorted(range(len(rows)), key=sort_keys.__getitem__)
    return [rows[i] for i in order], np.array([sort_keys[i][1] for i in order])


def _compute_penalty_scales(
    examples: Sequence[np.ndarray], toxic: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's adaptive lasso scale from the log ratio of its per-class means."""
    toxic_sums, non_toxic_sums = np.zeros((2, num_features))
    for row, is_toxic in zip(examples, toxic):
        (toxic_sums if is_toxic else non_toxic_sums)[row >> 8] += (
            row & 255
        ) * _STRENGTH_STEP
    expected = non_toxic_sums * toxic.sum() / (~toxic).sum()
    return 1 / (0.25 + np.abs(np.log((1 + toxic_sums) / (1 + expected))))


def _train(
    examples: Sequence[np.ndarray],
    toxic: np.ndarray,
    terms: int,
    bias: float,
    rank: int,
    steps: int,
    penalty: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize log loss with norm penalties on weights and factors, using proximal Adam.

    Column 0 of ``params`` holds the weights and the rest hold the factors. The last row is the bias.
    """
    rng = np.random.default_rng(0)
    num_rows = len(examples)
    params = rng.normal(0, 0.01, (terms + 1, 1 + rank)).astype(np.float32)
    params[:, 0], params[-1] = 0, [bias] + [0] * rank
    weights, factors = params[:-1, 0], params[:-1, 1:]
    grad = np.zeros_like(params)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros((terms + 1, 2))
    full_penalty = penalty / num_rows**0.75
    penalty_scales = _compute_penalty_scales(examples, toxic, terms)[:, None]
    param_groups = [(slice(0, 1), 1, penalty_scales), (slice(1, None), 0.2, 1)]
    for step in range(1, steps + 1):
        batch_indices = rng.choice(num_rows, min(num_rows, _BATCH_ROWS), replace=False)
        batch = _SparseRows.of([examples[i] for i in batch_indices])
        probabilities, factor_sums = _predict_probabilities(
            batch, params[-1, 0], weights, factors
        )
        errors = (probabilities - toxic[batch_indices]) / len(batch_indices)
        values = batch.steps * float(_STRENGTH_STEP)
        for column, grad_terms in enumerate([errors, *(errors * factor_sums.T)]):
            grad_terms = values * np.repeat(grad_terms, batch.lengths)
            grad[:-1, column] = np.bincount(batch.columns, grad_terms, terms)
        self_interactions = values**2 * np.repeat(errors, batch.lengths)
        grad[:-1, 1:] -= (
            np.bincount(batch.columns, self_interactions, terms)[:, None] * factors
        )
        grad[-1, 0] = errors.sum()

        # Warm up the penalty because factors start near zero, where their gradient vanishes.
        reg = full_penalty * min(1, 5 * step / steps)
        grad[:-1, 1:] += _FACTOR_DECAY * reg * factors
        moment1 += 0.1 * (grad - moment1)
        base_lr = _STEP_SIZE * min(step / 50, 1, 2 * (1 - step / (steps + 1)))
        for group, (columns, lr_scale, reg_scale) in enumerate(param_groups):
            moment2[:, group] += 0.01 * (
                (grad[:, columns] ** 2).sum(1) - moment2[:, group]
            )
            denominator = (
                np.sqrt(moment2[:, group, None] / (1 - 0.99**step)) + full_penalty
            )
            lr = lr_scale * base_lr / denominator
            params[:, columns] -= lr * moment1[:, columns]
            norms = np.linalg.norm(params[:-1, columns], axis=1, keepdims=True)
            params[:-1, columns] *= np.maximum(
                0, 1 - lr[:-1] * reg * reg_scale / (norms + 1e-12)
            )
    return float(params[-1, 0]), weights.astype(float), factors.astype(float)
