"""Identify languages with a nearest-centroid classifier.

Each text is represented as a unit TF-IDF vector over hashed letter n-grams. Clustering gives each
language several centroids to cover its different scripts and registers. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if its distance to that
centroid exceeds the rejection radius.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import (
    TextProcessor,
    to_list_array,
    to_matrix,
    iter_text_blocks,
    apply_text_udf,
    encode_utf8,
)
from tallypress.llm.clustering import fit_kmeans
from tallypress.llm.joins import NARROW_ROW_BYTES, broadcast_or_salted_join, join_texts
from tallypress.support.frames import top_n_per_group
from tallypress.support.scratch import materialize, materialize_with_count

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_NUM_LENGTH_CLASSES = 33
_PIECE_CHARS = 1 << 20
_UNSEEN, _GAP = 0, ord(" ")
_PREDICTION_SCHEMA = (
    "struct<lang string, score double, length_class int, rejected boolean>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. Row ``i`` of ``centroids`` belongs to ``languages[i]``.

    ``radii[i, j]`` is the maximum accepted cosine distance from centroid ``i`` for a text whose
    letter count has bit length ``j``. Short texts lie further from every centroid than long ones.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    radii: np.ndarray

    def verdict(self, text: Column) -> Column:
        """Return a prediction struct of ``lang``, ``score``, ``length_class`` and ``rejected``."""
        return apply_text_udf(_PREDICTION_SCHEMA, self._reader, text)

    def _reader(self) -> TextProcessor:
        counter = _NgramCounter(len(self.idf))
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "length_class": pa.int32(),
        }
        prediction_type = pa.struct(fields | {"rejected": pa.bool_()})

        def predict(text: bytes) -> tuple[str, float, int, bool]:
            counts, num_letters = counter.count(text)
            if not num_letters or not self.languages:
                return UNDETERMINED, 0.0, 0, not num_letters
            similarities = self.centroids @ _tfidf_vector(counts, self.idf)
            nearest = similarities.argmax()
            length_class = num_letters.bit_length()
            score = min(1.0, float(similarities[nearest]))
            rejected = bool(1 - score > self.radii[nearest, length_class])
            return self.languages[nearest], score, length_class, rejected

        return lambda texts: pa.array(
            [predict(text) for text in texts], prediction_type
        )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 1000,
    hash_bits: int = 14,
    min_similarity_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a model on the rows whose ``text`` contains a letter and whose ``lang`` is not null.

    Document frequencies and rejection radii use all such rows. Only the clustering uses a sample:
    up to ``examples_per_language`` distinct texts, selected by hash. A text is rejected if its
    cosine similarity is below ``min_similarity_ratio`` times the median for its language and length.

    With no training rows, the model labels every text undetermined and rejects only those without
    letters.
    """
    labelled = docs.select("lang", "text").where(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    idf = _compute_idf(labelled, 1 << hash_bits)
    centroids = _fit_centroids(
        _sample_examples(labelled, examples_per_language), idf, centroids_per_language
    )

    languages = centroids["lang"].to_pylist()
    if not languages:
        return LanguageModel(
            idf, [], np.zeros((0, len(idf))), np.zeros((0, _NUM_LENGTH_CLASSES))
        )
    accept_all_radii = np.ones((len(languages), _NUM_LENGTH_CLASSES))
    model = LanguageModel(
        idf, languages, to_matrix(centroids["centroid"]), accept_all_radii
    )
    return replace(
        model, radii=1 - min_similarity_ratio * _median_cosines(labelled, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

    The prediction depends only on the full text. A text that is null or has no letters is labelled
    ``und``, scores 0 and is rejected. Any other text is assigned the nearest language even if it is
    rejected; ties go to the language that sorts first.
    """
    predictions = docs.select("doc_id", model.verdict(docs["text"]).alias("verdict"))
    return predictions.selectExpr(
        "doc_id", "verdict.lang AS lang_pred", "verdict.score", "verdict.rejected"
    )


def drop_unrecognised(
    docs: DataFrame, model: LanguageModel, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Drop rejected documents and, if ``wanted`` is given, documents in any other language."""
    if wanted is not None:
        is_wanted = np.isin(model.languages, list(wanted))[:, None]
        model = replace(model, radii=np.where(is_wanted, model.radii, -1))
    return docs.where(~model.verdict(docs["text"])["rejected"])


class _NgramCounter:
    """Counts hashed n-grams of lowercased letters. Runs of other characters become one space."""

    def __init__(self, buckets: int):
        self._buckets = buckets
        self._shift = np.uint32(33 - buckets.bit_length())
        # Lazily filled lookup tables: each code point's normalised form and whether it is a letter.
        self._forms = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        self._is_letter = np.zeros(sys.maxunicode + 1, bool)

    def count(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return the n-gram count per hash bucket and the number of letters."""
        normalised, num_letters = self._spell(f" {text.decode(errors='replace')} ")
        counts = np.zeros(self._buckets, np.int64)
        for start in range(0, len(normalised), _PIECE_CHARS):
            chunk = normalised[start : start + _PIECE_CHARS + _MAX_NGRAM_SIZE - 1]
            hashes = np.zeros(len(chunk) + 1, np.uint32)
            bucket_arrays = []
            for size in range(1, _MAX_NGRAM_SIZE + 1):
                hashes = (hashes[:-1] ^ chunk[size - 1 :]) * np.uint32(0x9E3779B1)
                buckets = hashes[:_PIECE_CHARS] >> self._shift
                bucket_arrays.append(
                    buckets if size > 1 else buckets[chunk[:_PIECE_CHARS] != _GAP]
                )
            counts += np.bincount(
                np.concatenate(bucket_arrays), minlength=self._buckets
            )
        return counts, num_letters

    def _spell(self, text: str) -> tuple[np.ndarray, int]:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        normalised = self._forms.take(code_points)
        if not normalised.all():
            for code_point in np.unique(code_points[normalised == _UNSEEN]):
                category = unicodedata.category(chr(code_point))[0]
                self._forms[code_point] = (
                    ord(chr(code_point).lower()[0]) if category in "LM" else _GAP
                )
                self._is_letter[code_point] = category == "L"
            normalised = self._forms.take(code_points)
        keep_mask = normalised != _GAP
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return normalised[keep_mask], int(
            np.count_nonzero(self._is_letter.take(code_points))
        )


def _tfidf_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return a unit TF-IDF vector, using square-root TF so that repeated lines do not dominate."""
    vector = np.sqrt(counts.astype(np.float32)) * idf
    return vector / np.linalg.norm(vector)


def _compute_idf(labelled: DataFrame, buckets: int) -> np.ndarray:
    def count_documents(batches):
        # An extra bucket at the end holds the total document count.
        counter = _NgramCounter(buckets)
        doc_freq = np.zeros(buckets + 1, np.int64)
        for _, texts in iter_text_blocks(batches):
            doc_freq[-1] += len(texts)
            for text in texts:
                doc_freq[:-1] += counter.count(text)[0] > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freq), "seen": doc_freq[doc_freq > 0]}
        )

    bucket_counts = (
        labelled.select(encode_utf8())
        .mapInArrow(count_documents, "bucket long, seen long")
        .groupBy("bucket")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    doc_freq = np.zeros(buckets + 1)
    doc_freq[bucket_counts["bucket"].to_numpy()] = bucket_counts["seen"].to_numpy()
    return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)


def _sample_examples(labelled: DataFrame, size: int) -> DataFrame:
    """Sample each language's ``size`` distinct texts with the lowest hashes, ranked in ``place``."""
    text_hashes = materialize(
        labelled.select("lang", F.xxhash64("text").alias("text_hash")).distinct(),
        "texts",
    )
    language_counts, num_languages = materialize_with_count(
        text_hashes.groupBy("lang").count(), "languages"
    )
    # Downsample first so that each language's task gets a few thousand rows, regardless of skew.
    downsampled = broadcast_or_salted_join(
        text_hashes, language_counts, num_languages * NARROW_ROW_BYTES, ["lang"]
    ).where(F.col("text_hash") / 2.0**64 + 0.5 < (2 * size + 100) / F.col("count"))
    return join_texts(
        top_n_per_group(downsampled, ["lang"], ["text_hash"], size), labelled
    )


def _fit_centroids(examples: DataFrame, idf: np.ndarray, count: int) -> pa.Table:
    """Cluster each language's sample in one task and return the centroids sorted by ``lang``."""

    def count_ngrams(batches):
        counter = _NgramCounter(len(idf))
        for block, texts in iter_text_blocks(batches):
            compressed = [
                zlib.compress(counts.astype(np.uint32), 1) if num_letters else None
                for counts, num_letters in map(counter.count, texts)
            ]
            batch = block.drop_columns("text").append_column(
                "counts", pa.array(compressed, pa.binary())
            )
            yield batch.drop_null()

    def find_centroids(sample: pa.Table) -> pa.Table:
        vectors = np.empty((len(sample), len(idf)), np.float32)
        for vector, compressed in zip(
            vectors, sample.sort_by("place")["counts"].to_pylist()
        ):
            vector[:] = _tfidf_vector(
                np.frombuffer(zlib.decompress(compressed), np.uint32), idf
            )
        centroids = fit_kmeans(vectors, count, steps=20, on_sphere=True)
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "centroid": to_list_array(centroids),
            }
        )

    return (
        examples.select("lang", "place", encode_utf8())
        .mapInArrow(count_ngrams, "lang string, place int, counts binary")
        .groupBy("lang")
        .applyInArrow(find_centroids, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )


def _median_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the median cosine similarity of correct predictions by language and length class.

    The result has one row per centroid, holding the medians for that centroid's language.
    """
    medians = (
        labelled.select("lang", model.verdict(labelled["text"]).alias("verdict"))
        .groupBy("lang", "verdict.length_class")
        # Rounding to three decimals caps each group's aggregation state at about 1,000 values.
        .agg(
            F.expr(
                "median(if(lang = verdict.lang, round(verdict.score, 3), NULL)) AS cosine"
            )
        )
        .dropna()
        .toArrow()
        .to_pandas()
        .sort_values("length_class")
    )
    result = np.zeros((len(model.languages), _NUM_LENGTH_CLASSES))
    for language, group in medians.groupby("lang"):
        # Interpolate length classes missing from the training data, down to 0 at zero letters.
        interpolated = np.interp(
            range(_NUM_LENGTH_CLASSES), [0, *group.length_class], [0, *group.cosine]
        )
        result[np.equal(model.languages, language)] = interpolated
    return result
