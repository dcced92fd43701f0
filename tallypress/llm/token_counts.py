"""Count tokens using a cache keyed by text digest and tokenizer digest.

Successive versions of a corpus share most of their texts, and each version contains many
duplicates. Texts are deduplicated and only tokenized if no count is cached for the same tokenizer.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib import metadata
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypress.llm.batches import SMALL_BLOCK_BYTES, iter_text_blocks, encode_utf8
from tallypress.llm.joins import document_key, filter_documents
from tallypress.support.files import Folder
from tallypress.support.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from tallypress.support.skew import skew_join

_CACHE_SCHEMA = "digest binary, n_tokens long"
# Limits for the per-task word cache: maximum number of entries and maximum word length in bytes.
_REMEMBERED_WORDS = 1 << 19
_REMEMBERED_LENGTH = 64

TokenCounter = Callable[[Sequence[bytes]], Sequence[int]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        return cls(library_by_suffix[Path(path).suffix], Path(path).read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file contents and the library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a token counter that does not add special tokens (e.g. BOS/EOS), truncate or pad."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(processor.encode(text)) for text in texts]

        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_batch(texts: Sequence[bytes]) -> list[int]:
            return [
                len(encoding)
                for chunk in batched(map(bytes.decode, texts), 256)
                for encoding in tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]

        if _splits_before_spaces(json.loads(self.content)):
            memoized_counter = _memoize_counter(count_batch)
            return lambda texts: _count_by_word(texts, memoized_counter)
        return count_batch


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (cache hit) for each row.

    Texts are normalised first: nulls become empty strings, invalid UTF-8 is repaired, and
    ``normalise`` is applied if given. Both counts refer to the normalised text. Rows with null or
    duplicate ids are each counted on their own text.

    New counts are appended to the ``cache`` folder, which can be shared by multiple tokenizers. If
    it is omitted, a scratch folder is used for this run. Concurrent runs may write duplicate
    counts, which are deduplicated on read.
    """
    spark = docs.sparkSession
    cache_folder = (
        Folder(spark, cache) if cache else create_scratch_folder(spark, "token-cache")
    )
    partition_dir = f"tokenizer={vocabulary.version}"
    normalised_text = F.make_valid_utf8(F.coalesce(docs["text"], F.lit("")))
    normalised_text = encode_utf8(
        normalise(normalised_text) if normalise else normalised_text
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    digests_df = materialize(
        docs.select(document_key(docs).alias("key"), normalised_text).select(
            "key", digest, F.length("text").cast("long").alias("n_bytes")
        ),
        "digests",
    )
    distinct_df, metrics = materialize_with_metrics(
        digests_df.groupBy("digest")
        .agg(F.min("key").alias("first"))
        .join(_read_cached_counts(spark, cache_folder, partition_dir), "digest", "left")
        .selectExpr("digest", "first", "n_tokens IS NOT NULL AS cached"),
        "distinct-texts",
        misses=F.count_if(~F.col("cached")),
    )
    cache_status_df = skew_join(digests_df, distinct_df, ["digest"])
    if metrics["misses"]:
        keep_flags = cache_status_df.selectExpr(
            "key", "key = first AND NOT cached AS keep"
        )
        uncached_df = (
            filter_documents(docs, keep_flags)
            .select(normalised_text)
            .select(digest, "text")
        )
        _count_uncached_tokens(uncached_df, vocabulary).write.mode("append").parquet(
            cache_folder.path(partition_dir)
        )
    counts_df = skew_join(
        cache_status_df,
        _read_cached_counts(spark, cache_folder, partition_dir),
        ["digest"],
        like=digests_df,
    )
    return counts_df.select("key.doc_id", "n_bytes", "n_tokens", "cached")


def _read_cached_counts(
    spark: SparkSession, cache_folder: Folder, partition_dir: str
) -> DataFrame:
    if not cache_folder.holds(partition_dir):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_folder.path(partition_dir))
        .dropDuplicates(["digest"])
    )


def _count_uncached_tokens(uncached_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_partition(batches):
        counter = vocabulary.counter()
        for block, texts in iter_text_blocks(batches, 2 * SMALL_BLOCK_BYTES):
            counts = pa.array(counter(texts), pa.int64())
            yield pa.record_batch({"digest": block["digest"], "n_tokens": counts})

    return uncached_df.mapInArrow(count_partition, _CACHE_SCHEMA)


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer always splits before a space that follows a visible character."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            " " in token["content"] or token["rstrip"] or token["single_word"]
            for token in config.get("added_tokens") or []
        )
    )


def _memoize_counter(counter: TokenCounter) -> TokenCounter:
    """Memoize ``counter`` for the first words seen, which tend to include the frequent ones."""
    word_cache: dict[bytes, int] = {}

    def count_with_cache(words: Sequence[bytes]) -> list[int]:
        counts = list(map(word_cache.get, words))
        misses = [i for i, cached_count in enumerate(counts) if cached_count is None]
        for i, count in zip(misses, counter([words[i] for i in misses])):
            counts[i] = count
            if (
                len(word_cache) < _REMEMBERED_WORDS
                and len(words[i]) <= _REMEMBERED_LENGTH
            ):
                word_cache[words[i]] = count
        return counts

    return count_with_cache


def _count_by_word(texts: Sequence[bytes], counter: TokenCounter) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word only once.

    Equivalent to ``counter(texts)`` for tokenizers that satisfy :func:`_splits_before_spaces`.
    """
    data = b"".join(texts)
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    space_idx = np.flatnonzero(byte_values[2:] == ord(" ")) + 2
    prev_byte = byte_values[space_idx - 1]
    lead_byte = byte_values[space_idx - 2]
    # Neither visible ASCII nor the range U+00C0 to U+07FF contains whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[after_visible]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    tokens_per_word = np.array(
        counter(words.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(tokens_per_word[words.indices.to_numpy()])]
    )
    return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])
