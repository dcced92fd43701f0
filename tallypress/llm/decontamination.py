"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, each paired with its offset in the window. A
document span that contains ``needed`` of the window's ``m`` shingles must contain at least one of
any ``m - needed + 1`` of them, so only that many, the rarest in the corpus, are joined (Chaudhuri,
Ganti and Kaushik, 2006). Length and position filters prune most candidates, and the rest are
verified by comparing their words.

Texts are scanned twice and never shuffled: once to count shingles, once to locate the rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypress.llm.batches import (
    to_list_array,
    build_list_array,
    iter_text_blocks,
    encode_utf8,
)
from tallypress.llm.joins import (
    NARROW_ROW_BYTES,
    document_key,
    filter_documents,
    broadcast_or_salted_join,
)
from tallypress.llm.words import ALPHANUMERIC_TABLE, Words, hash_shingles
from tallypress.support.scratch import materialize, materialize_with_metrics
from tallypress.support.skew import skew_join

# The Bloom filter has one 64-bit cell per shingle, within these bounds; 2^22 cells take 32 MB.
_MIN_CELLS, _MAX_CELLS = 1 << 16, 1 << 22
# At each of these offsets, six bits of a shingle's hash select one bit in its cell.
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Find the spans of each document that match ``benchmark`` (``item_id``, ``text``) windows.

    A-Z is lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. A
    window is ``window_words`` consecutive words of an item, or all of a shorter item. It matches
    any document span of equal length that has at least ``min_containment`` of its shingles at the
    same offsets; 1 requires an exact match. Words inside a match count as hits.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (runs of hit words, as zero-based
    ``start`` and exclusive ``end``), ``item_ids`` (distinct, sorted as strings) and
    ``contaminated`` (there are hits, and they cover at least ``min_hit_percent`` of the words).

    A null or empty item or document has no words. Duplicate items count once, and an item with a
    null id produces hits but is omitted from ``item_ids``. Documents with null or duplicate ids are
    each evaluated on their own text. An empty benchmark flags no documents.
    """
    result = _compute_contamination(
        docs, benchmark, window_words, shingle_words, min_containment, min_hit_percent
    )
    return result.select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated."""
    result = _compute_contamination(
        docs, benchmark, window_words, shingle_words, min_containment, min_hit_percent
    )
    return filter_documents(docs, result.selectExpr("key", "NOT contaminated AS keep"))


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
    min_hit_percent: float,
) -> DataFrame:
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "Shingles must fit in a window, and containment must lie in (0, 1]."
        )
    texts = docs.select(document_key(docs).alias("key"), encode_utf8())
    estimated_bytes = F.coalesce(
        F.sum(F.octet_length("window") + NARROW_ROW_BYTES), F.lit(0)
    )

    windows, window_metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        "windows",
        n=F.count("*"),
        size=estimated_bytes,
        shingle_sizes=F.collect_set("shingle_size"),
    )
    sizes = sorted(window_metrics["shingle_sizes"])
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .withColumn("needed", F.ceil(F.size("shingles") * min_containment - 1e-9))
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .withColumn("prefix_size", F.size("shingles") - F.col("needed") + 1)
        .drop("shingles")
    )
    all_shingles = windows.select(F.explode("shingles").alias("shingle"))
    frequencies = _count_shingles(
        texts, _build_bloom_filter(all_shingles, window_metrics["n"], sizes)
    )
    prefixes, prefix_metrics = materialize_with_metrics(
        _select_prefix_shingles(window_shingles, frequencies, all_shingles),
        "prefixes",
        n=F.count("*"),
        size=estimated_bytes,
    )

    context_words = {
        size: window_words - size if size == shingle_words else 0 for size in sizes
    }
    doc_anchors = materialize(
        _find_anchors(
            texts,
            _build_bloom_filter(prefixes, prefix_metrics["n"], sizes),
            context_words,
        ),
        "anchors",
    )
    anchors = doc_anchors.select("key", "n_words", F.inline("anchors"))
    matches = _verify_candidates(
        broadcast_or_salted_join(anchors, prefixes, prefix_metrics["size"], ["shingle"])
    )
    window_items = windows.select("window", "item_id").distinct()
    hits = _merge_hits(
        broadcast_or_salted_join(
            matches, window_items, window_metrics["size"], ["window"]
        )
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return doc_anchors.join(hits, "key", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    def extract_windows(batches):
        for block, texts in iter_text_blocks(batches):
            words = Words(texts, ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            rows = []
            for item in np.flatnonzero(words.counts):
                first = words.first[item]
                count = words.counts[item]
                length = min(count, window_words)
                size = min(count, shingle_words)
                shingles = hash_shingles(hashes[first : first + count], size)
                for i in range(count - length + 1):
                    window = words.phrase(first + i, first + i + length)
                    rows.append(
                        (
                            item,
                            window,
                            length,
                            size,
                            shingles[i : i + length - size + 1],
                        )
                    )
            if rows:
                items, phrases, lengths, sizes, shingle_sets = zip(*rows)
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"].take(list(items)),
                        "window": pa.array(phrases, pa.binary()),
                        "length": np.array(lengths, np.int32),
                        "shingle_size": np.array(sizes, np.int32),
                        "shingles": to_list_array(shingle_sets),
                    }
                )

    return benchmark.select(F.col("item_id").cast("string"), encode_utf8()).mapInArrow(
        extract_windows,
        "item_id string, window binary, length int, shingle_size int, shingles array<long>",
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A bounded-size Bloom filter that discards nearly all non-matching shingles before the join.

    It has no false negatives. Overfilling it adds false positives, which the join drops.
    """

    cells: np.ndarray
    shingle_sizes: Sequence[int]

    def matches(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shingle size with the start word indices and hashes of shingles that pass."""
        word_hashes = words.hashes()
        for size in self.shingle_sizes:
            shingles = hash_shingles(word_hashes, size)
            cells = self.cells[shingles & (len(self.cells) - 1)]
            starts = np.flatnonzero(cells)
            for shift in _BLOOM_HASH_SHIFTS:
                starts = starts[
                    (cells[starts] >> ((shingles[starts] >> shift) & 63)) & 1 == 1
                ]
            starts = starts[words.owners(starts) == words.owners(starts + size - 1)]
            yield size, starts, shingles[starts]


def _build_bloom_filter(
    shingles: DataFrame, count: int, shingle_sizes: Sequence[int]
) -> _ShingleBloomFilter:
    cells = np.zeros(
        min(_MAX_CELLS, max(_MIN_CELLS, 2 << count.bit_length())), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    cell_masks = (
        shingles.groupBy(F.col("shingle").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return _ShingleBloomFilter(cells, shingle_sizes)


def _count_shingles(texts: DataFrame, bloom_filter: _ShingleBloomFilter) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the Bloom filter."""

    def count_shingles(batches):
        for _, block_texts in iter_text_blocks(batches):
            for _, _, shingles in bloom_filter.matches(
                Words(block_texts, ALPHANUMERIC_TABLE)
            ):
                unique_shingles, counts = np.unique(shingles, return_counts=True)
                yield pa.record_batch({"shingle": unique_shingles, "frequency": counts})

    return (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle long, frequency long")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, all_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles as its prefix, then drop any absent from the corpus."""
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        skew_join(window_shingles, frequencies, ["shingle"], "left", like=all_shingles)
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter("rarity <= prefix_size AND frequency > 0")
        .select("shingle", "offset", "window", "length", "shingle_size", "needed")
    )


def _find_anchors(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter, context_words: dict[int, int]
) -> DataFrame:
    """Find each document's prefix shingles, with ``context_words`` per side for verification."""
    anchor_type = pa.struct(
        {
            "shingle": pa.int64(),
            "place": pa.int32(),
            "lead": pa.int32(),
            "nearby": pa.binary(),
        }
    )

    def find_anchors(batches):
        for block, block_texts in iter_text_blocks(batches):
            words = Words(block_texts, ALPHANUMERIC_TABLE)
            anchors_by_doc = [[] for _ in block_texts]
            for size, starts, shingles in bloom_filter.matches(words):
                for start, doc_idx, shingle in zip(
                    starts, words.owners(starts), shingles
                ):
                    low = max(words.first[doc_idx], start - context_words[size])
                    high = min(
                        words.first[doc_idx + 1], start + size + context_words[size]
                    )
                    position = start - words.first[doc_idx]
                    anchors_by_doc[doc_idx].append(
                        (shingle, position, start - low, words.phrase(low, high))
                    )
            anchors = pa.array(
                [anchor for group in anchors_by_doc for anchor in group], anchor_type
            )
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_words": words.counts,
                    "anchors": build_list_array(
                        anchors, [len(group) for group in anchors_by_doc]
                    ),
                }
            )

    return texts.mapInArrow(
        find_anchors,
        f"key {texts.schema['key'].dataType.simpleString()}, n_words long, "
        "anchors array<struct<shingle long, place int, lead int, nearby binary>>",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose window fits in the document and meets the containment threshold."""
    overlap_sql = """size(filter(
        sequence(1, length - shingle_size + 1),
        at -> slice(wanted, at, shingle_size) = slice(found, at, shingle_size)))"""
    return (
        candidates.withColumn("start", F.expr("place - offset"))
        .filter(
            "length <= n_words AND start BETWEEN 0 AND n_words - length AND offset <= lead"
        )
        .withColumns(
            {
                "wanted": F.expr("split(string(window), ' ')"),
                "found": F.expr(
                    "slice(split(string(nearby), ' '), greatest(lead - offset, 0) + 1, length)"
                ),
            }
        )
        .filter(f"{overlap_sql} >= needed")
        .selectExpr("key", "window", "start", "start + length AS end")
    )


def _merge_hits(matches: DataFrame) -> DataFrame:
    """Merge each document's matches into spans, and aggregate the hit count and item ids."""
    by_position = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("span", F.count_if("opens").over(by_position))
        .groupBy("key", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .groupBy("key")
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, end))) AS spans"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
