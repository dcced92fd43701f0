"""Group near-duplicates by the Hamming distance of their SimHash fingerprints, using pivot filtering.

By the triangle inequality, fingerprints within ``k`` bits of each other have distances to any pivot
that differ by at most ``k``. A candidate pair is therefore pruned as soon as its precomputed
distances to one pivot differ by more, and only the remaining pairs get an exact comparison.

Pivot distances also provide the blocking key. When the bits are split into ``k + 2`` groups, two
matching fingerprints agree in at least two. For pivots that differ from each other only in those
two groups, both fingerprints have the same distances up to a constant offset. These relative
distances are hashed into a cell id, and only fingerprints in the same cell are compared. Oversized
cells are split recursively on their remaining bits, so no match is lost and no task runs an
all-pairs comparison on a large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.llm.batches import apply_text_udf
from tallypress.llm.joins import (
    NARROW_ROW_BYTES,
    document_key,
    filter_documents,
    broadcast_or_salted_join,
)
from tallypress.llm.words import extend_hashes, mix64
from tallypress.operators.graph import connected_components
from tallypress.support.frames import repartition_by, union_by_name
from tallypress.support.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_SEED = 42
_PIVOTS = mix64(np.arange(32)).view(np.uint64)
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a ``long``: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased, and repeated shingles count each time.
    A text with too few words forms a single shingle. Returns zero if the text is null or blank.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
        )

    return apply_text_udf("long", lambda: hash_batch, text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the row's connected component. Texts without words share
    fingerprint zero, which is matched like any other. Rows with null ids match as usual, but
    non-null ids take precedence as ``component_id``. Cells with more than ``cell_size``
    fingerprints are split, which does not change the result.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, cell_size)
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    keep_flags, metrics = materialize_with_metrics(
        _assign_groups(docs, shingle_words, max_distance, cell_size)
        .groupBy("key", F.expr("key = leader AS keep"))
        .count(),
        "leaders",
        repeated=F.count_if(F.expr("keep AND count > 1")),
    )
    filtered_docs = filter_documents(docs, keep_flags)
    return (
        filtered_docs.dropDuplicates(["doc_id", "text"])
        if metrics["repeated"]
        else filtered_docs
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``leader``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 62:
        raise ValueError(
            "Shingles need a word, and the distance must lie between 0 and 62."
        )
    fingerprint_col = fingerprint(docs["text"], shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(document_key(docs).alias("key"), fingerprint_col), "fingerprints"
    )
    # Deduplicate identical fingerprints to a single row each. Null ids sort last.
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key"))
    exact_groups = hashed_docs.groupBy("fingerprint").agg(
        min_key.alias("first"), F.count("*").alias("copies")
    )
    distinct_fingerprints = materialize(exact_groups, "distinct")

    edges = _build_edges(
        _partition_into_cells(distinct_fingerprints, max_distance, cell_size),
        max_distance,
    )
    components, row_count = materialize_with_count(
        connected_components(edges)
        .select(F.col("node").alias("fingerprint"), "component")
        .join(distinct_fingerprints, "fingerprint"),
        "linked",
    )
    size_bytes = 2 * row_count * NARROW_ROW_BYTES
    min_keys = components.groupBy("component").agg(F.min("first").alias("overall"))
    key_lookup = broadcast_or_salted_join(
        components, min_keys, size_bytes, ["component"]
    ).select("fingerprint", "overall")
    # Most documents are singletons, which default to their own key and need no lookup entry.
    canonical_keys, row_count = materialize_with_count(
        broadcast_or_salted_join(
            distinct_fingerprints, key_lookup, size_bytes, ["fingerprint"], "left"
        )
        .filter("copies > 1 OR overall IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(overall, first).key AS leader"),
        "leaders",
    )
    joined = broadcast_or_salted_join(
        hashed_docs,
        canonical_keys,
        row_count * NARROW_ROW_BYTES,
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("leader", F.coalesce("leader", "key"))


def _partition_into_cells(
    distinct_fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (``cell``, ``fingerprint``) rows such that every matching pair shares a cell."""
    pending = distinct_fingerprints.selectExpr(
        "0L AS cell", "-1L AS free_bits", "fingerprint"
    )
    completed_dfs = []
    while True:
        members = materialize(_split_cells(pending, max_distance), "cells")
        # Cells with too few free bits to split can hold only a few distinct fingerprints.
        splittable = members.filter(F.bit_count("free_bits") >= max_distance + 2)
        oversized, count = materialize_with_count(
            splittable.groupBy("cell")
            .count()
            .filter(F.col("count") > cell_size)
            .select("cell"),
            "crowded",
        )
        if not count:
            return union_by_name(*completed_dfs, members).select("cell", "fingerprint")
        completed_dfs.append(
            broadcast_or_salted_join(
                members, oversized, count * NARROW_ROW_BYTES, ["cell"], "left_anti"
            )
        )
        pending = broadcast_or_salted_join(
            members, oversized, count * NARROW_ROW_BYTES, ["cell"], "left_semi"
        )


def _split_cells(members: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one subcell for every pair of its free-bit groups."""

    def assign_subcells(batches):
        for batch in batches:
            cells, free_bits, fingerprints = (
                batch[name].to_numpy() for name in ("cell", "free_bits", "fingerprint")
            )
            for mask_a, mask_b in combinations(
                _partition_bits(free_bits, max_distance + 2), 2
            ):
                fixed_bits = mask_a | mask_b
                pivots = _PIVOTS[:, None] & fixed_bits.view(np.uint64)
                pivot_distances = _compute_pivot_distances(fingerprints, pivots)
                cell = extend_hashes(cells, fixed_bits)
                for distances in pivot_distances[1:]:
                    cell = extend_hashes(cell, distances - pivot_distances[0])
                yield pa.record_batch(
                    {
                        "cell": cell,
                        "free_bits": free_bits & ~fixed_bits,
                        "fingerprint": fingerprints,
                    }
                )

    return members.mapInArrow(
        assign_subcells, "cell long, free_bits long, fingerprint long"
    )


def _partition_bits(masks: np.ndarray, num_groups: int) -> np.ndarray:
    """Distribute the set bits of each mask round-robin across ``num_groups`` masks."""
    group_masks = np.zeros((num_groups, len(masks)), np.int64)
    remaining = masks.copy()
    for i in range(64):
        lowest_bit = remaining & -remaining
        group_masks[i % num_groups] |= lowest_bit
        remaining ^= lowest_bit
    return group_masks


def _compute_pivot_distances(
    fingerprints: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return a Hamming distance matrix with one row per pivot and one column per fingerprint."""
    return np.bitwise_count(pivots ^ fingerprints.view(np.uint64)).view(np.int8)


def _build_edges(cells: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as the matching pairs.

    Each task reduces its matches to star graphs, so a dense group of near-duplicates produces one
    edge per member instead of one per pair.
    """

    def generate_edges(batches):
        for cell, fingerprints in _rebatch_by_cell(batches):
            left, right = _find_close_pairs(cell, fingerprints, max_distance)
            yield _build_star_edges(fingerprints, left, right)

    sorted_cells = repartition_by(cells, ["cell"]).sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(generate_edges, "a long, b long").distinct()


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell spans multiple batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer


def _find_close_pairs(
    cell: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of the matching pairs within each cell as a ``(2, n)`` array."""
    distances = _compute_pivot_distances(fingerprints, _PIVOTS[:, None])
    order = np.lexsort([distances[0], cell])
    cell = cell[order]
    fingerprints = fingerprints[order]
    distances = distances[:, order]
    pairs = [np.zeros((2, 0), np.int64)]
    # Each cell is sorted by distance to the first pivot, so a row's scan can stop as soon as that
    # distance differs by more than max_distance.
    active, offset = np.arange(len(cell)), 0
    while len(active):
        offset += 1
        active = active[active + offset < len(cell)]
        in_range = distances[0, active + offset] - distances[0, active] <= max_distance
        left = active = active[in_range & (cell[active + offset] == cell[active])]
        for chunk in np.array_split(distances[1:], 8):
            lower_bound = np.abs(chunk[:, left] - chunk[:, left + offset]).max(0)
            left = left[lower_bound <= max_distance]
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        left = left[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(order[np.stack([left, left + offset])])
    return np.hstack(pairs)


def _build_star_edges(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Build edges from each connected component's smallest fingerprint to its other members."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    non_root = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[non_root]], "b": nodes[non_root]})
