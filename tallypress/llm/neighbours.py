"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are assigned to inverted lists by nearest centroid, and each query probes its nearest lists.
After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any
squared distance. Candidates are therefore scanned one block of columns at a time and pruned as soon
as a hypothesis test indicates that they are farther than the query's current k-th neighbour. Exact
distances are computed on the original vectors for the remaining candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypress.llm.batches import to_list_array, to_matrix, positions_within_runs
from tallypress.llm.clustering import (
    fit_kmeans,
    find_nearest_centroids,
    squared_distances,
    squared_norms,
)
from tallypress.llm.joins import NARROW_ROW_BYTES, broadcast_or_salted_join
from tallypress.support.frames import repartition_by, union_by_name, top_n_per_group
from tallypress.support.scratch import materialize, materialize_with_count

_TILE_ROWS = 256
_NUM_TUNING_QUERIES = 500
_SAMPLE_ROWS_PER_LIST = 16
# Rotated vectors are float32. This tolerance, scaled by their squared norms, covers the rounding error.
_ROUNDING_TOLERANCE = 1e-6
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SCAN_GROUP_KEYS = ["list", "shard", "batch"]


@dataclass(frozen=True)
class VectorIndex:
    """Inverted file (IVF) index whose ``rows`` contain ``vec_id``, ``vector``, ``list`` and ``blocks``.

    ``blocks`` is the rotated residual (the vector minus its list's centroid), split into column blocks.
    """

    rows: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def build_index(
    vectors: DataFrame,
    sample_size: int = 32_768,
    k: int = 10,
    target_recall: float = 0.98,
    block_columns: int = 16,
) -> VectorIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common length. Duplicate rows count once.

    Centroids are fitted on up to ``sample_size`` distinct vectors, sampled by hash. The number of
    lists to probe is tuned on that sample to reach ``target_recall`` for the true ``k`` nearest
    neighbours. Clustered data needs only a few lists, while uniform data needs most of them.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)

    sample = (
        _sample_vectors(valid_vectors, sample_size)
        if count
        else np.ones((1, dimensions))
    )
    num_lists = max(1, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST))
    # Hold the tuning queries out of the k-means fit to avoid overestimating recall.
    num_holdout = min(_NUM_TUNING_QUERIES, len(sample) // 4)
    centroids = fit_kmeans(sample[num_holdout:], num_lists, steps=10)
    num_probes = _estimate_num_probes(sample, num_holdout, centroids, k, target_recall)
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )[0]
    starts = range(1, dimensions + 1, block_columns)
    blocks = [F.slice("rotated", start, block_columns) for start in starts]
    rows = _assign_lists_and_rotate(valid_vectors, centroids, rotation).withColumn(
        "blocks", F.array(blocks)
    )
    return VectorIndex(
        materialize(rows.drop("rotated"), "index"), centroids, rotation, num_probes
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 2.1,
    task_rows: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance in double precision, with ties broken by the smaller id. Rows
    with the query's own id are excluded. Queries are validated in the same way as indexed rows.
    Vectors that share an id count as one query or neighbour, using their minimum distance. A query
    gets fewer than ``k`` rows only if the index has too few candidates.

    After ``d`` columns, a candidate is pruned if its estimated distance exceeds the k-th best by a
    factor of ``1 + confidence / sqrt(d)``. Each query scans its nearest list first, then uses the
    k-th distance found there as the bound for the other lists. Large or frequently probed lists are
    split so that each task handles at most about ``task_rows`` vectors and ``task_rows`` queries.
    """
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == len(index.rotation))
        .distinct()
    )
    routed_queries = materialize(
        _select_probe_lists(valid_queries, index.centroids, index.probes), "queries"
    )
    centroids = index.centroids
    rotation = index.rotation
    candidates = _limit_duplicate_vectors(index.rows, k)

    def scan_shard(rows: pa.Table, batch: pa.Table) -> pa.Table:
        rotated_queries = (
            _to_vector_matrix(batch) - centroids[rows["list"][0].as_py()]
        ) @ rotation
        return _adaptive_scan(rows, batch, rotated_queries, k, confidence)

    def scan_lists(probes: DataFrame) -> DataFrame:
        return _scan_probed_lists(candidates, probes, scan_shard, task_rows)

    initial_probes = routed_queries.withColumns(
        {"list": F.col("lists")[0], "bound": F.lit(math.inf)}
    )
    initial_top_k = materialize(
        _select_top_k(scan_lists(initial_probes.drop("lists")), k), "nearby"
    )
    bounds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    # A query with fewer than k results from its nearest list has no bound, so it probes all lists.
    all_lists = F.sequence(F.lit(0), F.lit(len(index.centroids) - 1))
    probe_lists = F.when(F.isnull("bound"), all_lists).otherwise(F.col("lists"))
    remaining_probes = routed_queries.join(bounds, "vec_id", "left").select(
        "vec_id",
        "vector",
        F.coalesce("bound", F.lit(math.inf)).alias("bound"),
        F.explode(F.array_except(probe_lists, F.slice("lists", 1, 1))).alias("list"),
    )
    return _select_top_k(
        scan_lists(remaining_probes).unionByName(initial_top_k.drop("rank")), k
    )


def find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, task_rows: int = 4096
) -> DataFrame:
    """Compute by brute force the exact result that :func:`find_nearest_neighbours` approximates."""
    valid_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == len(index.rotation))
        .distinct()
    )

    def scan_all_pairs(rows: pa.Table, batch: pa.Table) -> pa.Table:
        top_k = _TopKAccumulator(rows, batch, k)
        for query_idx in range(len(batch)):
            top_k.offer(np.full(len(rows), query_idx), np.arange(len(rows)))
        return top_k.table()

    single_list = F.lit(0).alias("list")
    rows = index.rows.select("vec_id", "vector", single_list)
    return _select_top_k(
        _scan_probed_lists(
            rows, valid_queries.select("*", single_list), scan_all_pairs, task_rows
        ),
        k,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        approximate.selectExpr(*join_keys, "1 AS hit"), join_keys, "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert vectors to a float64 matrix for computation. They are shuffled in their original precision."""
    return to_matrix(rows["vector"]).astype(float)


def _sample_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    hash_fraction = F.pmod(F.xxhash64("vector"), F.lit(1 << 52)) / (1 << 52)
    count = vectors.select(hash_fraction).distinct().count()
    candidates = (
        vectors.filter(hash_fraction < (2 * size + 100) / count)
        .select("vector")
        .distinct()
    )
    return _to_vector_matrix(candidates.orderBy(hash_fraction).limit(size).toArrow())


def _estimate_num_probes(
    sample: np.ndarray,
    num_holdout: int,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Estimate the probes needed for ``target_recall``, using the first sample rows as queries."""
    if len(centroids) == 1:
        return 1
    queries = sample[:num_holdout]
    training = sample[num_holdout:]
    neighbour_lists = find_nearest_centroids(training, centroids)[:, 0][
        find_nearest_centroids(queries, training, k)
    ]
    list_ranks = find_nearest_centroids(queries, centroids, len(centroids)).argsort(1)
    neighbour_list_ranks = np.take_along_axis(list_ranks, neighbour_lists, 1)
    return 1 + int(np.quantile(neighbour_list_ranks, target_recall, method="higher"))


def _assign_lists_and_rotate(
    rows: DataFrame, centroids: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    """Add each vector's nearest ``list`` and its ``rotated`` residual from that list's centroid."""

    def assign_and_rotate(batches):
        for batch in filter(len, batches):
            vectors = _to_vector_matrix(batch)
            list_ids = find_nearest_centroids(vectors, centroids)[:, 0]
            rotated = ((vectors - centroids[list_ids]) @ rotation).astype(np.float32)
            batch = batch.append_column("list", pa.array(list_ids, pa.int32()))
            yield batch.append_column("rotated", to_list_array(rotated))

    added_fields = StructType.fromDDL("list int, rotated array<float>")
    return rows.mapInArrow(assign_and_rotate, StructType([*rows.schema, *added_fields]))


def _select_probe_lists(
    queries: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add each query's ``num_probes`` nearest ``lists``, nearest first."""

    def add_probe_lists(batches):
        for batch in filter(len, batches):
            list_ids = find_nearest_centroids(
                _to_vector_matrix(batch), centroids, num_probes
            ).astype(np.int32)
            yield batch.append_column("lists", to_list_array(list_ids))

    added_fields = StructType.fromDDL("lists array<int>")
    return queries.mapInArrow(
        add_probe_lists, StructType([*queries.schema, *added_fields])
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k + 1`` copies of each vector, preferring the smallest ids.

    Identical vectors tie on distance, and ties are broken by the smaller id. One copy may be the
    query itself, so keeping the first ``k + 1`` leaves the top ``k`` results unchanged.
    """
    hashed = rows.withColumn("content", F.xxhash64("vector"))
    frequent_hashes, count = materialize_with_count(
        hashed.groupBy("content").count().filter(F.col("count") > k + 1).drop("count"),
        "copied",
    )
    if not count:
        return rows
    other_rows, duplicates = (
        broadcast_or_salted_join(
            hashed, frequent_hashes, count * NARROW_ROW_BYTES, ["content"], how
        )
        for how in ("left_anti", "left_semi")
    )
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    # Identical rows would share a rank, so deduplicate first, starting with a map-side aggregation.
    ranked = duplicates.dropDuplicates(["vec_id", "vector"]).withColumn("place", rank)
    capped_duplicates = materialize(ranked.filter(F.col("place") <= k + 1), "firsts")
    return union_by_name(other_rows, capped_duplicates).select(rows.columns)


def _scan_probed_lists(
    rows: DataFrame, probes: DataFrame, scan_fn, task_rows: int
) -> DataFrame:
    """Apply ``scan_fn`` to every (vector shard, query batch) pair within each probed list."""

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / task_rows).cast("int").alias(alias)
        )

    def hash_to_split(count_col: str) -> Column:
        return F.pmod(F.hash("vec_id", "vector"), F.col(count_col))

    def explode_splits(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    # Safe to broadcast: one row per list, and there are fewer lists than rows in the index's sample.
    layout = materialize(
        count_splits(rows, "shards").join(count_splits(probes, "batches"), "list"),
        "layout",
    )
    shards = (
        rows.join(F.broadcast(layout), "list")
        .withColumn("shard", hash_to_split("shards"))
        .withColumn("batch", explode_splits("batches"))
    )
    batches = (
        probes.join(F.broadcast(layout), "list")
        .withColumn("batch", hash_to_split("batches"))
        .withColumn("shard", explode_splits("shards"))
    )

    def scan_group(shard: pa.Table, batch: pa.Table) -> pa.Table:
        return (
            scan_fn(shard, batch)
            if len(shard) and len(batch)
            else _build_result_table([], [], [])
        )

    shards, batches = (
        repartition_by(side.drop("shards", "batches"), _SCAN_GROUP_KEYS).groupBy(
            *_SCAN_GROUP_KEYS
        )
        for side in (shards, batches)
    )
    return shards.cogroup(batches).applyInArrow(scan_group, _RESULT_SCHEMA)


def _adaptive_scan(
    rows: pa.Table,
    batch: pa.Table,
    rotated_queries: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    top_k = _TopKAccumulator(rows, batch, k)
    top_k.bounds[:] = batch["bound"].to_numpy()
    dimensions = rotated_queries.shape[1]
    block_columns = len(rows["blocks"][0][0])
    values = pc.list_flatten(rows["blocks"], recursive=True).to_numpy()
    row_blocks = values.astype(float).reshape(len(rows), dimensions)
    tolerance = _ROUNDING_TOLERANCE * (
        squared_norms(rotated_queries) + squared_norms(row_blocks).max()
    )
    split_points = list(range(block_columns, dimensions, block_columns))
    row_blocks, query_blocks = (
        [np.ascontiguousarray(block) for block in np.hsplit(matrix, split_points)]
        for matrix in (row_blocks, rotated_queries)
    )
    # Maximum ratio of the partial squared distance to the squared bound after each block.
    max_ratios = [
        d / dimensions * (1 + confidence / math.sqrt(d)) ** 2 for d in split_points
    ] + [1]

    for start in range(0, len(rows), _TILE_ROWS):
        thresholds = [ratio * top_k.bounds**2 + tolerance for ratio in max_ratios]
        first_sq_dists = squared_distances(
            query_blocks[0], row_blocks[0][start : start + _TILE_ROWS]
        )
        query_idx, row_idx = np.nonzero(~(first_sq_dists > thresholds[0][:, None]))
        partial_sq_dists = first_sq_dists[query_idx, row_idx]
        row_idx = row_idx + start
        for query_block, row_block, threshold in zip(
            query_blocks[1:], row_blocks[1:], thresholds[1:]
        ):
            partial_sq_dists += squared_norms(
                query_block[query_idx] - row_block[row_idx]
            )
            keep = ~(partial_sq_dists > threshold[query_idx])
            query_idx = query_idx[keep]
            row_idx = row_idx[keep]
            partial_sq_dists = partial_sq_dists[keep]
        top_k.offer(query_idx, row_idx)
    return top_k.table()


class _TopKAccumulator:
    """Track each query's ``k`` nearest rows in a shard, ordered by exact distance and then id."""

    def __init__(self, rows: pa.Table, batch: pa.Table, k: int):
        self._k = k
        self._row_ids = rows["vec_id"].to_numpy()
        self._rows = _to_vector_matrix(rows)
        self._query_ids = batch["vec_id"].to_numpy()
        self._queries = _to_vector_matrix(batch)
        self._held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self._ids_repeat = len(np.unique(self._row_ids)) < len(rows)
        self.bounds = np.full(len(batch), math.inf)

    def offer(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        """Compute exact distances for (query, row) index pairs, then update the top k and bounds."""
        chunk_size = max(1, (1 << 21) // self._rows.shape[1])
        for start in range(0, len(query_indices), chunk_size):
            query_idx = query_indices[start : start + chunk_size]
            row_idx = row_indices[start : start + chunk_size]
            scores = np.sqrt(
                ((self._queries[query_idx] - self._rows[row_idx]) ** 2).sum(1)
            )
            keep = (scores <= self.bounds[query_idx]) & (
                self._query_ids[query_idx] != self._row_ids[row_idx]
            )
            self._merge(query_idx[keep], self._row_ids[row_idx[keep]], scores[keep])

    def table(self) -> pa.Table:
        query_idx, ids, scores = self._held
        return _build_result_table(self._query_ids[query_idx], ids, scores)

    def _merge(self, *candidates: np.ndarray) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self._held, candidates))
        order = np.lexsort([ids, scores, query_idx])
        if self._ids_repeat:
            first_idx = np.unique(
                np.stack([query_idx[order], ids[order]]), axis=1, return_index=True
            )[1]
            order = order[np.sort(first_idx)]
        ranks = positions_within_runs(np.bincount(query_idx[order]))
        kth_idx = order[ranks == self._k - 1]
        self.bounds[query_idx[kth_idx]] = scores[kth_idx]
        self._held = tuple(
            column[order[ranks < self._k]] for column in (query_idx, ids, scores)
        )


def _build_result_table(query_ids, vec_ids, scores) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    min_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(min_scores, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
