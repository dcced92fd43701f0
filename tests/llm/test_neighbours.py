"""Test the adaptive nearest-neighbour scan against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallypress.llm import neighbours
from tallypress.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def brute_force_knn(rows, query_ids, k=10):
    ids, vectors = map(np.array, zip(*rows))
    for query_id in query_ids:
        distances = np.sqrt(((vectors - vectors[ids == query_id]) ** 2).sum(1))
        nearest = [i for i in np.lexsort([ids, distances]) if ids[i] != query_id][:k]
        for rank, i in enumerate(nearest, 1):
            yield query_id, rank, int(ids[i]), float(distances[i])


def make_clustered_vectors(count, dimensions, spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, dimensions))
    return centroids[rng.integers(20, size=count)] + spread * rng.normal(
        size=(count, dimensions)
    )


@pytest.mark.parametrize("spread", [0.3, 30])
def test_recall_on_clustered_and_unclustered_vectors(spark, spread):
    rows = list(enumerate(make_clustered_vectors(3000, 48, spread).tolist()))
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    index = build_index(vectors_df, sample_size=1000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index.rows.count() == len(rows)
    assert (index.probes < len(index.centroids) / 4) == (spread < 1)
    exact_df = find_exact_neighbours(index, queries_df, task_rows=1000)
    assert_rows_equal(exact_df, brute_force_knn(rows, range(0, 3000, 50)))
    assert compute_recall(find_nearest_neighbours(index, queries_df), exact_df) >= 0.95


def test_prunes_most_candidates_before_computing_exact_distances(monkeypatch):
    points = make_clustered_vectors(4000, 128, 0.3)
    blocks = points.reshape(4000, 8, 16).tolist()
    table = pa.table(
        {"vec_id": range(4000), "vector": points.tolist(), "blocks": blocks}
    )
    pair_counts = []
    original_offer = neighbours._TopKAccumulator.offer

    def spy_offer(accumulator, queries, candidates):
        pair_counts.append(len(queries))
        original_offer(accumulator, queries, candidates)

    monkeypatch.setattr(neighbours._TopKAccumulator, "offer", spy_offer)
    queries = table[:10].append_column("bound", pa.array([math.inf] * 10))
    pruned_result = neighbours._adaptive_scan(table, queries, points[:10], 5, 2.1)
    assert sum(pair_counts) < 0.15 * 10 * 4000
    exact_ids = [row[2] for row in brute_force_knn(enumerate(points), range(10), 5)]
    # Each pruning test can occasionally reject a true neighbour. Without pruning, the scan is exact.
    assert np.isin(exact_ids, pruned_result["vec_id"]).mean() >= 0.95
    unpruned_result = neighbours._adaptive_scan(table, queries, points[:10], 5, 50)
    assert unpruned_result["vec_id"].to_pylist() == exact_ids


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_with_heavily_duplicated_vector(spark):
    points = make_clustered_vectors(300, 20, 0.3) + 1e6
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    index = build_index(vectors_df)
    index = replace(index, probes=len(index.centroids))
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 4 = 0"), confidence=50, task_rows=16
    )
    assert_rows_equal(result_df, brute_force_knn(rows, range(0, 300, 4)))


def test_duplicate_rows_and_ids_do_not_cause_task_skew(spark):
    rows = list(enumerate(make_clustered_vectors(400, 8, 0.3).tolist()))
    duplicate_id_rows = [(7, vector) for _, vector in rows[200:]]
    index = build_index(
        make_df(
            spark, EMBEDDINGS_SCHEMA, rows[:200] + duplicate_id_rows + rows[:1] * 200
        )
    )
    indexed_df = neighbours._limit_duplicate_vectors(index.rows, 10).selectExpr(
        "vec_id", "vector", "0 AS list"
    )

    def report_shard_size(shard, batch):
        return neighbours._build_result_table([0], [len(shard)], [0.0])

    query_df = spark.sql("SELECT 1L AS vec_id, array(1D) AS vector, 0 AS list")
    result_df = neighbours._scan_probed_lists(
        indexed_df, query_df, report_shard_size, task_rows=40
    )
    shard_sizes = [row.vec_id for row in result_df.collect()]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 80


def test_ignores_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (-100, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    edge_cases = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        valid_rows[1],
        (3, [0.0, 9.0]),
    ]
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, valid_rows + edge_cases)
    result_df = find_nearest_neighbours(build_index(vectors_df), vectors_df)
    assert_rows_equal(result_df, brute_force_knn(valid_rows, [0, 3, 2, -100]))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    assert_rows_equal(find_nearest_neighbours(build_index(empty_df), empty_df), [])
