"""Test pivot-based SimHash clustering against an all-pairs fingerprint comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallypress.llm import simhash
from tallypress.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(ids, fingerprints, max_distance):
    """Return each row's ``doc_id``, signed fingerprint and the minimum ID in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    min_ids, prev_min_ids = np.array([np.inf if n is None else n for n in ids]), None
    while not np.array_equal(min_ids, prev_min_ids):
        min_ids, prev_min_ids = np.where(adjacency, min_ids, np.inf).min(1), min_ids
    cluster_ids = [None if n == np.inf else int(n) for n in min_ids]
    return list(zip(ids, fingerprints.view(np.int64).tolist(), cluster_ids))


def make_near_duplicates():
    rng, texts = random.Random(0), []
    for _ in range(12):
        words = generate_text(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(
        enumerate(texts + ["One", "one\n", "one two", "ONE\ttwo", "a b c", "a b c d"])
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicates() + make_edge_case_documents("a b c")
    ids, texts = zip(*rows)
    expected = brute_force_clusters(ids, list(map(plain_fingerprint, texts)), 2)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


def make_clustered_fingerprints():
    """Generate a dense cluster, a long chain, and fingerprints that differ only in the top 20 bits."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(40):
        fingerprints.append(
            fingerprints[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        )
    fingerprints += [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(400)
    ]
    return (
        fingerprints + [rng.getrandbits(20) << 44 for _ in range(400)] + [0, 2**64 - 1]
    )


@pytest.mark.parametrize(("max_distance", "cell_size"), [(0, 2048), (2, 20), (3, 60)])
def test_splitting_oversized_cells_preserves_groups(
    spark, monkeypatch, max_distance, cell_size
):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("long"))
    fingerprints = make_clustered_fingerprints()
    expected = brute_force_clusters(
        range(len(fingerprints)), fingerprints, max_distance
    )
    docs_df = make_documents_df(
        spark, [(doc_id, str(fingerprint)) for doc_id, fingerprint, _ in expected]
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs_df, 3, max_distance, cell_size), expected
    )


def test_cells_do_not_exceed_size_limit(spark):
    fingerprints = np.unique(np.array(make_clustered_fingerprints(), np.uint64)).view(
        np.int64
    )
    cells_df = simhash._partition_into_cells(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2, 20
    )
    assert cells_df.groupBy("cell").count().agg(F.max("count")).first()[0] <= 20


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group(spark):
    unique_rows = [
        (1, "same words here"),
        (2, None),
        (3, "twice over"),
        (None, "no id at all"),
    ]
    duplicate_rows = [(n, "Same words  here") for n in range(10, 40)] + [
        (None, ""),
        (3, "twice over"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + unique_rows)
    )
    assert_rows_equal(deduplicated_df, make_documents_df(spark, unique_rows).collect())


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(make_documents_df(spark, [])), [])
