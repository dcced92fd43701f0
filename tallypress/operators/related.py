"""Find each article's exact top-k neighbours by the Jaccard similarity of their likers.

Counting shared likers with a self-join is quadratic in each user's like count. That is cheap for
most users, but prohibitive for an account that likes half the site. These *hot* users (``busy`` in
the code) are therefore excluded from the self-join. Each article stores its hot likers as a bitmap,
tasks compare blocks of one hot user's articles, and each task emits only the top candidates per
article. Together with the pairs that share a non-hot liker, these include all true neighbours.

Candidates are pruned further. Rank users by like count, and let ``u`` be the lowest-ranked shared
liker of articles A and B. Their other shared likers all rank above ``u``. Any other article that
``u`` likes, and that has the same higher-ranked likers as B, shares at least as many with A; if it
also sorts before B by (liker count, id), it is the better neighbour. So within such a group of
equivalent articles, only the first few can be neighbours via ``u``. A task then scans the remaining
candidates in batches of ascending liker count, and skips a batch for articles whose current k-th
best score exceeds their similarity upper bound for that batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallypress.operators.votes import VOTE_KEY, get_distinct_likes
from tallypress.support.frames import repartition_by, union_by_name, top_n_per_group
from tallypress.support.scratch import materialize, materialize_with_metrics
from tallypress.support.skew import skew_join
from tallypress.support.timeline import Timeline, total, with_global_running_total

MIN_SHARED_LIKERS = 2
_JACCARD_SQL = "shared / (likers_of_both - shared)"
_NEIGHBOUR_COLUMNS = ["id_article", "related_id", "shared", "likers_of_both"]
_TILE_ROWS, _TILE_COLUMNS = 512, 1024


def find_related_articles(
    liker: DataFrame,
    article: DataFrame,
    size: int = 5,
    busy_above: int = 512,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``size`` neighbours of each article by Jaccard similarity of likers.

    Users with more than ``busy_above`` likes are hot, and each task compares two blocks of about
    ``block_size`` of their articles. Both settings only affect performance.
    """
    likes, metrics = materialize_with_metrics(
        _with_degrees(materialize(get_distinct_likes(liker, article), "likes")),
        "likes",
        busy=F.count_if(F.col("liked") > busy_above),
    )
    overlaps = _count_shared_likers(likes.filter(F.col("liked") <= busy_above))
    hot_user_pairs = []
    if metrics["busy"]:
        hot_likes = likes.filter(F.col("liked") > busy_above)
        bitmaps = materialize(_build_liker_bitmaps(hot_likes), "busy-likers")
        overlaps = _add_hot_user_overlaps(overlaps, bitmaps, likes)
        hot_user_pairs = [
            _top_neighbours_by_hot_users(hot_likes, bitmaps, size, block_size)
        ]
    candidates = overlaps.filter(F.col("shared") >= MIN_SHARED_LIKERS).selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id_article, related_id)",
        "shared",
        "likers_of_both",
    )
    if hot_user_pairs:
        pairs = union_by_name(candidates, *hot_user_pairs).groupBy(
            "id_article", "related_id", "likers_of_both"
        )
        candidates = pairs.agg(F.max("shared").alias("shared"))
    scored = candidates.withColumn("similarity", F.expr(_JACCARD_SQL))
    neighbours = top_n_per_group(
        scored, ["id_article"], [F.desc("similarity"), "related_id"], size
    )
    return neighbours.select(
        "id_article", "place", "related_id", "shared", "similarity"
    )


def _with_degrees(likes: DataFrame) -> DataFrame:
    """Add like counts per article (``likers``) and user (``liked``); drop likes that can't pair."""
    article_degrees = likes.groupBy("id_article").agg(F.count("*").alias("likers"))
    user_degrees = likes.groupBy("username").agg(F.count("*").alias("liked"))
    joined = skew_join(
        likes,
        article_degrees.filter(F.col("likers") >= MIN_SHARED_LIKERS),
        ["id_article"],
    )
    return skew_join(joined, user_degrees.filter("liked > 1"), ["username"], like=likes)


def _count_shared_likers(likes: DataFrame) -> DataFrame:
    """Count the shared likers of each article pair with a self-join on username."""

    def select_side(side: str) -> DataFrame:
        return likes.selectExpr(
            "username", f"id_article AS id_{side}", f"likers AS likers_{side}"
        )

    return (
        repartition_by(select_side("a"), ["username"])
        .join(select_side("b"), "username")
        .filter("id_a < id_b")
        .groupBy("id_a", "id_b", F.expr("likers_a + likers_b AS likers_of_both"))
        .agg(F.count("*").alias("shared"))
    )


def _build_liker_bitmaps(busy: DataFrame) -> DataFrame:
    """Encode each article's hot likers in ``bits``, a sparse bitmap of word index to word."""
    users = materialize(busy.select("username").distinct(), "busy-users")
    indexed_users, _ = with_global_running_total(users, "number", F.lit(1), "username")
    return (
        skew_join(busy, indexed_users, ["username"])
        .groupBy("id_article", "likers", F.shiftright("number", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
        .groupBy("id_article", "likers")
        .agg(F.expr("map_from_entries(collect_list((word, bits))) AS bits"))
    )


def _add_hot_user_overlaps(
    overlaps: DataFrame, bitmaps: DataFrame, likes: DataFrame
) -> DataFrame:
    for side in "ab":
        side_bitmaps = bitmaps.selectExpr(
            f"id_article AS id_{side}", f"bits AS bits_{side}"
        )
        skew_reference = likes.selectExpr(f"id_article AS id_{side}")
        overlaps = skew_join(
            overlaps, side_bitmaps, [f"id_{side}"], "left", skew_reference
        )
    overlap_sql = """aggregate(
        map_values(map_zip_with(bits_a, bits_b, (word, a, b) -> bit_count(a & b))),
        0, (so_far, n) -> so_far + coalesce(n, 0))"""
    return overlaps.withColumn("shared", F.expr(f"shared + coalesce({overlap_sql}, 0)"))


def _top_neighbours_by_hot_users(
    busy: DataFrame, bitmaps: DataFrame, size: int, block_size: int
) -> DataFrame:
    """Return each article's top neighbours, counting only hot users as shared likers."""
    queries, candidates = _select_candidate_likes(busy, size)

    def count_blocks(likes: DataFrame, axis: str) -> DataFrame:
        return likes.groupBy("username").agg(
            F.ceil(F.count("*") / block_size).alias(axis)
        )

    grid = count_blocks(queries, "row").join(
        count_blocks(candidates, "column"), "username"
    )

    def partition_into_blocks(
        likes: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        blocks = (
            skew_join(
                skew_join(likes, bitmaps, ["id_article"]),
                grid,
                ["username"],
                like=likes,
            )
            .withColumn(
                hash_axis, F.pmod(F.xxhash64("id_article"), F.col(hash_axis)) + 1
            )
            .withColumn(
                replicate_axis, F.explode(F.sequence(F.lit(1), F.col(replicate_axis)))
            )
        )
        # Re-alias the columns so each side has distinct attribute ids, as cogroup requires.
        return repartition_by(blocks.toDF(*blocks.columns), grid.columns).groupBy(
            grid.columns
        )

    block_pairs = partition_into_blocks(queries, "row", "column").cogroup(
        partition_into_blocks(candidates, "column", "row")
    )
    matches = block_pairs.applyInArrow(
        _make_block_search(size), ", ".join(f"{c} long" for c in _NEIGHBOUR_COLUMNS)
    )
    # A pair may be found via several users; dense_rank gives its duplicates the same rank.
    rank_window = Window.partitionBy("id_article").orderBy(
        F.expr(_JACCARD_SQL).desc(), "related_id"
    )
    ranked = matches.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= size).select(_NEIGHBOUR_COLUMNS).distinct()


def _select_candidate_likes(busy: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Return the hot users' likes for the query and candidate sides of the neighbour search.

    Sets of higher-ranked likers are compared by a 128-bit sum of hashes. Each group of equivalent
    articles keeps ``size + 1`` candidates, since one may be the query article itself. Likes with
    no higher-ranked liker are dropped, because a pair needs two shared likers.
    """
    ranked = busy.withColumn("rank", -F.col("liked"))
    hashes = {
        f"set_hash{seed}": total(
            F.xxhash64(F.lit(seed), "username").cast("decimal(20,0)")
        )
        for seed in (1, 2)
    }
    running_totals = Timeline(ranked, ["id_article"], ["rank", "username"]).add(
        ranked, position=total(F.lit(1)), **hashes
    )
    queries = materialize(
        running_totals.filter(F.col("position") >= MIN_SHARED_LIKERS), "seekers"
    )
    candidates = top_n_per_group(
        queries, ["username", *hashes], ["likers", "id_article"], size + 1
    )
    return queries.select(VOTE_KEY), materialize(candidates.select(VOTE_KEY), "offers")


def _make_block_search(size: int):
    """Build a function that finds each query article's top matches in a block of candidates."""

    # Nested so that they are serialized by value and executors don't need this package installed.
    def group_by_word(block: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        entries = block["bits"].cast(
            pa.list_(pa.struct({"key": pa.int64(), "value": pa.int64()}))
        )
        rows = pc.list_parent_indices(entries).to_numpy()
        words, bits = (field.to_numpy() for field in pc.list_flatten(entries).flatten())
        order = words.argsort(kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(words[order])) + 1)
        return {
            words[group[0]]: (rows[group], bits[group].view(np.uint64))
            for group in groups
        }

    def count_hot_likers(block: pa.Table) -> np.ndarray:
        counts = np.zeros(len(block), np.int64)
        for rows, bits in group_by_word(block).values():
            counts[rows] += np.bitwise_count(bits)
        return counts

    def compute_upper_bounds(
        busy: np.ndarray, liker_counts: np.ndarray, candidates: pa.Table
    ) -> np.ndarray:
        """Return each query's maximum possible similarity to any candidate, given liker counts."""
        max_shared = np.minimum(busy, count_hot_likers(candidates).max())
        return max_shared / (
            liker_counts
            + np.maximum(pc.min(candidates["likers"]).as_py() - max_shared, 0)
        )

    def score_tile(
        tile: pa.Table, candidates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return similarities (0 for no match) and pair columns, indexed by query and rank."""
        shared = np.zeros((len(tile), len(candidates)), np.int32)
        candidate_words = group_by_word(candidates)
        for word, (rows, bits) in group_by_word(tile).items():
            if word in candidate_words:
                columns, candidate_bits = candidate_words[word]
                shared[np.ix_(rows, columns)] += np.bitwise_count(
                    bits[:, None] & candidate_bits
                )
        query_ids = tile["id_article"].to_numpy()
        candidate_ids = candidates["id_article"].to_numpy()
        liker_sums = (
            tile["likers"].to_numpy()[:, None] + candidates["likers"].to_numpy()
        )
        valid_mask = (shared >= MIN_SHARED_LIKERS) & (
            query_ids[:, None] != candidate_ids
        )
        similarity = valid_mask * shared / (liker_sums - shared)
        rows = np.arange(len(tile))
        scores, pairs = [], []
        for _ in range(size):
            best = similarity.argmax(1)
            scores.append(similarity[rows, best])
            pairs.append(
                [
                    query_ids,
                    candidate_ids[best],
                    shared[rows, best],
                    liker_sums[rows, best],
                ]
            )
            similarity[rows, best] = 0
        return np.stack(scores, -1), np.stack(pairs, -1)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches = [np.zeros((len(_NEIGHBOUR_COLUMNS), 0), np.int64)]
        if not len(queries):
            return pa.table(list(matches[0]), _NEIGHBOUR_COLUMNS)
        hot_counts = count_hot_likers(queries)
        liker_counts = queries["likers"].to_numpy()
        # Each query's top scores so far, in ascending order, so column 0 is the pruning threshold.
        top_scores = np.zeros((len(queries), size))
        candidates = candidates.sort_by("likers")
        for offset in range(0, len(candidates), _TILE_COLUMNS):
            batch = candidates.slice(offset, _TILE_COLUMNS).sort_by("id_article")
            active_rows = np.flatnonzero(
                compute_upper_bounds(hot_counts, liker_counts, batch)
                >= top_scores[:, 0]
            )
            for start in range(0, len(active_rows), _TILE_ROWS):
                rows = active_rows[start : start + _TILE_ROWS]
                scores, pairs = score_tile(queries.take(rows), batch)
                top_scores[rows] = np.sort(np.hstack([top_scores[rows], scores]))[
                    :, size:
                ]
                matches.append(
                    pairs[:, (scores > 0) & (scores >= top_scores[rows, :1])]
                )
        return pa.table(list(np.hstack(matches)), _NEIGHBOUR_COLUMNS)

    return search
