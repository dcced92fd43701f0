"""Graph algorithms on user-article likes: PageRank reputation, vote rings and the k-core.

Results are checkpointed to scratch storage every one or few iterations, so query plans stay short
and only those iterations are recomputed after an executor loss.
"""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import LIKE
from tallypress.operators.votes import VOTE_KEY, get_distinct_likes, with_author
from tallypress.support.frames import union_by_name
from tallypress.support.parallel import run_in_parallel
from tallypress.support.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
    materialize_partitioned,
)
from tallypress.support.skew import MAX_PARTS, HotKeys, skew_join, task_rows

_HOPS_PER_JOB = 5


def build_like_edges(liker: DataFrame, article: DataFrame) -> DataFrame:
    """Build edges from ``username`` to a different ``author``; ``weight`` counts articles liked."""
    likes = with_author(
        liker.filter(F.col("like_status") == LIKE).select(VOTE_KEY), article
    )
    return (
        likes.filter("username <> author")
        .groupBy("username", "author")
        .agg(F.count_distinct("id_article").alias("weight"))
    )


def author_reputation(
    liker: DataFrame, article: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank on :func:`build_like_edges`; dangling nodes distribute rank uniformly.

    Each iteration gives every node the same base score and propagates damped scores along the
    edges. A score is thus the sum over k of the base score from k iterations ago times the k-hop
    contribution (``ripple``): the score received after k hops if every node starts at 1.
    Contributions don't depend on the base scores, so several hops run in one Spark job without a
    global aggregation. The base scores are then derived from the constraint that scores sum to 1.
    """
    edges = materialize(build_like_edges(liker, article), "links")
    users, user_count = materialize_with_count(
        union_by_name(
            edges.select("username", "weight"), edges.selectExpr("author AS username")
        )
        .groupBy("username")
        .agg(
            F.expr("sum(weight) AS given"),
            F.expr("count_if(weight IS NULL) AS supporters"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "users",
    )
    if user_count == 0:
        return users.selectExpr("username", "0D AS reputation", "supporters")

    targets = users.selectExpr("username AS author", "node AS target")
    transitions = skew_join(
        skew_join(edges, users, ["username"]), targets, ["author"], like=edges
    )
    transitions = transitions.selectExpr(
        "node", "target", f"weight / given * {damping}D AS share"
    )
    contributions = _propagate_scores(
        users.select("node"), materialize(transitions, "shares"), iterations
    )

    mass_by_hop = dict(contributions.groupBy("hops").sum("ripple").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * mass_by_hop.get(hops, 0)
            for hops, base in enumerate(base_scores, start=1)
        )
        base_scores.insert(0, (1 - propagated_mass) / user_count)
    reputation = F.sum(F.lit(base_scores)[F.col("hops")] * F.col("ripple")).alias(
        "reputation"
    )
    scores = contributions.groupBy("node").agg(reputation)
    return users.join(scores, "node").select("username", "reputation", "supporters")


def _propagate_scores(
    nodes: DataFrame, transitions: DataFrame, max_hops: int
) -> DataFrame:
    """Return the score each ``node`` receives after 0 to ``max_hops`` hops if all nodes start at 1.

    Within a job, Spark reuses the edge shuffle for every hop, and each hop's shuffle for the next.
    """
    hot_keys = HotKeys.find(transitions, ["node"])
    if hot_keys:
        transitions = materialize(hot_keys.scatter(transitions), "shares")
    # Filter explicitly: Spark would infer this for inner hops only, preventing shuffle reuse.
    transitions = transitions.filter("target IS NOT NULL")
    contributions = nodes.selectExpr("node", "1D AS ripple")
    results = [contributions.withColumn("hops", F.lit(0))]
    for hop_batch in batched(range(1, max_hops + 1), _HOPS_PER_JOB):
        batch_results = []
        for hops in hop_batch:
            contributions = (
                transitions.join(
                    hot_keys.replicate(contributions).hint("shuffle_hash"),
                    hot_keys.join_keys,
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.expr("sum(share * ripple) AS ripple"))
            )
            batch_results.append(contributions.withColumn("hops", F.lit(hops)))
        results.append(materialize(union_by_name(*batch_results), "ripples"))
        contributions = results[-1].filter(F.col("hops") == hop_batch[-1]).drop("hops")
    return union_by_name(*results)


def vote_rings(
    liker: DataFrame, article: DataFrame, min_articles: int = 2
) -> DataFrame:
    """Find connected components of users who like at least ``min_articles`` of each other's articles."""
    mutual_edges = (
        build_like_edges(liker, article)
        .filter(F.col("weight") >= min_articles)
        .groupBy(
            F.expr("least(username, author) AS a"),
            F.expr("greatest(username, author) AS b"),
        )
        .count()
        .filter("count = 2")
    )
    members = materialize(connected_components(mutual_edges), "ring-members")
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring"), F.count("*").alias("ring_size")
    )
    return skew_join(members, rings, ["component"]).selectExpr(
        "node AS username", "ring", "ring_size", "degree AS partners"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``degree`` and ``component`` for distinct, undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the neighbour
    with the smallest hash, itself included, and these representatives are the next iteration's
    nodes. The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = materialize_with_count(edges.select("a", "b"), "edges")
    while edge_count or not mappings:
        mapping = _find_min_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, mapping), "edges"
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = components.selectExpr("node AS component", "component AS merged_into")
        components = skew_join(mapping, merged, ["component"], "left").selectExpr(
            "node", "degree", "coalesce(merged_into, component) AS component"
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        f"struct(xxhash64({seed}, {endpoint}) AS ticket, {endpoint} AS name)"
        for endpoint in "ab"
    ]
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(sort_keys)}) AS smaller"
        )
        .groupBy("node")
        .agg(F.expr("count(*) AS degree"), F.expr("min(smaller).name AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in "ab":
        endpoint_groups = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS group_{endpoint}"
        )
        relabelled = skew_join(relabelled, endpoint_groups, [endpoint], like=edges)
    return (
        relabelled.filter("group_a <> group_b")
        .selectExpr("least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b")
        .distinct()
    )


def dense_vote_core(
    liker: DataFrame, article: DataFrame, min_likes: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the articles and voters in the k-core of the like graph, with k = ``min_likes``.

    Low-degree voters and articles are pruned alternately until none remain. Each iteration reads
    only the partitions holding the likes of newly pruned nodes, and writes only counts that have
    changed. Periodically, the pruned likes are dropped and the degrees are recomputed.
    """
    all_likes, like_count = materialize_with_count(
        get_distinct_likes(liker, article), "likes"
    )
    likes, converged = _prune_low_degree(all_likes, like_count, min_likes)
    while not converged:
        likes, converged = _prune_low_degree(
            *materialize_with_count(likes, "likes"), min_likes
        )
    return tuple(
        likes.groupBy(key)
        .agg(F.count("*").alias("core_likes"))
        .join(all_likes.groupBy(key).agg(F.count("*").alias("all_likes")), key)
        for key in VOTE_KEY
    )


def _prune_low_degree(
    likes: DataFrame, like_count: int, min_likes: int
) -> tuple[DataFrame, bool]:
    """Prune low-degree nodes and return the remaining likes and whether pruning has converged.

    Stops early once the iterations have written as many state rows as there are likes, since
    recomputing the degrees then costs no more than those iterations did.
    """
    num_buckets = min(MAX_PARTS, like_count // task_rows(likes) + 1)
    hot_keys = {key: HotKeys.find(likes, [key]) for key in VOTE_KEY}
    degrees = {
        key: likes.groupBy(key).agg(F.count("*").alias("degree")) for key in VOTE_KEY
    }
    is_low_degree = F.col("degree") - F.col("lost") < min_likes

    def hash_bucket(key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_buckets))

    def partition_likes(key: str, dst_key: str) -> DataFrame:
        """Materialize the likes partitioned by one endpoint, with the degree of the other."""
        bucketed = (
            hot_keys[dst_key]
            .join(likes, degrees[dst_key])
            .withColumn("bucket", hash_bucket(key))
        )
        return materialize_partitioned(bucketed, "likes", "bucket")

    partition_jobs = [
        partial(partition_likes, *keys) for keys in (VOTE_KEY, VOTE_KEY[::-1])
    ]
    partitioned = dict(
        zip(VOTE_KEY, run_in_parallel(likes.sparkSession, *partition_jobs))
    )
    initial_state = {"lost": F.lit(0).cast("long"), "peeled": F.lit(False)}
    changed_nodes = {
        key: degrees[key].withColumns(initial_state).filter(is_low_degree)
        for key in VOTE_KEY
    }
    states = {key: IterationState("core") for key in VOTE_KEY}
    should_prune = is_low_degree & ~F.col("peeled")
    (dst_key, src_key), bucket_filter, rows_written = VOTE_KEY, F.lit(True), 0
    while True:
        to_prune = changed_nodes[src_key].filter(should_prune).select(src_key)
        pruned_likes = hot_keys[src_key].join(
            partitioned[src_key].filter(bucket_filter), to_prune, "left_semi"
        )
        changed_nodes[src_key] = changed_nodes[src_key].withColumn(
            "peeled", is_low_degree
        )
        changed_nodes[dst_key], metrics = states[dst_key].advance(
            union_by_name(
                changed_nodes[dst_key],
                pruned_likes.selectExpr(dst_key, "degree", "1L AS lost"),
            )
            .groupBy(dst_key, "degree")
            .agg(
                F.sum("lost").alias("lost"), F.expr("bool_or(peeled IS TRUE) AS peeled")
            ),
            n=F.count("*"),
            buckets=F.collect_set(F.when(should_prune, hash_bucket(dst_key))),
        )
        rows_written += metrics["n"]
        if not metrics["buckets"] or rows_written > max(like_count, task_rows(likes)):
            break
        src_key, dst_key, bucket_filter = (
            dst_key,
            src_key,
            F.col("bucket").isin(metrics["buckets"]),
        )
    for key in VOTE_KEY:
        likes = hot_keys[key].join(
            likes, changed_nodes[key].filter(is_low_degree).select(key), "left_anti"
        )
    return likes, not metrics["buckets"]
