"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import is_authenticated
from tallypress.functions.times import month_start
from tallypress.operators.views import build_publisher_feed
from tallypress.operators.votes import VOTE_KEY, with_author, drop_null_voters

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14


def build_daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Build one HLL sketch of authenticated users per day, a few kilobytes at any cardinality."""
    requests_by_day = requests.filter(is_authenticated()).groupBy(
        F.to_date("ts").alias("day")
    )
    return requests_by_day.agg(_username_sketch_agg().alias("sketch"))


def merge_user_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two tables of daily sketches. The merge is idempotent."""
    return (
        existing.union(incoming)
        .groupBy("day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate active users per day and over a trailing window of ``days`` from daily sketches."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_later")
        .groupBy(F.date_add("day", "days_later").alias("day"))
        .agg(
            F.expr(
                "max(if(days_later = 0, hll_sketch_estimate(sketch), NULL)) AS daily_users"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS span_users"),
        )
        .filter("daily_users IS NOT NULL")
    )


def estimate_author_reach(
    article: DataFrame, liker: DataFrame, requests: DataFrame
) -> DataFrame:
    """Estimate the number of distinct users who read or voted on each author's articles."""
    authored_articles = article.filter("username IS NOT NULL")
    reads = requests.filter("method = 'GET' AND id_article IS NOT NULL").filter(
        is_authenticated()
    )
    interactions = (
        drop_null_voters(liker).select(VOTE_KEY).union(reads.select(VOTE_KEY))
    )
    reach = (
        with_author(interactions, authored_articles)
        .groupBy("author")
        .agg(F.hll_sketch_estimate(_username_sketch_agg()).alias("reach"))
        .withColumnRenamed("author", "username")
    )
    authors = authored_articles.groupBy("username").agg(F.count("*").alias("articles"))
    return authors.join(reach, "username", "left").fillna(0, ["reach"])


def estimate_vote_quantiles(
    article: DataFrame, liker: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of votes per article, by publication month."""
    total_votes = F.expr("nblikes + nbdislikes")
    quantiles = F.percentile_approx(
        total_votes, [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        build_publisher_feed(article, liker)
        .groupBy(month_start("date_publication").alias("month"))
        .agg(F.count("*").alias("articles"), quantiles.alias("q"))
        .selectExpr("month", "articles", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_hot_articles(requests: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate which articles receive at least ``min_share`` of the requests.

    Runs in a single pass without grouping by id. A frequent-items sketch with m counters has an
    error of at most 3.5 / m of all rows; m is chosen to keep that within a tenth of ``min_share``.
    Partial sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        requests.filter("id_article IS NOT NULL")
        .selectExpr("id_article", "spark_partition_id() % 1024 AS merger")
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(id_article, {num_counters}) AS sketch"),
            F.count("*").alias("seen"),
        )
        # Without a grouping key, Spark would try to merge zero sketches on an empty log and fail.
        .groupBy(F.expr("seen > 0"))
        .agg(
            F.expr(f"approx_top_k_estimate({combine_sql}, {top_k}) AS frequent"),
            F.sum("seen").alias("seen"),
        )
        .selectExpr("seen", "inline(frequent) AS (id_article, requests)")
        .filter(F.col("requests") >= min_share * F.col("seen"))
        .drop("seen")
    )


@dataclass(frozen=True)
class VoteBloomFilter:
    """A Bloom filter of (article, user) pairs, stored as a DataFrame so it has no size limit.

    A pair hashes to one row of ``blocks`` and sets one bit in each of that row's eight words
    (a split-block filter, after Putze, Sanders and Singler). At 32 pairs per row it uses two
    bytes per pair and has a false positive rate of about 0.1%.
    """

    blocks: DataFrame
    block_count: int

    _WORDS = 8
    _PAIRS_PER_BLOCK = 32

    @classmethod
    def build(cls, liker: DataFrame) -> VoteBloomFilter:
        block_count = liker.count() // cls._PAIRS_PER_BLOCK + 1
        word_aggs = [
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in cls._bits().items()
        ]
        blocks = (
            cls._hashed(drop_null_voters(liker), block_count)
            .groupBy("block")
            .agg(*word_aggs)
        )
        return cls(blocks, block_count)

    def screen(self, votes: DataFrame) -> DataFrame:
        """Return each distinct vote key with ``maybe_stored``; false means definitely absent."""
        pairs = self._hashed(
            drop_null_voters(votes).select(VOTE_KEY).distinct(), self.block_count
        )
        all_bits_set = " AND ".join(
            f"{word} & {mask} <> 0" for word, mask in self._bits().items()
        )
        return pairs.join(self.blocks, "block", "left").selectExpr(
            *VOTE_KEY, f"({all_bits_set}) IS TRUE AS maybe_stored"
        )

    @staticmethod
    def _hashed(pairs: DataFrame, block_count: int) -> DataFrame:
        return pairs.selectExpr(
            *VOTE_KEY,
            f"pmod(xxhash64(id_article, username), {block_count}) AS block",
            "xxhash64(username, id_article) AS pair_hash",
        )

    @classmethod
    def _bits(cls) -> dict[str, str]:
        """Map each word column to a SQL bitmask derived from six bits of the pair's hash."""
        return {
            f"word{index}": f"shiftleft(1L, int(shiftright(pair_hash, {6 * index}) & 63))"
            for index in range(cls._WORDS)
        }


def _username_sketch_agg() -> Column:
    # Hash the username first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("username"), _HLL_BITS)
