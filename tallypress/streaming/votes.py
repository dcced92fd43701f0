"""Streaming queries over the vote log: current votes, current counts and trending articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallypress.functions.rules import LIKE
from tallypress.functions.times import HOUR, floor_time
from tallypress.operators.votes import (
    VOTE_KEY,
    compute_count_deltas,
    get_latest_votes,
    apply_count_deltas,
    count_votes,
    drop_null_voters,
)
from tallypress.sources.outputs import Change, OutputFolder, Upsert
from tallypress.streaming.repeats import deduplicate_stream
from tallypress.streaming.sink import commit_each_batch, start_table_sink
from tallypress.support.frames import union_by_name, top_n_per_group

# Range partitioning for tables looked up by article id: about one million ids per partition.
ID_RANGE_PARTITION_EXPR = "shiftright(id_article, 20)"


def stream_current_votes(
    votes: DataFrame, folder: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_votes``: the latest vote by ``seq`` for each user and article."""
    latest_votes = get_latest_votes(votes)
    folder.declare(current_votes=latest_votes.schema)

    def write_batch(batch_df: DataFrame) -> None:
        folder.write({"current_votes": Upsert(batch_df, VOTE_KEY)})

    return commit_each_batch(latest_votes, folder, write_batch, every, reads_once=True)


def stream_vote_counts(
    votes: DataFrame, liker: DataFrame, folder: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``liker`` and ``counts``, initialized from the ``liker`` snapshot on the first run."""
    if "counts" not in folder:
        counts = count_votes(liker)
        folder.declare(
            ID_RANGE_PARTITION_EXPR, liker=liker.schema, counts=counts.schema
        )
        folder.commit({"liker": liker, "counts": counts})

    def write_batch(batch_df: DataFrame) -> None:
        write_votes(folder, batch_df)

    return commit_each_batch(get_latest_votes(votes), folder, write_batch, every)


def write_votes(folder: OutputFolder, votes: DataFrame) -> int:
    """Upsert ``votes`` into ``liker`` and update ``counts`` for the affected articles only.

    Expects one vote per user and article. Returns the net number of rows added to ``liker``.
    """
    stored_counts = folder.read_matching("counts", votes, ["id_article"])
    deltas = compute_count_deltas(
        votes, removed=folder.read_matching("liker", votes, VOTE_KEY)
    )
    metrics = Observation()
    counts = deltas.join(stored_counts, "id_article", "left").observe(
        metrics, F.expr("sum(row_delta) AS n")
    )
    folder.write(
        {
            "liker": Upsert(votes.select(*VOTE_KEY, "like_status"), VOTE_KEY),
            "counts": Upsert(apply_count_deltas(counts), ["id_article"]),
        }
    )
    return metrics.get["n"] or 0


def stream_trending_articles(
    votes: DataFrame,
    folder: OutputFolder,
    top_n: int = 5,
    window_hours: int = 6,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``trending``: the most liked articles per window of ``window_hours``, sliding hourly.

    Counts only increase, so a window's new top N can be computed from its previous top N and the
    articles updated in the micro-batch.
    """
    window_starts_expr = (
        f"sequence(hour - INTERVAL {window_hours - 1} HOURS, hour, INTERVAL 1 HOUR)"
    )
    group_keys = ["window_start", "id_article"]
    likes = (
        drop_null_voters(votes)
        .filter(F.col("like_status") == LIKE)
        .select("seq", "id_article", floor_time("ts", HOUR).alias("hour"))
    )
    counts = (
        deduplicate_stream(likes, before_aggregate=True)
        .withColumn("window_start", F.explode(F.expr(window_starts_expr)))
        .groupBy(group_keys)
        .agg(F.count("*").alias("likes"))
    )
    folder.declare(
        trending="window_start timestamp_ntz, place int, id_article long, likes long"
    )

    def compute_changes(batch_df: DataFrame) -> dict[str, Change]:
        prev_ranking = folder.read_matching("trending", batch_df, ["window_start"])
        candidates = (
            union_by_name(prev_ranking, batch_df)
            .groupBy(group_keys)
            .agg(F.max("likes").alias("likes"))
        )
        ranking = top_n_per_group(
            candidates, ["window_start"], [F.desc("likes"), "id_article"], top_n
        )
        return {"trending": Upsert(ranking, ["window_start", "place"])}

    return start_table_sink(counts, folder, compute_changes, every)
