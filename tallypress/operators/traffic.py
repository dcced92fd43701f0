"""Request log reports: traffic volumes, conversion funnel and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.functions.rules import (
    PUBLISHER,
    requested_vote,
    is_sent_by,
    is_authenticated,
    viewer_role,
)
from tallypress.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    floor_div,
)
from tallypress.operators.votes import VOTE_KEY
from tallypress.support.frames import (
    count_requests,
    deduplicate_log,
    union_by_name,
    top_n_per_group,
)
from tallypress.support.scratch import materialize_with_count, materialize_with_metrics
from tallypress.support.skew import skew_join
from tallypress.support.timeline import Timeline, smallest


def build_traffic_rollup(requests: DataFrame) -> DataFrame:
    """Count requests, users and articles by day, method and caller type, with exact subtotals.

    A single rollup with three distinct counts would expand each request twelve times before the
    first shuffle. Instead, each measure is deduplicated per group before it is rolled up.
    """
    dimensions = ["day", "method", "caller"]
    caller = F.coalesce(
        viewer_role(), F.when(is_authenticated(), "other_role"), F.lit("invalid")
    )
    labelled = requests.withColumns({"day": F.to_date("ts"), "caller": caller})

    def rollup_distinct_count(column: str, name: str) -> DataFrame:
        values = (
            labelled.filter(F.isnotnull(column)).select(*dimensions, column).distinct()
        )
        return values.rollup(dimensions).agg(F.count_distinct(column).alias(name))

    request_counts = count_requests(labelled, dimensions)
    default_grand_total = requests.sparkSession.sql("SELECT 0L AS requests")
    return (
        union_by_name(
            request_counts.rollup(dimensions).agg(F.sum("requests").alias("requests")),
            rollup_distinct_count("username", "users"),
            rollup_distinct_count("id_article", "articles"),
            default_grand_total,
        )
        .groupBy(dimensions)
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("requests", "users", "articles")
            ]
        )
    )


def draw_audit_sample(
    requests: DataFrame, size: int = 20, margin: float = 8
) -> DataFrame:
    """Sample the ``size`` requests with the lowest SHA-256 of ``seq`` per day and method.

    The sample is deterministic. ``weight`` is the number of requests each sampled row represents.

    Hashes are uniformly distributed, so the first pass sorts only the low hash range expected to
    hold ``margin`` times ``size`` requests. If any stratum is undersampled, all requests are sorted.
    """
    stratum_keys = ["day", "method"]
    output_columns = ["seq", "day", "method", "username", "id_article"]
    dated = requests.withColumn("day", F.to_date("ts")).select(output_columns)
    sample_size = F.least("requests", F.lit(size))
    strata, expected = materialize_with_metrics(
        count_requests(dated, stratum_keys),
        "strata",
        drawn=F.zeroifnull(F.sum(sample_size)),
    )
    hashed = dated.withColumn("ticket", F.expr("sha2(string(seq), 256)"))

    def sample_strata(candidates: DataFrame) -> DataFrame:
        sampled = top_n_per_group(
            deduplicate_log(candidates), stratum_keys, ["ticket"], size
        )
        weight = (F.col("requests") / sample_size).alias("weight")
        return sampled.join(strata, stratum_keys).select(*output_columns, weight)

    estimated_rank = F.expr("conv(left(ticket, 13), 16, 10) / pow(16, 13) * requests")
    prefiltered = skew_join(hashed, strata, stratum_keys).filter(
        estimated_rank <= margin * size
    )
    first_pass, sampled_count = materialize_with_count(
        sample_strata(prefiltered.drop("requests")), "sample"
    )
    return first_pass if sampled_count == expected["drawn"] else sample_strata(hashed)


def build_read_to_vote_funnel(
    requests: DataFrame, seconds: int = 30 * MINUTE
) -> DataFrame:
    """Count, per article, the publishers who voted on it within ``seconds`` of reading it.

    A vote converts if the minimum ``seq`` of the reads in its lookback window is below its own.
    Timestamps may disagree with ``seq``, so checking only the latest read is not enough. With time
    split into blocks of the window's length, the window covers the start of the vote's block and
    the end of the previous one. A forward and a backward scan cover both parts without joining
    reads to votes.
    """
    window_micros = seconds * MICROS_PER_SECOND
    is_read = is_sent_by(PUBLISHER, "GET")
    is_vote = is_sent_by(PUBLISHER, "PATCH") & requested_vote().isNotNull()
    events = requests.filter(F.isnotnull("id_article") & (is_read | is_vote)).select(
        "seq",
        *VOTE_KEY,
        F.expr("method = 'PATCH' AS is_vote"),
        epoch_micros("ts").alias("micros"),
    )

    def explode_scan_directions(df: DataFrame) -> DataFrame:
        block = floor_div(F.col("micros"), window_micros)
        offset = F.pmod("micros", F.lit(window_micros))
        return (
            df.withColumn("forward", F.expr("explode(array(true, false))"))
            .withColumn("block", block + F.expr("if(forward OR is_vote, 0, 1)"))
            .withColumn("offset", F.when(F.col("forward"), offset).otherwise(-offset))
            .drop("micros")
        )

    timeline = Timeline(
        explode_scan_directions(events),
        [*VOTE_KEY, "forward", "block"],
        ["offset", "is_vote", "seq"],
    )
    first_read_seq = smallest(F.expr("if(is_vote, NULL, seq)"))
    return (
        timeline.add(
            explode_scan_directions(deduplicate_log(events)), first_read=first_read_seq
        )
        .groupBy(VOTE_KEY)
        .agg(
            F.expr("count_if(forward AND NOT is_vote) AS reads"),
            F.expr("bool_or(is_vote AND first_read < seq) AS converted"),
        )
        .filter("reads > 0")
        .groupBy("id_article")
        .agg(
            F.expr("sum(reads) AS reads"),
            F.expr("count(*) AS readers"),
            F.expr("count_if(converted) AS converted"),
        )
        .withColumn("conversion", F.expr("converted / readers"))
    )
