"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``seq`` and the given columns (default: all) from a log and drop duplicate rows."""
    return (log.select("seq", *columns) if columns else log).distinct()


def count_requests(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct ``requests`` per group.

    Each range of 64 consecutive ``seq`` values is packed into one bitmap, which shuffles far fewer
    rows than deduplicating individual requests.
    """
    return (
        log.groupBy(*keys, F.shiftright("seq", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(seq & 63))) AS seen"))
        .groupBy(*keys)
        .agg(F.expr("sum(bit_count(seen)) AS requests"))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, before a step that multiplies rows.

    AQE would otherwise coalesce the step into a few tasks based on its small input.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    For ``n`` up to 1000 Spark limits each group before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
