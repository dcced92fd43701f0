"""Joins that avoid shuffling corpus text when the other side's measured size allows a broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypress.support.scratch import materialize_with_count, materialize_with_metrics
from tallypress.support.skew import skew_join

BROADCAST_SETTING = "spark.tallypress.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64


def document_key(docs: DataFrame) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    threshold = df.sparkSession.conf.get(
        BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return size_bytes <= int(threshold)


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame,
    right_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``right`` if ``right_bytes`` is within the threshold, else salt hot keys."""
    if fits_broadcast(right, right_bytes):
        return left.join(F.broadcast(right), list(keys), how)
    return skew_join(left, right, keys, how)


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``keep`` flag is true.

    ``keep_flags`` must map every document ``key`` to a single ``keep`` value. Filters tend to keep
    nearly all rows or nearly none, so only the keys with the less frequent value are joined.
    """
    keep_flags, counts = materialize_with_metrics(
        keep_flags.select("key", "keep"),
        "verdicts",
        kept=F.count_if("keep"),
        dropped=F.count_if(~F.col("keep")),
    )
    kept_is_minority = counts["kept"] < counts["dropped"]
    minority_keys = keep_flags.filter(F.col("keep") == kept_is_minority).select("key")
    if fits_broadcast(minority_keys, min(counts.values()) * NARROW_ROW_BYTES):
        minority_keys = F.broadcast(minority_keys)
    how = "left_semi" if kept_is_minority else "left_anti"
    return docs.join(minority_keys, document_key(docs) == minority_keys["key"], how)


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` on ``text_hash``. Rows of ``df`` must be distinct and narrow."""
    df, row_count = materialize_with_count(df, "chosen")
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    return broadcast_or_salted_join(
        texts, df, row_count * NARROW_ROW_BYTES, ["text_hash"]
    ).distinct()
