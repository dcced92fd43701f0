"""Tests that splitting hot keys distributes their rows without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallypress.support.session import using_settings
from tallypress.support.skew import TASK_ROWS_SETTING, HotKeys, skew_join
from tallypress.support.timeline import (
    Timeline,
    latest,
    previous,
    smallest,
    total,
    with_global_running_total,
    with_row_numbers,
)
from tests.helpers import assert_rows_equal

pytestmark = pytest.mark.usefixtures("split_hot_keys")


@pytest.fixture
def events(spark):
    """Return events with a third of the rows on key 0 and heavily skewed positions."""
    return spark.range(0, 600, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 200) AS key",
        "id * id * id * id - 1000 AS position",
        "if(id % 50 < 30, NULL, id * 7 % 23 - 11) AS value",
    )


def test_only_keys_exceeding_task_row_limit_are_hot(events):
    hot_keys = HotKeys.find(events, ["key"])
    assert_rows_equal(events.filter(hot_keys.is_hot()).select("key").distinct(), [(0,)])


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 800, numPartitions=16).selectExpr(
        "1 AS key", "'same' AS value"
    )
    salt_counts_df = (
        HotKeys.find(duplicates_df, ["key"])
        .scatter(duplicates_df)
        .groupBy("_part")
        .count()
    )
    assert max(row["count"] for row in salt_counts_df.collect()) <= 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    left = events.union(events.withColumn("key", F.lit(None)))
    right = spark.range(100).selectExpr("int(id % 80) AS key", "id AS extra")
    assert_rows_equal(
        skew_join(left, right, ["key"], how), left.join(right, "key", how).collect()
    )


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="full"):
        skew_join(events, events.select("key"), ["key"], "full")


def test_global_running_total_matches_plain_window(events):
    result_df, grand_total = with_global_running_total(
        events, "so_far", F.col("value"), "position"
    )
    expected_df = events.select(
        "*", F.sum(F.zeroifnull("value")).over(Window.orderBy("position"))
    )
    assert_rows_equal(result_df, expected_df.collect())
    assert grand_total == events.agg(F.sum("value")).first()[0]


def test_sliced_timeline_matches_plain_window(events):
    timeline = Timeline(events, ["key"], ["position"])
    assert timeline.is_sliced
    window = Window.partitionBy("key").orderBy("position")
    expected_df = events.select(
        "*",
        F.sum("value").over(window),
        F.min("value").over(window),
        F.last("value", True).over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    measures = {m.__name__: m("value") for m in (total, smallest, latest, previous)}
    assert_rows_equal(timeline.add(events, **measures), expected_df.collect())


def test_hot_key_slices_stay_near_task_row_limit(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * id AS position"
    )
    with using_settings(spark, {TASK_ROWS_SETTING: "2000"}):
        slice_counts_df = df.groupBy(
            "key", Timeline(df, ["key"], ["position"]).slice_number()
        ).count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < 2 * 2000


def test_slicing_is_deterministic(spark):
    df = spark.range(60_000).selectExpr("id % 3 AS key", "id AS position")
    with using_settings(spark, {TASK_ROWS_SETTING: "2000"}):
        first, second = (Timeline(df, ["key"], ["position"]) for _ in range(2))
    assert first.is_sliced
    assert first.hot.rows_by_hash == second.hot.rows_by_hash
    assert df.filter(first.slice_number() != second.slice_number()).isEmpty()


@pytest.mark.parametrize("count", [0, 3, 900])
def test_row_numbers_follow_sort_order_with_and_without_slicing(spark, count):
    df = spark.range(count, numPartitions=3).selectExpr("-id AS position")
    numbered_df = with_row_numbers(df, "number", "position", count)
    assert_rows_equal(numbered_df, [(-n, count - n) for n in range(count)])
