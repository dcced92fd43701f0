"""Flatten reply trees into linear conversations by selecting the best root-to-leaf paths.

Ancestor lookup and path expansion both use pointer jumping, so a thread of ``n`` messages takes
about ``log2(n)`` self-joins. These joins exclude text, which is joined once to the selected paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypress.support.frames import union_by_name, top_n_per_group
from tallypress.support.scratch import materialize, materialize_with_metrics
from tallypress.support.skew import skew_join

_TURNS_PER_SLICE = 4096


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths (all paths if None).

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by the mean score of their scored messages; unscored paths rank last. Ties
    go to the longer path and then to the smaller leaf id. Returns ``tree_id``, ``branch`` (1-based
    rank), ``path_score``, ``path_turns``, ``turn`` (0-based), ``message_id``, ``role`` and ``text``.

    A message whose parent is null or missing from its tree is a root. Messages whose parent chain
    contains a cycle are excluded. Rows with the same id in a tree are deduplicated, keeping the
    minimum by parent, score, role and text. Null tree ids and message ids are valid, and NaN scores
    are treated as null.
    """
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    score = F.nanvl(F.col("score").cast("double"), F.lit(None))
    node = _node_key(F.col("tree_id"), F.col("message_id")).alias("node")
    keyed_messages = materialize(
        messages.select(
            node, parent_id.alias("parent_id"), score.alias("score"), "role", "text"
        ),
        "messages",
    )

    def deduplicate_nodes(*extra_cols: str) -> DataFrame:
        min_row = F.min(F.struct("parent_id", "score", *extra_cols)).alias("least")
        return keyed_messages.groupBy("node").agg(min_row).select("node", "least.*")

    ancestor_tables, path_stats = _compute_ancestors(deduplicate_nodes())

    parents = ancestor_tables[0].select(F.col("above").alias("node")).distinct()
    leaves = path_stats.join(parents, "node", "left_anti").selectExpr(
        "node.tree_id",
        "node",
        "length AS path_turns",
        "length - 1 AS turn",
        "try_divide(total, scored) AS path_score",
    )
    order_by = [F.desc_nulls_last("path_score"), F.desc("turn"), "node"]
    top_leaves = top_n_per_group(
        leaves, ["tree_id"], order_by, 2**31 - 1 if branches is None else branches
    )
    path_nodes = _expand_paths(
        top_leaves.withColumnRenamed("place", "branch"), ancestor_tables
    )
    return skew_join(path_nodes, deduplicate_nodes("role", "text"), ["node"]).select(
        "tree_id",
        "branch",
        "path_score",
        "path_turns",
        "turn",
        "node.message_id",
        "role",
        "text",
    )


def conversations_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-path trees.

    Every row, including duplicates, becomes a reply to the previous row. Rows are ordered by
    turn, then role, then text, with nulls last. Gaps in turn numbers are ignored.
    """
    # Number rows within slices of turns to spread the sort of a long conversation across tasks.
    slice_key = F.struct(
        "conv_id", F.floor(F.col("turn") / _TURNS_PER_SLICE).alias("number")
    )
    sliced_turns = conversations.select(
        slice_key.alias("slice"), "turn", "role", "text"
    )
    offset_window = Window.partitionBy("slice.conv_id").orderBy(
        F.asc_nulls_last("slice.number")
    )
    offsets = (
        sliced_turns.groupBy("slice")
        .count()
        .select(
            "slice",
            (F.sum("count").over(offset_window) - F.col("count")).alias("offset"),
        )
    )
    slice_window = Window.partitionBy("slice").orderBy(
        *map(F.asc_nulls_last, ["turn", "role", "text"])
    )
    return (
        sliced_turns.join(offsets, "slice")
        .withColumn("message_id", F.col("offset") + F.row_number().over(slice_window))
        .selectExpr(
            "slice.conv_id AS tree_id",
            "message_id",
            "nullif(message_id - 1, 0) AS parent_id",
            "role",
            "text",
            "double(NULL) AS score",
        )
    )


def _node_key(tree_id: Column, message_id: Column) -> Column:
    """Build a null-safe join key from the tree id and message id."""
    return F.struct(tree_id.alias("tree_id"), message_id.alias("message_id"))


def _compute_ancestors(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4, ... and each node's path-to-root totals."""
    # Fall back to the message's own id so that roots do not skew the join on a null parent id.
    parent_key = _node_key(
        F.col("node.tree_id"), F.coalesce("parent_id", "node.message_id")
    )
    existing_nodes = nodes.selectExpr("node AS above", "true AS present")
    paths = skew_join(
        nodes.withColumn("above", parent_key), existing_nodes, ["above"], "left"
    ).selectExpr(
        "node",
        "if(present AND parent_id IS NOT NULL, above, NULL) AS above",
        "1L AS length",
        "coalesce(score, 0) AS total",
        "bigint(score IS NOT NULL) AS scored",
    )
    ancestor_tables, resolved_dfs = [], []
    while True:
        paths, metrics = materialize_with_metrics(
            paths,
            "climb",
            arrived=F.count_if(F.isnull("above")),
            climbing=F.count("above"),
        )
        resolved_dfs.append(paths.filter("above IS NULL"))
        unresolved = paths.filter("above IS NOT NULL")
        # Each iteration resolves at least one node, unless all remaining nodes lead into cycles.
        converged = not (metrics["climbing"] and metrics["arrived"])
        if not (converged and ancestor_tables):
            ancestor_tables.append(unresolved.select("node", "above"))
        if converged:
            return ancestor_tables, union_by_name(*resolved_dfs)
        ancestor_paths = union_by_name(unresolved, *resolved_dfs).selectExpr(
            "struct(above, length, total, scored) AS ahead", "node AS above"
        )
        paths = skew_join(unresolved, ancestor_paths, ["above"]).selectExpr(
            "node",
            "ahead.above",
            *[
                f"{name} + ahead.{name} AS {name}"
                for name in ("length", "total", "scored")
            ],
        )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return one row per node on each leaf's path, halving the jump distance each iteration."""
    path_dfs = [materialize(leaves, "paths")]
    for level in reversed(range(len(ancestor_tables))):
        descendants = union_by_name(*path_dfs).filter(F.col("turn") >= 1 << level)
        ancestors = skew_join(
            descendants, ancestor_tables[level], ["node"]
        ).withColumns({"node": F.col("above"), "turn": F.col("turn") - (1 << level)})
        path_dfs.append(materialize(ancestors.drop("above"), "paths"))
    return union_by_name(*path_dfs)
