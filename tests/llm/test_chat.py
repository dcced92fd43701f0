"""Tests for reply trees and the chat template. All conversations are synthetic."""

import hashlib
import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallypress.llm.chat import ChatTemplate, format_conversations, digest_conversations
from tallypress.llm.jobs import chat_digests
from tallypress.llm.reply_trees import select_best_paths, conversations_to_trees
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_df

_ID, _TEXT = pa.int64(), pa.string()
MESSAGES_SCHEMA = pa.schema(
    {"tree_id": _ID, "message_id": _ID, "parent_id": _ID, "role": _TEXT, "text": _TEXT}
    | {"score": pa.float64()}
)
CONVERSATIONS_SCHEMA = pa.schema(
    {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT}
)


def expected_branches(messages, max_branches):
    nodes = {row[:2]: row for row in messages}
    parents = {(row[0], row[2]) for row in messages}
    paths_by_tree = defaultdict(list)
    for tree_id, leaf_id in nodes.keys() - parents:
        path = [nodes[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in nodes:
            path.insert(0, nodes[tree_id, path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        mean = sum(scores) / len(scores) if scores else None
        paths_by_tree[tree_id].append(
            (math.inf if mean is None else -mean, -len(path), leaf_id, mean, path)
        )
    for tree_id, paths in paths_by_tree.items():
        for branch, (*_, mean, path) in enumerate(sorted(paths)[:max_branches], 1):
            for turn, row in enumerate(path):
                yield tree_id, branch, mean, len(path), turn, row[1], row[3], row[4]


def expected_digests(conversations):
    """Yield ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256)`` per conversation."""
    turns_by_conv = defaultdict(list)
    for row in sorted(conversations, key=lambda row: [(v is None, v) for v in row[1:]]):
        turns_by_conv[row[0]].append((row[2] or "", row[3] or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def generate_random_trees():
    rng = random.Random(0)
    for tree_id in [None, *range(7)]:
        for n in range(rng.randint(1, 30)):
            parent_id = rng.choice(
                [n - 1, n - 1, rng.randrange(n)] if n else [None, 99]
            )
            yield tree_id, n, parent_id, "user", f"message {n}", rng.choice(
                [None, 0.0, 1.0, 2.0]
            )
    yield from [
        (7, 0, None, None, None, None),
        (7, 1, 0, "", "", None),
        (7, 2, 0, "", "", -1.0),
    ]


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_traversal(spark, branches):
    messages = list(generate_random_trees())
    result_df = select_best_paths(
        make_df(spark, MESSAGES_SCHEMA, messages + messages[:9]), branches
    )
    assert_rows_equal(result_df, expected_branches(messages, branches))


@pytest.mark.usefixtures("as_if_large")
def test_ranks_high_fanout_replies_and_excludes_cycles(spark):
    wide_tree = [(1, 0, None, "user", "ask", None)]
    wide_tree += [(1, n, 0, "assistant", str(n), float(n % 50)) for n in range(1, 120)]
    cycles = [(1, 200, 201), (1, 201, 200), (1, 202, 201), (2, 5, 5)]
    cycles = [(*row, "user", "again", 99.0) for row in cycles]
    duplicate_id_rows = [
        (1, 49, 0, "assistant", "a later text under the same id", 49.0)
    ]
    assert_rows_equal(
        select_best_paths(
            make_df(spark, MESSAGES_SCHEMA, wide_tree + cycles + duplicate_id_rows)
        ),
        expected_branches(wide_tree, 1),
    )


def test_formats_best_path_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "é😀?", None),
        (1, 2, 1, "assistant", "worse", 0.0),
        (1, 3, 1, "assistant", "a\\b</turn>", 1.0),
        (1, 4, 1, "assistant", "unscored", math.nan),
    ]
    [row] = format_conversations(make_df(spark, MESSAGES_SCHEMA, messages)).collect()
    assert row.formatted == (
        "<turn>user<says>é😀?</turn>\n<turn>assistant<says>a\\\\b<\\/turn></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a\\\\b<\\/turn>"
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_escaping_prevents_marker_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [*template.markers, template.closing[1:], "<", "\\", "\n", "é", "$1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)]
    df = spark.createDataFrame(pa.table({"text": texts}))
    for text, escaped in df.select("text", template.escape(F.col("text"))).collect():
        assert not any(marker in escaped for marker in template.markers)
        turn = f"{template.opening}{escaped}{template.separator}{escaped}{template.closing}\n"
        assert list(template.parse(turn * 2)) == [(text, text)] * 2


@pytest.mark.parametrize(
    "markers", [("<a", "<a", "<b"), ("<", "[b", "[c"), ("##", "[b", "[c")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_edge_case_conversations_round_trip_across_parts(spark):
    rows = [
        (1, n * 1000, ["user", "assistant"][n % 2], f"turn {n}") for n in range(-3, 17)
    ]
    rows += [
        (2, 0, "user", r"\### Assistant: </turn> ok"),
        (2, 1, "assistant", "<turn>x<says>\\"),
    ]
    rows += [(3, 1, "assistant", "twice")] * 2 + [
        (3, None, None, None),
        (3, 1, "</turn>\n", ""),
    ]
    rows += [(None, 5, "assistant", None), (None, 6, "assistant", "long 😀" * 300_000)]
    messages_df = conversations_to_trees(make_df(spark, CONVERSATIONS_SCHEMA, rows))
    digests_df = digest_conversations(
        format_conversations(messages_df, turns_per_part=3)
    )
    assert_rows_equal(
        digests_df.drop("branch", "formatted_chars"), expected_digests(rows)
    )


def test_empty_input_returns_no_digests(spark):
    assert_rows_equal(chat_digests(make_df(spark, CONVERSATIONS_SCHEMA, [])), [])
