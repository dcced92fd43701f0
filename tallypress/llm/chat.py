"""Format conversations for training, with a loss mask, and parse formatted conversations."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallypress.llm.reply_trees import select_best_paths

_PATH_KEYS = ["tree_id", "branch"]
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``, newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker. This prevents turn injection, even with a tokenizer that maps the
    markers to special tokens. Unescaping restores the original text.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        for index, marker in enumerate(self.markers):
            other_markers = self.markers[:index] + self.markers[index + 1 :]
            overlaps = first_chars & set(marker[1:]) or marker.startswith(other_markers)
            if len(marker) < 2 or "\\" in marker or overlaps:
                raise ValueError(
                    f"{marker!r} needs two characters, no backslash, and no overlap with a marker."
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
        for marker in self.markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn. Raise ValueError if the input is malformed."""
        *turns, remainder = formatted.split(f"{self.closing}\n")
        if remainder:
            raise ValueError("The last turn is not closed.")
        for turn in turns:
            header, separator, text = turn.partition(self.separator)
            if not (separator and header.startswith(self.opening)):
                raise ValueError("A turn lacks its opening or its separator.")
            yield self.unescape(header.removeprefix(self.opening)), self.unescape(text)


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format each path from :func:`~tallypress.llm.reply_trees.select_best_paths` as a conversation.

    Returns ``tree_id``, ``branch``, ``path_score``, ``part``, ``parts``, ``formatted`` and
    ``loss_spans``. Each span holds the zero-based code point offsets (``start``, exclusive ``end``)
    of a message text from one of the ``trained_roles``. Null roles and texts are treated as empty.

    A conversation produces one row with ``part`` 0. Conversations longer than ``turns_per_part``
    turns are split into multiple parts to bound the size of each value.
    """
    header = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
    )
    turns_df = select_best_paths(messages_df, branches).select(
        *_PATH_KEYS,
        "path_score",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.ceil(F.col("path_turns") / turns_per_part).alias("parts"),
        "turn",
        F.col("role").isin(*trained_roles).alias("trained"),
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    footer = f"{template.closing}\n"
    formatted_turn = F.concat("head", "body", F.lit(footer))
    running_window = Window.partitionBy(*_PATH_KEYS, "part").orderBy("turn")
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", formatted_turn.alias("written")))
    )
    return (
        turns_df.withColumn(
            "end", F.sum(F.length(formatted_turn)).over(running_window) - len(footer)
        )
        .groupBy(*_PATH_KEYS, "path_score", "part", "parts")
        .agg(
            F.array_join(sorted_turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Hash each conversation's training content using only its formatted text and loss mask.

    Returns ``tree_id``, ``branch``, ``n_turns``, ``turns_sha256`` (over newline-terminated roles
    and texts), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. A conversation's parts must be hashed in order, but only one batch of
    parts is held in memory at a time.
    """
    schema = StructType(
        [formatted_df.schema[name] for name in _PATH_KEYS]
        + StructType.fromDDL(
            "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long"
        ).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches):
        parts = (part for batch in batches for part in batch.to_pylist())
        paths = groupby(parts, lambda part: {name: part[name] for name in _PATH_KEYS})
        for rows in batched(
            (key | _digest_conversation(group, template) for key, group in paths), 4096
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    multipart_df = (
        formatted_df.where("parts > 1")
        .repartition(*_PATH_KEYS)
        .sortWithinPartitions(*_PATH_KEYS, "part")
    )
    single_part_digests_df = formatted_df.where("parts = 1").mapInArrow(
        digest_partition, schema
    )
    return single_part_digests_df.union(
        multipart_df.mapInArrow(digest_partition, schema)
    )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
