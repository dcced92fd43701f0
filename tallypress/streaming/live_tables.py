"""Incrementally update articles, votes and counts from successive batches of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallypress.functions.rules import is_write, is_authorized
from tallypress.operators.replay import Replay
from tallypress.operators.votes import (
    DETAIL_COUNT_NAMES,
    attach_counts,
    count_votes,
    drop_null_voters,
)
from tallypress.sources.outputs import DELETED_COLUMN, Append, OutputFolder, Upsert
from tallypress.sources.schemas import SCHEMAS
from tallypress.streaming.sink import commit_each_batch
from tallypress.streaming.votes import ID_RANGE_PARTITION_EXPR, write_votes
from tallypress.support.parallel import run_in_parallel
from tallypress.support.scratch import materialize, scratch_scope
from tallypress.support.timeline import with_global_running_total

_LEDGER_COLUMN_TYPES = {
    "batch": "int",
    "requests": "long",
    "last_seq": "long",
    "accepted_writes": "long",
    "article_rows": "long",
    "vote_rows": "long",
    "last_id": "long",
}
# A batch resubmitted after more than this many other batches is treated as late data.
_MAX_TRACKED_BATCHES = 1024


class LiveTables:
    """The service's state, persisted in an output folder so that a later process can resume.

    The folder contains ``article``, ``liker``, ``counts``, a ``ledger`` of applied batches and
    the quarantined ``late_requests``. Each batch commits all of them atomically and writes
    only the rows it changes.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    @property
    def is_started(self) -> bool:
        return "batch" in self.folder.facts

    def start_from(
        self,
        article: DataFrame,
        liker: DataFrame,
        last_id: int,
        last_seq: int | None = None,
    ) -> None:
        """Initialize the tables from a snapshot taken after ``last_seq``."""
        if self.is_started:
            raise ValueError(
                "This folder already holds a state; open it without a snapshot."
            )
        article_rows, vote_rows = run_in_parallel(
            self.folder.spark, article.count, liker.count
        )
        self.folder.declare(
            ledger=", ".join(
                f"{name} {dtype}" for name, dtype in _LEDGER_COLUMN_TYPES.items()
            ),
            late_requests=SCHEMAS["request_log"],
        )
        tables = {
            "article": article,
            "liker": liker,
            "counts": count_votes(drop_null_voters(liker)),
        }
        self.folder.declare(
            ID_RANGE_PARTITION_EXPR, **{name: df.schema for name, df in tables.items()}
        )
        self.folder.commit(
            tables,
            last_id=last_id,
            last_seq=last_seq,
            batch=0,
            article_rows=article_rows,
            vote_rows=vote_rows,
        )

    @property
    def next_batch(self) -> int:
        return self.folder.facts["batch"] + 1

    def has_taken(self, digest: str) -> bool:
        """Return whether :meth:`apply` has committed a batch with this digest."""
        return digest in self.folder.facts.get("taken", [])

    def apply(self, requests: DataFrame, batch: int, digest: str | None = None) -> None:
        """Apply the batch with this number, unless it or a later one has been applied.

        Requests at or below the last applied ``seq`` are out of order or duplicates; they are
        appended to ``late_requests`` and not applied.
        """
        if batch >= self.next_batch:
            self.folder.discard_uncommitted()
            recent_digests = [*self.folder.facts.get("taken", []), digest][
                -_MAX_TRACKED_BATCHES:
            ]
            with scratch_scope():
                self.folder.commit(
                    **self._write_batch(requests, batch), taken=recent_digests
                )

    def follow(
        self, requests: DataFrame, every: str | None = None, stateless: bool = False
    ) -> StreamingQuery:
        """Apply a stream whose micro-batches cover ascending ranges of ``seq``.

        Micro-batches of a ``stateless`` stream are read from the source instead of materialized.
        """

        def write_batch(batch_df: DataFrame) -> dict[str, int]:
            return self._write_batch(batch_df, self.next_batch)

        return commit_each_batch(
            requests, self.folder, write_batch, every, stateless=stateless
        )

    def articles_with_counts(self) -> DataFrame:
        """Return every existing article with the vote counts shown in a publisher's detail view."""
        articles = attach_counts(
            self.folder.read("article"), self.folder.read("counts")
        )
        return articles.withColumnsRenamed(DETAIL_COUNT_NAMES)

    def _write_batch(self, requests: DataFrame, batch: int) -> dict[str, int]:
        """Write a batch's changes and return its ledger entry, or ``{}`` if it has no new requests."""
        is_late = (F.col("seq") <= self.folder.facts["last_seq"]).eqNullSafe(True)
        batch_stats, (writes, referenced_articles) = run_in_parallel(
            self.folder.spark,
            _build_seq_bitmaps(requests.withColumn("late", is_late), "late")
            .agg(
                F.expr("sum(if(late, 0, bit_count(seen))) AS requests"),
                F.max("last_seq").alias("last_seq"),
                F.bool_or("late").alias("late"),
            )
            .first,
            lambda: self._stage(
                requests.filter(~is_late & is_write() & is_authorized())
            ),
        )
        if batch_stats.late:
            self.folder.write({"late_requests": Append(requests.filter(is_late))})
        if not batch_stats.requests:
            return {}
        entry = {
            "batch": batch,
            "requests": batch_stats.requests,
            "last_seq": batch_stats.last_seq,
        }
        entry |= self._write_effects(writes, referenced_articles)
        ledger_row = self.folder.spark.range(1, numPartitions=1).selectExpr(
            *[
                f"CAST({entry[name]} AS {dtype}) AS {name}"
                for name, dtype in _LEDGER_COLUMN_TYPES.items()
            ]
        )
        self.folder.write({"ledger": Append(ledger_row)})
        return entry

    def _stage(self, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the deduplicated writes and the stored articles they reference.

        Writes replace or delete article content but never read it, so it is nulled, not copied.
        """
        writes = materialize(writes.distinct(), "writes", self.folder.spark)
        stored_articles = self.folder.read_matching("article", writes, ["id_article"])
        referenced_articles = materialize(
            stored_articles.drop("contenu"), "named-articles"
        )
        referenced_articles = referenced_articles.withColumn(
            "contenu", F.lit(None).cast("string")
        )
        return writes, referenced_articles.select(stored_articles.columns)

    def _write_effects(
        self, writes: DataFrame, referenced_articles: DataFrame
    ) -> dict[str, int]:
        """Replay deduplicated writes, upsert the resulting changes and return the new totals."""
        prev_facts = self.folder.facts
        liker = self.folder.read("liker")
        replay = Replay(referenced_articles, liker, writes, prev_facts["last_id"])
        edit_metrics = Observation()
        changed_articles = (
            replay.fates()
            .observe(edit_metrics, F.sum("_edits").alias("n"))
            .filter("_created OR _edits IS NOT NULL")
            .select(
                *referenced_articles.columns, F.col("_deleted").alias(DELETED_COLUMN)
            )
        )
        _, added_vote_rows = run_in_parallel(
            self.folder.spark,
            lambda: self.folder.write(
                {"article": Upsert(changed_articles, ["id_article"])}
            ),
            lambda: write_votes(self.folder, replay.last_votes),
        )
        edit_and_vote_count = (edit_metrics.get["n"] or 0) + replay.vote_count
        return {
            "accepted_writes": replay.created_count
            + replay.deleted_count
            + edit_and_vote_count,
            "article_rows": prev_facts["article_rows"]
            + replay.created_count
            - replay.deleted_count,
            "vote_rows": prev_facts["vote_rows"] + added_vote_rows,
            "last_id": replay.last_id,
        }


def compute_batch_ranges(requests: DataFrame, num_batches: int) -> list[Row]:
    """Split the distinct requests into evenly sized batches and return one row per batch.

    Each row has ``batch``, ``first_seq``, ``last_seq`` and ``digest``. The digest identifies the
    batch's set of ``seq`` values, regardless of where the log is read from.
    """
    bitmaps = materialize(_build_seq_bitmaps(requests).drop("last_seq"), "seqs")
    bitmaps, total = with_global_running_total(
        bitmaps, "through", F.bit_count("seen"), "word"
    )
    ranked_seqs = (
        bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("getbit(seen, bit) = 1")
        .selectExpr(
            "shiftleft(word, 6) + bit AS seq",
            "through - bit_count(shiftrightunsigned(seen, bit)) + 1 AS position",
        )
    )
    ranges = ranked_seqs.groupBy(
        F.expr(f"{num_batches} * (position - 1) div {total} + 1 AS batch")
    ).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.expr("concat(max(seq), '-', hex(bit_xor(xxhash64(seq)))) AS digest"),
    )
    return sorted(ranges.collect()) if total else []


def _build_seq_bitmaps(requests: DataFrame, *keys: str) -> DataFrame:
    """Pack each group's ``seq`` values into 64-bit ``seen`` bitmaps, indexed by ``word``."""
    return requests.groupBy(*keys, F.shiftright("seq", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(seq & 63))) AS seen"),
        F.max("seq").alias("last_seq"),
    )
