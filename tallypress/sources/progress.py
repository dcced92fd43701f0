"""Track a log's high-water mark alongside a job's tables, so later runs never reapply a row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypress.sources.outputs import Append, Change, OutputFolder
from tallypress.sources.tables import Source, read_high_water_marks
from tallypress.support.parallel import run_in_parallel


class LogProgress:
    """A log split at the ``seq`` high-water mark stored as ``mark_key`` for the source's ``table``.

    ``pending`` holds the rows above the mark. The rest are duplicates or late arrivals; they are
    not applied and are appended to the ``late_requests`` table.
    """

    def __init__(
        self,
        source: Source,
        log_df: DataFrame,
        mark_key: str = "last_seq",
        table: str = "article",
    ):
        self._log, self._mark = log_df, mark_key
        self._marks = read_high_water_marks(log_df.sparkSession, source, table)
        self._applied = self._marks.get(mark_key)
        self.pending = (
            log_df
            if self._applied is None
            else log_df.filter(F.col("seq") > self._applied)
        )

    def commit(
        self, folder: OutputFolder, tables: Mapping[str, Change], **facts: Any
    ) -> None:
        """Commit the tables updated from the pending rows and advance the high-water mark."""
        if self._applied is not None:
            late_df = self._log.filter(F.col("seq") <= self._applied)
            tables = {**tables, "late_requests": Append(late_df)}
        max_seq_df = self._log.agg(F.greatest(F.max("seq"), F.lit(self._applied)))
        _, (last_seq,) = run_in_parallel(
            folder.spark, lambda: folder.write(tables), max_seq_df.first
        )
        folder.commit(**{**self._marks, self._mark: last_seq, **facts})
