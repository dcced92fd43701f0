"""Test that streaming results match batch results across restarts and commit failures."""

import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallypress.plans import changes, decoding_sql, streams, streams_sql
from tallypress.plans.sample_logs import SAMPLE_KEY
from tallypress.sources.outputs import Append, OutputFolder
from tallypress.sources.tables import write_table
from tallypress.streaming import visits
from tallypress.streaming.inbox import ChangedLog, backfill, read_inbox
from tallypress.streaming.repeats import deduplicate_stream
from tallypress.streaming.sink import STREAM_BATCHES, start_table_sink
from tallypress.support.scratch import create_scratch_folder
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_request,
    fetch_sql_rows,
    table,
    write_tables,
)

LOGS = ["request_log", "raw_log", "vote_log", "login_log"]


def write_input_batch(inbox: Path, log_name: str, rows) -> None:
    folder = inbox / log_name
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / "_draft"
    pq.write_table(make_arrow_table(folder.stem, rows), temp_file)
    temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def inject_commit_failure(monkeypatch, after_it: bool) -> None:
    original_commit = OutputFolder.commit

    def failing_commit(folder, changes=None, **metadata):
        if STREAM_BATCHES not in metadata:
            return original_commit(folder, changes, **metadata)
        folder.write(changes or {})
        if after_it:
            original_commit(folder, **metadata)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(OutputFolder, "commit", failing_commit)


def stream_token_audit(spark, source, output, inbox):
    return streams.stream_token_audit(spark, source, SAMPLE_KEY, output, inbox)


STREAMS_WITH_SQL = [
    (streams.stream_current_votes, streams_sql.CURRENT_VOTES),
    (streams.stream_vote_counts, streams_sql.CURRENT_COUNTS),
    (streams.stream_trending_articles, streams_sql.TRENDING_ARTICLES),
    (stream_token_audit, streams_sql.HOURLY_TOKEN_STATES),
    (streams.stream_login_alerts, streams_sql.LOGIN_ALERTS),
    (streams.stream_session_writes, streams_sql.SESSION_WRITES),
    (streams.stream_user_visits, streams_sql.USER_VISITS),
    (streams.stream_apply_changes, streams_sql.LIVE_ARTICLES),
]


@pytest.mark.parametrize(
    ("job", "sql"), STREAMS_WITH_SQL, ids=[job.__name__ for job, _ in STREAMS_WITH_SQL]
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_tables, tmp_path, job, sql
):
    rows = generate_edge_case_rows()
    if job is streams.stream_apply_changes:
        rows["request_log"].sort(key=lambda row: row[0])
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"

    # Overlap the halves so that some rows are redelivered after the restart.
    for is_first_half in (True, False):
        for name in LOGS:
            midpoint = len(rows[name]) // 2
            write_input_batch(
                inbox,
                name,
                rows[name][: midpoint + 20] if is_first_half else rows[name][midpoint:],
            )
        with pytest.MonkeyPatch.context() as monkeypatch:
            inject_commit_failure(monkeypatch, after_it=is_first_half)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, awkward_tables, output, inbox)

    assert_matches_sql(
        job(spark, awkward_tables, output, inbox), sql, awkward_tables, at_least=1
    )
    if job is stream_token_audit:
        invalid_sql = f"SELECT seq, reason FROM ({decoding_sql.TOKEN_VERDICTS}) WHERE auth = 'invalid'"
        invalid_df = OutputFolder(spark, output).read("invalid_requests")
        assert_rows_equal(
            invalid_df.drop("ts", "method"), fetch_sql_rows(invalid_sql, awkward_tables)
        )


def test_late_request_merges_two_visits_in_running_stream(spark, tmp_path):
    def write_requests(*seconds):
        write_input_batch(
            tmp_path,
            "request_log",
            [make_request(second, "GET", "ana") for second in seconds],
        )

    write_requests(0, 3600)
    folder = OutputFolder(spark, tmp_path / "output")
    stream_df = read_inbox(spark, str(tmp_path / "request_log"), "request_log")
    query = visits.stream_user_visits(stream_df, folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert folder.read("visits").count() == 2
        write_requests(1800)
        query.processAllAvailable()
        assert_rows_equal(
            folder.read("visits"), [("ana", timestamp_at(0), timestamp_at(3600), 3, 0)]
        )
    finally:
        query.stop()


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, tmp_path):
    for offset in range(3):
        write_input_batch(
            tmp_path / "in",
            "vote_log.parquet",
            generate_edge_case_rows()["vote_log"][offset::3],
        )
    for _ in range(2):
        streams.stream_current_votes(spark, tmp_path / "in", tmp_path, batches=3)
        assert OutputFolder(spark, tmp_path).facts[STREAM_BATCHES] == 3
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "_checkpoint/offsets/0").read_text()
    )


def test_batch_and_streaming_runs_resume_from_previous_batch_state(spark, tmp_path):
    posts = [make_request(seq, "POST", "ana", text=str(seq)) for seq in (1, 2, 3)]
    state_dir = tmp_path / "state"
    for day, post in enumerate(posts[:2]):
        source = write_tables(tmp_path / f"day{day}", request_log=[post])
        changes.apply_changes_in_batches(spark, source, state_dir)
    write_input_batch(tmp_path / "inbox", "request_log", posts[1:])
    articles_df = streams.stream_apply_changes(
        spark, source, state_dir, tmp_path / "inbox"
    )
    assert_rows_equal(
        articles_df.select("id_article", "contenu"), [(1, "1"), (2, "2"), (3, "3")]
    )
    folder = OutputFolder(spark, state_dir)
    assert_rows_equal(
        folder.read("ledger").select("batch", "last_seq"), [(1, 1), (2, 2), (3, 3)]
    )
    assert_rows_equal(folder.read("late_requests"), [posts[1]])


def test_output_folder_rejects_stream_from_different_checkpoint(
    spark, awkward_tables, tmp_path
):
    OutputFolder(spark, tmp_path).commit(
        stream_id="an earlier stream", **{STREAM_BATCHES: 9}
    )
    with pytest.raises(StreamingQueryException, match="not the checkpoint"):
        streams.stream_current_votes(spark, awkward_tables, tmp_path)


@pytest.mark.parametrize("files", [1, 2, 5])
def test_rerun_processes_new_log_files(spark, tmp_path, files):
    for seq in range(files):
        write_input_batch(
            tmp_path, "vote_log.parquet", [(seq, timestamp_at(0), seq, "ana", 1)]
        )
    assert (
        streams.stream_current_votes(spark, tmp_path, tmp_path / "output").count()
        == files
    )
    write_input_batch(
        tmp_path, "vote_log.parquet", [(99, timestamp_at(0), 99, "bo", 1)]
    )
    # Backdate the new file's modification time by decades.
    os.utime(tmp_path / "vote_log.parquet" / f"{files + 1}.parquet", (10**6, 10**6))
    assert (
        streams.stream_current_votes(spark, tmp_path, tmp_path / "output").count()
        == files + 1
    )


def test_rerun_reads_updated_output_folder_and_new_source(spark, tmp_path):
    def count_current_votes(source):
        return streams.stream_current_votes(spark, source, tmp_path / "output").count()

    votes = [(seq, timestamp_at(0), seq, "ana", 1) for seq in range(3)]
    for count in (1, 2):
        write_table(
            table(spark, "vote_log", votes[:count]), tmp_path / "log", "vote_log"
        )
        assert count_current_votes(tmp_path / "log") == count
    assert (
        count_current_votes(write_tables(tmp_path / "other", vote_log=votes[2:])) == 3
    )
    with pytest.raises(ChangedLog, match="rewritten"):
        count_current_votes(write_tables(tmp_path / "other", vote_log=votes))


def test_partitioned_log_with_narrower_types_is_streamed_in_place(spark, tmp_path):
    votes_df = table(
        spark,
        "vote_log",
        [(2, timestamp_at(0), 1, "ana", -1), (1, timestamp_at(0), 1, "ana", 1)],
    )
    downcast_df = votes_df.withColumn("seq", votes_df.seq.cast("int"))
    downcast_df.write.parquet(
        str(tmp_path / "vote_log.parquet"), partitionBy="like_status"
    )
    scratch_dir = Path(
        create_scratch_folder(spark, "any").location.removeprefix("file:")
    ).parent
    paths_before = set(scratch_dir.glob("*"))
    current_votes_df = streams.stream_current_votes(
        spark, tmp_path, tmp_path / "output", batches=2
    )
    assert_rows_equal(current_votes_df, [(1, "ana", -1, 2)])
    assert (
        dict(current_votes_df.dtypes)["last_seq"] == "bigint"
        and set(scratch_dir.glob("*")) == paths_before
    )


def test_deduplication_uses_far_fewer_state_rows_than_requests(spark, tmp_path):
    for start_seq in (-70_000, 0):
        timestamps = [timestamp_at(0), datetime(1, 1, 1)]
        votes = [
            (seq, timestamps[seq % 2], 1, None, 1)
            for seq in range(start_seq, start_seq + 100_000)
        ]
        write_input_batch(tmp_path, "vote_log.parquet", votes + votes[:10])
    folder = OutputFolder(spark, tmp_path / "output")
    deduplicated_df = deduplicate_stream(
        backfill(tmp_path, "vote_log", folder, batches=2)
    )
    query = start_table_sink(
        deduplicated_df, folder, lambda batch_df: {"votes": Append(batch_df)}
    )
    query.awaitTermination()
    counts_df = (
        folder.read("votes").groupBy(F.col("ts").cast("string"), "username").count()
    )
    assert_rows_equal(counts_df, [(str(ts), None, 85_000) for ts in timestamps])
    state_rows_updated = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert sorted(state_rows_updated) == [2, 3]


@pytest.mark.parametrize(
    ("job", "sql"), STREAMS_WITH_SQL[5:7], ids=["session_writes", "user_visits"]
)
def test_partitioning_by_day_preserves_results(
    spark, awkward_tables, tmp_path, monkeypatch, job, sql
):
    monkeypatch.setattr(streams, "OutputFolder", partial(OutputFolder, merge_every=1))
    for name in ("request_log", "login_log"):
        rows = sorted(generate_edge_case_rows()[name], key=lambda row: row[1])
        for batch_rows in (rows[::2], rows[-41::2], rows[1::2]):
            write_input_batch(tmp_path, f"{name}.parquet", batch_rows)
    assert_matches_sql(
        job(spark, [tmp_path, awkward_tables], batches=9), sql, awkward_tables
    )


def test_request_batch_and_stored_text_are_not_written_to_scratch(
    spark, tmp_path, scratch_writes
):
    log = [
        make_request(1, "PUT", "ana", id=1, text="new"),
        make_request(2, "PUT", "ana", id=2, text="old"),
        make_request(3, "PATCH", "bo", id=3, vote=1),
        make_request(4, "PUT", "bo", id=3, text="not the author's"),
        make_request(5, "DELETE", "ana", id=4),
    ]
    existing_articles = [(id_, timestamp_at(0), "old", "ana") for id_ in (1, 2, 3, 4)]
    source = write_tables(tmp_path, article=existing_articles, request_log=log)
    articles_df = streams.stream_apply_changes(spark, source, batches=1)
    expected = [(1, "new", 0), (2, "old", 0), (3, "old", 1)]
    assert_rows_equal(articles_df.select("id_article", "contenu", "nb_likes"), expected)
    [referenced_articles_df] = scratch_writes("named-articles")
    assert "contenu" not in referenced_articles_df.columns and not scratch_writes(
        "batch"
    )
