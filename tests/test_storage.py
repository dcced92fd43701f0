"""Tests for reading tables with declared schemas, committing outputs and using scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallypress.plans import changes, feeds, quality
from tallypress.sources.outputs import DELETED_COLUMN, Append, OutputFolder, Upsert
from tallypress.sources.schemas import SchemaMismatchError
from tallypress.sources.tables import read_table, write_table
from tallypress.support.scratch import (
    SHARED_FOLDER_SETTING,
    IterationState,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    make_request,
    table,
    write_tables,
)


def make_key_value_df(spark, *rows):
    return spark.sql(f"FROM VALUES {', '.join(map(str, rows))} AS t(k, v) SELECT *")


def get_input_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"id_article": ["7"], "username": ["a"]}), tmp_path / "liker.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="id_article .* is string; like_status .* is missing"
    ):
        read_table(spark, tmp_path, "liker")


def test_narrow_integers_and_utc_timestamps_are_cast_to_declared_types(spark, tmp_path):
    rows = [(1, timestamp_at(1800.5), 7, "ana", -1)]
    expected_table = make_arrow_table("vote_log", rows)
    types = [pa.int32(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int8()]
    stored_table = expected_table.cast(
        pa.schema(zip(expected_table.column_names, types))
    )
    pq.write_table(stored_table, tmp_path / "vote_log.parquet")
    assert read_table(spark, tmp_path, "vote_log").toArrow() == expected_table


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table article"):
        read_table(spark, tmp_path, "article")


def test_extra_columns_are_preserved_except_password(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", request_log=[make_request(1, "POST", "ana", text="new")]
    )
    article = make_arrow_table(
        "article", [(1, timestamp_at(0), "old", "ana")]
    ).append_column("lang", [["fr"]])
    pq.write_table(article, f"{source}/article.parquet")
    # The password hashes are dummy test values.
    users = {
        "username": ["ana", "gus"],
        "password": ["x", "y"],
        "role": ["publisher", "guest"],
    }
    pq.write_table(
        pa.table(users | {"town": ["a", "b"]}), f"{source}/utilisateur.parquet"
    )

    assert feeds.public_feed(spark, source).first().lang == "fr"
    updated_df = changes.apply_changes(spark, source)
    assert_rows_equal(
        updated_df.select("contenu", "lang"), [("old", "fr"), ("new", None)]
    )
    quality.load_snapshot(spark, source, tmp_path / "out")
    folder = OutputFolder(spark, tmp_path / "out")
    assert_rows_equal(folder.read("utilisateur"), [("ana", "publisher", "a")])
    assert_rows_equal(
        folder.read("utilisateur_quarantine"), [("gus", "guest", "b", "unknown_role")]
    )


def test_first_source_containing_table_takes_precedence(spark, tmp_path):
    fallback = write_tables(
        tmp_path / "in", liker=[(1, "old", 1)], utilisateur=[("ana", None)]
    )
    write_table(table(spark, "liker", [(1, "new", 1)]), tmp_path / "out", "liker")
    assert_rows_equal(
        read_table(spark, [tmp_path / "out", fallback], "liker"), [(1, "new", 1)]
    )
    assert_rows_equal(
        read_table(spark, [tmp_path / "out", fallback], "utilisateur"), [("ana", None)]
    )


def test_overwrite_replaces_rows_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    initial_df = write_table(
        make_key_value_df(spark, (1, "a"), (2, "b")), tmp_path, "t"
    )
    write_table(initial_df.filter("k = 2"), tmp_path, "t")
    assert_rows_equal(OutputFolder(spark, tmp_path).read("t"), [(2, "b")])
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    (tmp_path / "t" / "not-ours").mkdir()
    assert OutputFolder(spark, tmp_path).superseded_paths() == [
        str(get_input_folder(initial_df))
    ]


def test_failed_write_commits_nothing(spark, tmp_path):
    OutputFolder(spark, tmp_path).commit(
        {"t": make_key_value_df(spark, (1, "a"))}, step=1
    )
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS v")
    with pytest.raises(PySparkException):
        OutputFolder(spark, tmp_path).commit(
            {"t": make_key_value_df(spark, (2, "b")), "u": failing_df}, step=2
        )
    folder = OutputFolder(spark, tmp_path)
    assert list(folder) == ["t"] and folder.facts == {"step": 1}
    assert_rows_equal(folder.read("t"), [(1, "a")])


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    stale_writer = OutputFolder(spark, tmp_path)
    first_writer.commit(writer=1)
    with pytest.raises(FileExistsError):
        stale_writer.commit(writer=2)
    assert OutputFolder(spark, tmp_path).facts == {"writer": 1}


@pytest.mark.parametrize("merge_every", [2, 32])
def test_upsert_and_append_results_are_independent_of_compaction_interval(
    spark, tmp_path, merge_every
):
    initial_df = make_key_value_df(
        spark, (1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (5, "e")
    )
    OutputFolder(spark, tmp_path).commit({"t": initial_df})
    for batch in [
        [(2, "x"), (4, "y"), (5, "gone")],
        [(3, "gone")],
        [(3, "back"), (4, "z")],
    ]:
        batch_df = make_key_value_df(spark, *batch)
        changes_df = batch_df.selectExpr("*", f"v = 'gone' AS {DELETED_COLUMN}")
        folder = OutputFolder(spark, tmp_path, merge_every)
        folder.commit({"t": Upsert(changes_df, ["k"]), "all": Append(batch_df)})
    assert_rows_equal(
        folder.read("t"), [(1, "a"), (1, "a"), (2, "x"), (3, "back"), (4, "z")]
    )
    assert_rows_equal(folder.read_matching("t", batch_df, ["k"]), batch)
    assert folder.read("all").count() == 6
    assert len(folder.table_paths("t")) == (2 if merge_every == 2 else 4)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path, merge_every=2)
    folder.commit(
        {"t": spark.range(50_000).selectExpr("int(id) AS k", "string(id) AS v")}
    )
    [base_path] = folder.table_paths("t")
    for batch in [
        [(1, "x"), (2, "x")],
        [(2, "gone"), (3, "gone")],
        [(1, "y"), (3, "back")],
    ]:
        changes_df = make_key_value_df(spark, *batch).selectExpr(
            "*", f"v = 'gone' AS {DELETED_COLUMN}"
        )
        folder.commit({"t": Upsert(changes_df, ["k"])})
    assert folder.table_paths("t")[:-1] == [base_path]
    assert_rows_equal(
        folder.read("t").filter("k < 5"), [(0, "0"), (1, "y"), (3, "back"), (4, "4")]
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_path = get_input_folder(materialize(spark.range(3), "outer"))
    with scratch_scope():
        inner_path = get_input_folder(materialize(spark.range(3), "inner"))
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_iteration_state_retains_only_latest_iteration(spark):
    state = IterationState("steps")
    first_df, _ = state.advance(spark.range(2))
    first_path = get_input_folder(first_df)
    second_df, _ = state.advance(first_df.selectExpr("id + 1 AS id"))
    assert not first_path.exists()
    assert_rows_equal(second_df, [(1,), (2,)])


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "any")


@pytest.mark.usefixtures("split_hot_keys")
def test_large_lookup_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tallypress.sources.outputs._LOOKUP_TASK_BYTES", 8000, raising=False
    )
    for size in (10_000, 40_000):
        folder = OutputFolder(spark, tmp_path / str(size))
        df = spark.range(size).selectExpr("id AS k", "id AS v")
        folder.commit({"t": df})
        matched_df = folder.read_matching("t", df, ["k"]).selectExpr(
            "spark_partition_id() AS task"
        )
        rows_per_task = [
            count for _, count in matched_df.groupBy("task").count().collect()
        ]
        assert sum(rows_per_task) == size and max(rows_per_task) < 1500
