"""Tests for recovery logs, rollbacks and collated replays. All accounts and logins are synthetic."""

import pytest

from tallypress.plans import changes, recovery
from tallypress.sources.outputs import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_rows,
    make_request,
    write_tables,
)
from tests.one_by_one import SequentialReplay


def read_replay_inputs(source):
    return [read_rows(source, name) for name in ("article", "liker", "request_log")]


def assert_output_matches(folder, expected):
    assert_rows_equal(folder.read("article"), expected.articles.values())
    assert_rows_equal(folder.read("liker"), expected.votes)
    assert folder.facts["last_id"] == expected.last_id


def test_compacted_log_rebuilds_same_tables(spark, awkward_tables, tmp_path):
    compacted_rows = recovery.compact_request_log(
        spark, awkward_tables, tmp_path / "log"
    ).collect()
    sources = [tmp_path / "log", awkward_tables]
    changes.apply_changes(spark, sources, tmp_path / "state")
    folder = OutputFolder(spark, tmp_path / "state")
    assert_output_matches(folder, SequentialReplay(*read_replay_inputs(awkward_tables)))
    assert folder.read("rejected_writes").isEmpty()
    assert_rows_equal(recovery.compact_request_log(spark, sources), compacted_rows)


def test_rollback_reverts_forged_writes_and_preserves_ids(spark, tmp_path):
    articles = [(n, timestamp_at(-9), "old", "ana") for n in (1, 2, 3)]
    forged = [
        make_request(1, "POST", "eve", text="spam"),
        make_request(3, "DELETE", "eve", "moderator", id=1),
        make_request(5, "PATCH", "eve", id=2, vote=-1),
        make_request(7, "PUT", "ana", id=3, text="defaced", ts=timestamp_at(3601)),
    ]
    legitimate = [
        make_request(2, "POST", "ana", text="new"),
        make_request(4, "PUT", "ana", id=1, text="edited"),
        make_request(6, "PATCH", "ana", id=4, vote=1),
    ]
    source = write_tables(
        tmp_path / "in",
        article=articles,
        request_log=2 * forged + legitimate + [make_request(8, "GET", "eve")],
        login_log=[(1, timestamp_at(0), "POST", "ana", True)],
        utilisateur=[("ana", "publisher")],
    )
    repaired_df = recovery.rollback_forged_writes(spark, source, tmp_path / "out")
    assert_rows_equal(
        repaired_df.select("id_article", "contenu", "nbdislikes", "repair"),
        [
            (1, "edited", 0, "restored"),
            (2, "old", 0, "corrected"),
            (3, "old", 0, "corrected"),
            (5, "new", 0, "unchanged"),
        ],
    )
    folder = OutputFolder(spark, tmp_path / "out")
    assert_output_matches(
        folder, SequentialReplay(articles, [], forged + legitimate, undone={1, 3, 5, 7})
    )
    assert_rows_equal(folder.read("suspect_writes"), forged)


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_collated_replay_matches_sequential_replay(spark, request, tables, tmp_path):
    source = request.getfixturevalue(tables)
    exact, collated = (
        SequentialReplay(*read_replay_inputs(source), collated=flag)
        for flag in (False, True)
    )
    expected = [
        (*row, row[4:] != exact.counts(id_)) for id_, row in collated.feed().items()
    ]
    assert any(row[-1] for row in expected) == (tables == "awkward_tables")
    assert_rows_equal(recovery.collated_replay(spark, source, tmp_path), expected)
    assert_output_matches(OutputFolder(spark, tmp_path), collated)


def test_collation_equivalent_username_can_delete_and_overwrite_votes_but_not_edit(
    spark, tmp_path
):
    log = [
        make_request(1, "DELETE", "ZOE ", id=1),
        make_request(2, "PUT", "ZOE", id=2, text="edited"),
        make_request(3, "PATCH", "Bo", id=2, vote=-1),
        make_request(4, "PATCH", "Cy", id=2, vote=1),
        make_request(5, "PATCH", "cy", id=2, vote=-1),
    ]
    articles = [(n, timestamp_at(0), "text", "zoé") for n in (1, 2)]
    source = write_tables(
        tmp_path / "in", article=articles, liker=[(2, "bo", 1)], request_log=log
    )
    result_df = recovery.collated_replay(spark, source, tmp_path / "out")
    assert_rows_equal(result_df, [(*articles[1], 0, 2, True)])
    assert_rows_equal(
        OutputFolder(spark, tmp_path / "out").read("liker"),
        [(2, "bo", -1), (2, "Cy", -1)],
    )
