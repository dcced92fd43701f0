"""Test feeds, JSON exports and data quality jobs."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallypress.operators import views, votes
from tallypress.plans import feeds, feeds_sql, quality
from tallypress.sources.outputs import OutputFolder
from tests.helpers import (
    assert_rows_equal,
    timestamp_at,
    read_rows,
    run_sql,
    table,
    write_tables,
)
from tests.one_by_one import normalize_name


def test_moderator_feed_counts_vote_rows_and_lists_distinct_usernames(spark):
    articles_df = table(
        spark, "article", [(n, timestamp_at(0), "text", None) for n in (1, 2, 3)]
    )
    vote_rows = [
        (1, "😀", 1),
        (1, "\uffff", 1),
        (1, "b", 1),
        (1, "b", 1),
        (1, "b", -1),
        (1, None, 1),
    ]
    votes_df = table(
        spark, "liker", vote_rows + [(1, "c", 0), (2, "", -1), (9, "d", 1)]
    )
    assert_rows_equal(
        views.moderator_feed(articles_df, votes_df).drop(*articles_df.columns[1:]),
        [(1, 5, 1, "b", "b,\uffff,😀"), (2, 0, 1, "", None), (3, 0, 0, None, None)],
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_pagination_returns_all_voters_in_order(spark):
    names = sorted(f"voter,{n}" for n in range(95))
    pages_df = votes.paginate_voters(
        table(spark, "liker", [(1, name, 1) for name in names * 2]), 10
    )
    rows = sorted(pages_df.collect())
    assert [row.voters for row in rows] == [10] * 9 + [5]
    assert [name for row in rows for name in json.loads(row.names)] == names


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables", "empty_tables"])
def test_json_export_matches_moderator_feed(spark, request, tables, tmp_path):
    source = request.getfixturevalue(tables)
    feeds.export_json(
        spark,
        write_tables(tmp_path / "in", article=[(1, timestamp_at(0), "", "")]),
        tmp_path,
    )
    exported = feeds.export_json(spark, source, tmp_path).collect()

    expected = {}
    for row in run_sql(feeds_sql.MODERATOR_FEED, source).to_pylist():
        data = row | {
            "date_publication": f"{row['date_publication']:%Y-%m-%d %H:%M:%S}"
        }
        envelope = {
            "status": 200,
            "status_message": "get ok",
            "data": list(data.items()),
        }
        expected[row["id_article"]] = list(envelope.items())
    assert len(exported) == len(expected)
    assert {
        id_: json.loads(line, object_pairs_hook=list) for id_, line in exported
    } == expected

    [folder] = OutputFolder(spark, tmp_path).table_paths("responses")
    text = b"".join(file.read_bytes() for file in Path(folder).glob("part-*")).decode()
    assert sorted(text.splitlines()) == sorted(row.response for row in exported)


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_role_exports_match_role_views(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = []
    null_user_counts = Counter(
        row[::2] for row in read_rows(source, "liker") if row[1] is None
    )
    for row in run_sql(feeds_sql.MODERATOR_FEED, source).to_pylist():
        row["date_publication"] = f"{row['date_publication']:%Y-%m-%d %H:%M:%S}"
        id_ = row["id_article"]
        likes = row.pop("nblikes")
        dislikes = row.pop("nbdislikes")
        voter_lists = {
            name: row.pop(name) for name in ("users_disliked", "users_liked")
        }
        non_null_user_counts = {
            "nb_likes": likes - null_user_counts[id_, 1],
            "nb_dislikes": dislikes - null_user_counts[id_, -1],
        }
        total_counts = {"nb_likes": likes, "nb_dislikes": dislikes}
        for view, message, data in [
            ("public_list", "GET OK", row),
            ("public_detail", "GET OK", [row]),
            (
                "publisher_list",
                "get ok",
                row | {"nblikes": likes, "nbdislikes": dislikes},
            ),
            ("publisher_detail", "Get ok !", row | non_null_user_counts),
            ("moderator_detail", "GET OK", row | total_counts | voter_lists),
        ]:
            envelope = {"status": 200, "status_message": message, "data": data}
            expected.append((view, id_, json.dumps(envelope)))
    exported = feeds.export_role_views(spark, source).collect()
    assert_rows_equal(
        [(*row[:2], json.dumps(json.loads(row.response))) for row in exported], expected
    )


@pytest.mark.parametrize(
    ("job", "name", "file_format"),
    [
        (feeds.public_feed, "public_feed", "parquet"),
        (feeds.export_json, "responses", "text"),
        (feeds.export_role_views, "public_detail", "text"),
    ],
)
def test_direct_spark_read_returns_only_latest_version(
    spark, tmp_path, job, name, file_format
):
    articles = [
        (1, timestamp_at(0), "stays", "ana"),
        (2, timestamp_at(0), "removed", "bo"),
    ]
    output = tmp_path / "out"
    job(spark, write_tables(tmp_path / "before", article=articles), output)
    (output / "notes.txt").write_text("keep me")
    job(spark, write_tables(tmp_path / "after", article=articles[:1]), output)
    [row] = spark.read.load(str(output / name), format=file_format).collect()
    assert "stays" in str(row) and (output / "notes.txt").read_text() == "keep me"
    superseded_paths = OutputFolder(spark, output).superseded_paths()
    assert any(f"/_versions/{name}/" in path for path in superseded_paths)


def expected_collisions(source):
    accounts = {row[0] for row in read_rows(source, "utilisateur")}
    names = accounts | {row[3] for row in read_rows(source, "article")}
    names |= {row[1] for row in read_rows(source, "liker")}
    groups = defaultdict(list)
    for name in names - {None}:
        groups[normalize_name(name)].append(name)
    collision_groups = [group for group in groups.values() if len(group) > 1]
    return [
        (name, min(group), len(group), name in accounts)
        for group in collision_groups
        for name in group
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables", "empty_tables"])
def test_username_collisions_match_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    assert_rows_equal(
        quality.username_collisions(spark, source), expected_collisions(source)
    )


def test_username_collisions_ignore_only_case_accents_and_trailing_spaces(
    spark, tmp_path
):
    colliding_names = ["zoe", "ZOÉ", "zoe\u0301  ", "zoe \u0301"]
    distinct_names = [" zoe", "zoe\t", "zøe", "strasse", "straße", "ﬁn", "fin"]
    source = write_tables(
        tmp_path,
        utilisateur=[(name, None) for name in colliding_names + distinct_names],
    )
    assert_rows_equal(
        quality.username_collisions(spark, source),
        [(n, "ZOÉ", 4, True) for n in colliding_names],
    )


def test_valid_and_orphan_votes_reconcile_with_source_table(
    spark, awkward_tables, tmp_path
):
    valid_votes = quality.live_votes(spark, awkward_tables, tmp_path).collect()
    orphan_votes = OutputFolder(spark, tmp_path).read("orphan_votes").collect()
    assert orphan_votes
    assert_rows_equal(valid_votes + orphan_votes, read_rows(awkward_tables, "liker"))
    assert_rows_equal(
        quality.live_votes(spark, [tmp_path, awkward_tables], tmp_path), valid_votes
    )


def test_repair_quarantines_conflicting_and_invalid_votes(spark, tmp_path):
    invalid_votes = [(1, None, 1), (1, "a", None), (1, "c", 2)]
    vote_rows = [(1, "a", -1), (1, "a", -1), (1, "b", 1), (1, "b", -1), *invalid_votes]
    quality.repair_votes(
        spark, write_tables(tmp_path / "in", liker=vote_rows), tmp_path / "out"
    )
    folder = OutputFolder(spark, tmp_path / "out")
    assert_rows_equal(folder.read("liker"), [(1, "a", -1)])
    assert_rows_equal(folder.read("conflicting_votes"), [(1, "b", 2)])
    assert_rows_equal(folder.read("unusable_votes"), invalid_votes)
