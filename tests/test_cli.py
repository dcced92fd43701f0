"""Tests for the command-line interface."""

import json

import pytest

from tallypress import cli
from tallypress.plans import decoding_sql, feeds_sql
from tallypress.plans.sample_logs import SAMPLE_KEY
from tests.helpers import assert_matches_sql


@pytest.fixture
def run(spark, awkward_tables, tmp_path, capsys, monkeypatch):
    """Return a function that runs a job and reads the tables it reports as plain Parquet."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(*args):
        cli.main([*args, "--source", awkward_tables, "--output", str(tmp_path / "out")])
        tables = json.loads(capsys.readouterr().out)["tables"]
        return {name: spark.read.parquet(*paths) for name, paths in tables.items()}

    return run_job


def test_published_result_is_not_written_twice(run, awkward_tables, tmp_path):
    tables = run("moderator_feed")
    assert_matches_sql(
        tables["moderator_feed"], feeds_sql.MODERATOR_FEED, awkward_tables
    )
    assert len(list((tmp_path / "out").rglob("_SUCCESS"))) == 1


def test_reads_signing_key_from_file(run, awkward_tables, tmp_path):
    (tmp_path / "key").write_text(SAMPLE_KEY + "\n")
    tables = run("audit_tokens", "--signing-key-file", str(tmp_path / "key"))
    assert_matches_sql(
        tables["audit_tokens"], decoding_sql.TOKEN_VERDICTS, awkward_tables
    )


def test_exposes_job_parameters_as_options(run):
    ranking_df = run("top_articles_by_month", "--size", "2")["top_articles_by_month"]
    assert {row.place for row in ranking_df.collect()} == {1, 2}


@pytest.mark.parametrize("job", ["audit_tokens"])
def test_secrets_have_no_default(run, job):
    with pytest.raises(SystemExit):
        run(job)


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )
