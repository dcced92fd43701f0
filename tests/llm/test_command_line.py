"""Tests for the corpus job CLI, including runs on executors without the package installed."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from tallypress import cli
from tallypress.llm.__main__ import JOBS


def test_help_lists_all_jobs():
    help_text = cli.build_parser(JOBS).format_help()
    assert all(name in help_text for name in JOBS)


def test_job_runs_when_package_is_only_on_driver(sample_tables, tmp_path):
    script = (
        f"import runpy, sys; sys.path.insert(0, {str(Path(cli.__file__).parents[1])!r}); "
        "runpy.run_module('tallypress.llm', run_name='__main__')"
    )
    job_args = [
        "document_lengths",
        "--source",
        sample_tables,
        "--output",
        tmp_path / "out",
    ]
    submit_args = (
        f"--master local[2] --conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    )
    report = subprocess.check_output(
        [sys.executable, "-c", script, *job_args, "--cache", tmp_path / "cache"],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args},
        timeout=300,
    )
    [output_path] = json.loads(report)["tables"]["document_lengths"]
    texts = pq.read_table(f"{sample_tables}/documents.parquet")["text"]
    assert len(pq.read_table(output_path)) == len(texts)
    assert len(pq.read_table(tmp_path / "cache")) == len(texts.unique())
