"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tallypress.plans import (
    changes,
    database,
    decoding,
    engagement,
    estimates,
    feeds,
    history,
    learning,
    logins,
    network,
    quality,
    recovery,
    screening,
    streams,
    traffic,
    votes,
)
from tallypress.sources.database import Database
from tallypress.sources.outputs import OutputFolder
from tallypress.support.scratch import scratch_scope
from tallypress.support.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    feeds,
    votes,
    screening,
    changes,
    history,
    recovery,
    decoding,
    logins,
    quality,
    database,
    engagement,
    traffic,
    network,
    estimates,
    learning,
    streams,
)


def discover_jobs() -> Jobs:
    """Return the job modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and typing.get_type_hints(function)["return"] is DataFrame
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallypress", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.split("\n")[0], description=job_doc
        )
        subparser.add_argument(
            "--output", required=True, help="folder to publish tables to"
        )
        subparser.add_argument(
            "--show", type=int, default=0, help="print this many result rows"
        )
        hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output"):
                _add_option(subparser, parameter, hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the selected job from ``offered``, which defaults to :func:`discover_jobs`."""
    offered = offered or discover_jobs()
    arguments = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallypress").setLevel(logging.INFO)
    name = arguments["job"]
    output = arguments["output"]
    job = offered[name]
    spark = arguments["spark"] = build_session(f"tallypress {name}")
    if "database" in arguments:
        arguments["database"] = Database(spark, **arguments["database"])

    parameters = inspect.signature(job).parameters
    with scratch_scope():
        result_df = job(**{key: arguments[key] for key in parameters})
        folder = OutputFolder(spark, output)
        # Jobs with an output parameter publish their own tables.
        if "output" not in parameters:
            folder.commit({name: result_df})
            result_df = folder.read(name)
        if arguments["show"]:
            result_df.show(arguments["show"])
    report = {
        "tables": {table: folder.table_paths(table) for table in folder},
        "facts": folder.facts,
        "superseded": folder.superseded_paths(),
    }
    print(json.dumps(report, indent=2))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, hint
) -> None:
    """Add the CLI option for a job parameter.

    Secrets are read from files to keep them out of process lists and shell history.
    """
    if parameter.name == "source":
        subparser.add_argument(
            "--source",
            required=True,
            action="append",
            help="folder of input tables; repeatable",
        )
    elif parameter.name == "signing_key":
        subparser.add_argument(
            "--signing-key-file",
            dest="signing_key",
            required=True,
            type=lambda path: _read_file(path).rstrip("\r\n"),
            metavar="FILE",
            help="file that holds the key with which tokens are signed",
        )
    elif parameter.name == "database":
        subparser.add_argument(
            "--database-file",
            dest="database",
            required=True,
            type=lambda path: json.loads(_read_file(path)),
            metavar="FILE",
            help='JSON file with "url", "properties" and optionally "connections"',
        )
    else:
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=next(iter(typing.get_args(hint)), hint),
            required=required,
            default=None if required else parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def _read_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
