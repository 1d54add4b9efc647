"""Run any job from the command line: `python -m candor JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame

from candor.operators.classifier import Settings
from candor.plans import (
    audits,
    bronze,
    corpus,
    experiments,
    features,
    moderation,
    quality,
    text,
    training,
    vocabulary,
)
from candor.session import build_session
from candor.streaming import moderation as stream_moderation
from candor.streaming import tables as stream_tables

_BATCH_JOB_MODULES = (
    corpus,
    bronze,
    audits,
    text,
    vocabulary,
    features,
    training,
    experiments,
    moderation,
    quality,
)

JobRegistry = Mapping[str, Callable[..., DataFrame]]

JOBS: JobRegistry = {
    name: getattr(module, name)
    for module in (*_BATCH_JOB_MODULES, stream_tables, stream_moderation)
    for name in module.__all__
}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add CLI options for a job parameter whose default is None, a scalar, a tuple of ints or `Settings`."""
    flag = f"--{name.replace('_', '-')}"
    if default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    elif isinstance(default, str | int | float):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, tuple) and isinstance(default[0], int):
        parser.add_argument(
            flag, type=int, nargs="+", default=default, help="default: %(default)s"
        )
    elif isinstance(default, Settings):
        for setting, value in asdict(default).items():
            _add_option(parser, setting, value)


def build_parser(
    jobs: JobRegistry = JOBS, program: str = "candor"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; default: show the first rows",
        )
        job_parser.add_argument(
            "--local-cores", type=int, help="run on this machine, with so many cores"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(job_parser, parameter.name, parameter.default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS, program: str = "candor"
) -> None:
    args = vars(build_parser(jobs, program).parse_args(argv))
    name, output, local_cores = (
        args.pop(key) for key in ("job", "output", "local_cores")
    )
    if "settings" in inspect.signature(jobs[name]).parameters:
        args["settings"] = Settings(
            **{field.name: args.pop(field.name) for field in fields(Settings)}
        )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("candor").setLevel(logging.INFO)

    result = jobs[name](build_session(f"{program} {name}", local_cores), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
