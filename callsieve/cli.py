"""Command-line interface: ``python -m callsieve JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from callsieve import plans, streaming
from callsieve.plans.run import Workspace, log
from callsieve.session import build_session
from callsieve.sources.files import MissingTableError
from callsieve.sources.formats import CSV, JSON, PARQUET
from callsieve.sources.versions import find_superseded_folders

Job = Callable[..., DataFrame]

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}


def find_jobs() -> dict[str, Job]:
    """Return the functions in ``plans`` and ``streaming`` that take ``(spark, data_dir, workspace)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:3] == [
                    "spark",
                    "data_dir",
                    "workspace",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def job_options(job: Job, overrides: Sequence[str] = ()) -> dict[str, Any]:
    """Return the job's keyword-only defaults with ``overrides`` applied, e.g. ``count=10`` or ``rule.min_calls=30``."""
    options = dict(job.__kwdefaults__ or {})
    for override in overrides:
        key, _, text = override.partition("=")
        name, _, field = key.partition(".")
        if name not in options or (field and not hasattr(options[name], field)):
            raise ValueError(
                f"{job.__name__} has no option {key!r}; its options are {options}"
            )
        if field:
            value = _parse_option_value(text, like=getattr(options[name], field))
            options[name] = dataclasses.replace(options[name], **{field: value})
        else:
            options[name] = _parse_option_value(text, like=options[name])
    return options


def main(argv: Sequence[str] | None = None) -> int:
    jobs, parser = find_jobs(), _build_parser()
    args = parser.parse_args(argv)
    if (args.reuse or args.superseded) and args.workspace is None:
        parser.error("--reuse and --superseded need a --workspace")
    if args.superseded:
        for folder in find_superseded_folders(_create_session(args), args.workspace):
            print(folder)
        return 0
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(
            f"there is no job {args.job!r}; run without arguments for the list"
        )
    if args.data is None:
        parser.error("--data is required to run a job")
    try:
        options = job_options(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    return _run(jobs[args.job], options, args)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )


def _run(job: Job, options: dict[str, Any], args: argparse.Namespace) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = _create_session(args)
    workspace = (
        Workspace(args.workspace, args.reuse)
        if args.workspace
        else Workspace.scratch(spark)
    )
    log.info("Running %s in workspace %s", args.job, workspace.folder)
    try:
        result = job(spark, args.data, workspace, **options)
    except MissingTableError as error:
        log.error("%s", error)
        return 1
    if args.output:
        _FORMATS[args.format].write(result, args.output)
    else:
        result.show(args.rows, truncate=40)
    return 0


def _parse_option_value(text: str, like: Any) -> Any:
    """Parse ``text`` as JSON and validate it against the type of ``like``. String options are returned unparsed."""
    if isinstance(like, str):
        return text
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        value = text
    is_number = isinstance(like, (int, float)) and isinstance(value, (int, float))
    is_list = (
        isinstance(like, tuple)
        and isinstance(value, list)
        and not any(map(dataclasses.is_dataclass, like))
    )
    if not (like is None or is_number or is_list):
        raise ValueError(f"{text!r} cannot stand in for {like!r}")
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callsieve", description="Find SIM-box fraud in call detail records."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list them all"
    )
    parser.add_argument(
        "--data", help="folder of the input tables, catalog:DATABASE or a JDBC url"
    )
    parser.add_argument(
        "--workspace",
        help="folder for stored tables, reports and models; by default a new one",
    )
    parser.add_argument(
        "--reuse", action="store_true", help="build on what the workspace already holds"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change a job option",
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, instead of showing it"
    )
    parser.add_argument(
        "--format", choices=_FORMATS, default="parquet", help="file format of --output"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the workspace's folders that are out of use",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser
