"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import get_args

from tallywright.catalog import get_jobs
from tallywright.session import build_session
from tallywright.sources.books import OperationalStore
from tallywright.sources.tables import Tables
from tallywright.warehouse.star import Star, StoredStar


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallywright", description="Books, warehouse and reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and takes"
    )
    describe_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_parser.add_argument("source", help="folder of the operational tables")
    run_parser.add_argument(
        "--store", help="folder in which jobs keep their tables from run to run"
    )
    run_parser.add_argument(
        "--from-marts",
        action="store_true",
        help="read the marts built in the store, not the source",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job argument, JSON or text",
    )
    run_parser.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = get_jobs()[args.job]
    _, source_parameter, *parameters = inspect.signature(job).parameters.values()
    if args.command == "describe":
        print(inspect.getdoc(job), end="\n\n")
        for parameter in parameters:
            print(f"  {parameter.name} = {parameter.default}")
        return

    parameter_names = {parameter.name for parameter in parameters}
    job_kwargs = dict(args.set)
    if unknown_names := set(job_kwargs) - parameter_names:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown_names))}")
    source_types = get_args(source_parameter.annotation)
    if args.from_marts and not (args.store and Star in source_types):
        parser.error("--from-marts needs --store, and a job that reads marts")
    if args.store and "store_dir" in parameter_names:
        job_kwargs["store_dir"] = args.store

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallywright").setLevel(logging.INFO)
    spark = build_session(args.job)
    if args.from_marts:
        source = StoredStar(spark, args.store)
    elif args.store and Tables in source_types:
        source = OperationalStore(spark, args.source, args.store)
    else:
        source = args.source

    result = job(spark, source, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
