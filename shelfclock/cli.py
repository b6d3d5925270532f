"""Command-line interface to list jobs, run a job, or run SQL against the tables."""

import argparse
import inspect
import json
from collections.abc import Iterator, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shelfclock.jobs import AREAS, all_jobs, jobs_of
from shelfclock.schema import ORDERS
from shelfclock.session import build_session
from shelfclock.sources.csv_files import write_csv
from shelfclock.sources.dataset import Dataset
from shelfclock.sources.sql_scripts import run_script


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("".join(_format_job_list()), end="")
    elif args.command == "sql":
        _run_sql_script(args)
    else:
        _run_job(parser, args)


def _run_sql_script(args: argparse.Namespace) -> None:
    """Run a SQL script and output each result. Multiple results go to numbered subfolders."""
    script = args.file.read_text(encoding="utf-8-sig")
    data = Dataset(_create_session(args), args.data)
    results = [
        result
        for result in run_script(data, script, {"orders": ORDERS})
        if result.columns
    ]
    for result in results:
        subfolder = f"/statement_{result.number}" if len(results) > 1 else ""
        _output_result(result.rows(), args, subfolder)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    """Run the requested job and output its result.

    Dataclass options take a JSON object of field overrides; DataFrame options take a Parquet path.
    """
    job = all_jobs().get(args.job) or parser.error(f"no job is called {args.job}")
    options = dict(args.options)
    signature = inspect.signature(job)
    try:
        signature.bind(None, args.data, **options)
        for name, value in options.items():
            if is_dataclass(default := signature.parameters[name].default):
                options[name] = replace(default, **value)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    spark = _create_session(args)
    for name, value in options.items():
        if DataFrame in get_args(signature.parameters[name].annotation):
            options[name] = spark.read.parquet(value)
    _output_result(job(spark, args.data, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfclock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose and options")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--set",
        dest="options",
        metavar="NAME=VALUE",
        type=_parse_option,
        action="append",
        default=[],
        help="an option of the job: k=50, formula='{\"rain_minutes\": 6}', or a table's path",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="run a file of SQL statements over the stored tables"
    )
    sql_parser.add_argument("file", type=Path)
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "data",
            help="a folder of tables, bucketed:<folder>, catalog:<database> or a JDBC URL",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            metavar="NAME=VALUE",
            type=_parse_option,
            action="append",
            default=[],
            help="a Spark setting, which overrides the library's defaults",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --save"
        )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _format_job_list() -> Iterator[str]:
    for area in AREAS:
        yield f"{area}\n"
        for name, job in jobs_of(area).items():
            _, _, *options = inspect.signature(job).parameters
            yield f"  {name}" + "".join(f" [{option}]" for option in options) + "\n"
            yield f"      {inspect.getdoc(job).splitlines()[0]}\n"


def _output_result(
    result: DataFrame, args: argparse.Namespace, subfolder: str = ""
) -> None:
    if not args.save:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.save + subfolder, mode="errorifexists")
    else:
        result.write.parquet(args.save + subfolder)
