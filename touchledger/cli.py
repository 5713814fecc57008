"""The CLI: ``touchledger JOB DATA_DIR [options]``. Each job parameter is exposed as an option of the same name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from touchledger.jobs import JOBS
from touchledger.models.lineage import Models
from touchledger.plans.load import read_new_deliveries
from touchledger.quality.schema_tests import ValidationError
from touchledger.session import build_session
from touchledger.sources.store import Store
from touchledger.streaming.runner import Pace

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "warehouse": "the folder of the published tables; without it the run is a trial that keeps nothing",
    "store_dir": "the folder of the job's tables and progress; without it the run is a trial that keeps nothing",
    "run_id": "a name for the build, under which a restart keeps the tables that are finished",
    "strict": "end with exit status 1 if the check fails",
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after the Spark session and input source, with resolved type hints."""
    type_hints = get_type_hints(job)
    return [
        option.replace(annotation=type_hints[name])
        for name, option in inspect.signature(job).parameters.items()
    ][2:]


def _get_argument_type(annotation: Any) -> type:
    return annotation if annotation in (int, float) else str


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    common_kwargs = {
        "default": option.default,
        "help": _OPTION_HELP.get(option.name, "default: %(default)s"),
    }
    if option.annotation is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="take at most so many new files into a batch",
        )
        parser.add_argument(
            "--every",
            help="keep running, with a batch at an interval such as '1 minute'",
        )
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true", **common_kwargs)
    elif get_origin(option.annotation) is Sequence:
        parser.add_argument(
            flag,
            nargs="+",
            type=_get_argument_type(*get_args(option.annotation)),
            **common_kwargs,
        )
    else:
        parser.add_argument(
            flag, type=_get_argument_type(option.annotation), **common_kwargs
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job, csv=False, built=None)
    parser.add_argument(
        "data_dir", help="the folder with one <table>.parquet for each input table"
    )
    if "csv" in job.__name__:
        parser.add_argument(
            "--csv",
            action="store_true",
            help="read data_dir as delivered files <table>/*.csv",
        )
    elif "source" in inspect.signature(job).parameters:
        parser.add_argument(
            "--built",
            metavar="DIR",
            help="reuse the journey table and marts stored there",
        )
    for option in _get_job_options(job):
        _add_option(parser, option)
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the result to a new folder instead of showing its head",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of the output",
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        "touchledger", description="Multi-touch marketing attribution on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser.parse_args(argv)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Models | str:
    if args.csv:
        return read_new_deliveries(spark, args.data_dir, args.warehouse)
    if args.built:
        return Models.from_folder(spark, args.data_dir).using(Store(spark, args.built))
    return args.data_dir


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job and return the exit code: 1 if a strict check fails, otherwise 0."""
    options = {
        option.name: (
            Pace(args.files_per_batch, args.every)
            if option.annotation is Pace
            else getattr(args, option.name)
        )
        for option in _get_job_options(args.job)
    }
    try:
        result = args.job(spark, _resolve_source(spark, args), **options)
    except ValidationError as exc:
        log.error("%s", exc)
        return 1
    if args.output:
        result.write.options(header=True, escape='"').save(args.output, args.format)
    else:
        result.show(truncate=40)
    return 0


def main() -> int:
    """Run the CLI in its own Spark session. ``spark-submit`` determines the master and deploy mode."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, args)
