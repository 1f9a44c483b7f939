"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from forecourt.plans import (
    clustering,
    evaluation,
    explanation,
    exploration,
    imputation,
    ingestion,
    preparation,
    pricing,
    quality,
    refined,
    screening,
    segments,
    submission,
    tuning,
)
from forecourt.runtime import session_builder
from forecourt.sources.store import Store
from forecourt.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    exploration,
    quality,
    screening,
    preparation,
    imputation,
    refined,
    segments,
    clustering,
    pricing,
    explanation,
    tuning,
    evaluation,
    submission,
    streaming,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    jobs = discover_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.job not in jobs:
        parser.error(f"there is no job named {args.job}; see the command 'list'")
    job, options = jobs[args.job], dict(args.options)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := options.keys() - valid_options:
        parser.error(
            f"{args.job} has no option {sorted(unknown_options)}; it takes {valid_options}"
        )
    if "out_dir" in valid_options:
        options.setdefault("out_dir", args.output)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = session_builder(f"forecourt {args.job}").getOrCreate()
    result_df = job(spark, args.input, **options)
    if args.output:
        result_df = Store(spark, args.output).write(f"results/{args.job}", result_df)
    result_df.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Profile, prepare and price vehicle listings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("--input", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder for the result and for whatever else the job stores"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many rows of the result to print",
    )
    run_parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        dest="options",
        metavar="NAME=VALUE",
        help="a job option",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse a ``NAME=VALUE`` option, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
