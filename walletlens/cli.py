"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from walletlens.domain import LEDGERS, Ledger
from walletlens.plans import (
    benchmark,
    filings,
    financials,
    incremental,
    intake,
    layers,
    models,
    notes,
    portfolio,
    quality,
    questions,
    refresh,
    reports,
    serving,
    spend,
)
from walletlens.session import build_session
from walletlens.sources.inputs import Source
from walletlens.sources.schemas import MissingColumnsError
from walletlens.sources.splits import MalformedFileError
from walletlens.sources.store import Store
from walletlens.streaming import deliveries as delivery_streams
from walletlens.streaming import ledgers as ledger_streams
from walletlens.streaming import questions as question_streams
from walletlens.streaming.runner import Pace

_JOB_MODULES = (
    refresh,
    serving,
    incremental,
    intake,
    filings,
    quality,
    layers,
    spend,
    reports,
    financials,
    benchmark,
    models,
    portfolio,
    notes,
    questions,
    delivery_streams,
    ledger_streams,
    question_streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _ledger(name: str) -> Ledger:
    ledgers_by_name = {ledger.name: ledger for ledger in LEDGERS}
    if name not in ledgers_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(ledgers_by_name)}")
    return ledgers_by_name[name]


# ``add_argument`` keyword arguments by parameter type annotation; other types are parsed as a single string.
_ARGPARSE_OPTIONS = {
    Source: {"nargs": "+", "metavar": "FOLDER"},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "+"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Ledger: {"type": _ledger},
}


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="walletlens", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.annotation is Pace:
                subparser.add_argument(
                    "--files-per-batch",
                    type=int,
                    default=parameter.default.files_per_batch,
                )
                subparser.add_argument(
                    "--interval",
                    help="keep running with a batch this often, such as '1 minute'",
                )
            else:
                required = parameter.default is inspect.Parameter.empty
                flag = f"--{parameter.name.replace('_', '-')}"
                argparse_kwargs = _ARGPARSE_OPTIONS.get(parameter.annotation, {})
                subparser.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **argparse_kwargs,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the job's whole result there as a table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, not via spark-submit",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job selected on the command line, optionally save its result, and print the first rows."""
    parser = _build_parser(modules)
    options = vars(parser.parse_args(argv))
    job, save_dir, show_rows, cores = (
        options.pop(name) for name in ("job", "save", "show", "local")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("walletlens").setLevel(logging.INFO)
    spark = build_session(cores)
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, MalformedFileError, MissingColumnsError) as error:
        parser.exit(1, f"walletlens: {error}\n")
    if save_dir:
        result_df = Store(spark, save_dir).replace(job.__name__, result_df)
    if show_rows:
        result_df.show(show_rows, truncate=40)
