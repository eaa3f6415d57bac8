"""Command-line interface for running jobs on CSV files and named queries on tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from meterline.jobs.archive import TripArchive
from meterline.jobs.duration import run_duration_job
from meterline.jobs.exploration import explore_durations, explore_fares
from meterline.jobs.fare import run_fare_job
from meterline.jobs.inspection import month_drift, query_files
from meterline.jobs.quality import validate_files
from meterline.jobs.quoting import quote_rides, train_quote_models
from meterline.jobs.scoring import score_durations, score_fares
from meterline.models.quotes import QuoteModel
from meterline.plans import (
    charts,
    duration_models,
    fare_models,
    files,
    preparation,
    profiles,
    samples,
    zones,
)
from meterline.session import build_session
from meterline.sources.stored import save_table
from meterline.sources.trip_files import CsvOptions, Header, Types

# Jobs that read CSV files and write to an output directory.
JOBS = {
    "duration": run_duration_job,
    "fare": run_fare_job,
    "score-durations": score_durations,
    "score-fares": score_fares,
    "explore-durations": explore_durations,
    "explore-fares": explore_fares,
    "validate": validate_files,
}
# Jobs that read CSV files and return a single table.
REPORTS = {"sql": query_files, "drift": month_drift}

_TOPICS = (
    files,
    preparation,
    profiles,
    charts,
    samples,
    zones,
    duration_models,
    fare_models,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _TOPICS
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _call_with_args(func: Callable, given: argparse.Namespace):
    """Call ``func`` with the parsed CLI arguments that match its parameter names."""
    arg_values = dict(vars(given))
    if "sep" in given:
        arg_values["options"] = CsvOptions(given.sep, given.header, given.types)
    parameters = inspect.signature(func).parameters
    return func(**{name: arg_values[name] for name in parameters if name in arg_values})


def _run_job(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return _call_with_args(JOBS[given.command], given)["summary"]


def _run_report(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return save_table(_call_with_args(REPORTS[given.command], given), given.folder)


def _run_load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    archive = TripArchive(spark, given.folder)
    archive.load(given.uploads, given.pattern)
    return archive.files().groupBy("status").count()


def _run_train_quotes(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    train_quote_models(spark.read.parquet(given.trips), given.model_dir)
    return QuoteModel.load(given.model_dir).models["fare"].coefficients(spark)


def _run_quote(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return quote_rides(
        spark.read.parquet(given.rides), given.model_dir, given.output_dir
    )


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    result_df = QUERIES[given.name](spark, given.data_dir)
    return save_table(result_df, given.output) if given.output else result_df


def _get_help_text(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _add_file_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the CLI arguments that the job's signature supports, using the job's defaults."""
    parameters = inspect.signature(job).parameters
    subparser.add_argument("uploads", metavar="csv_dir", help="searched at any depth")
    subparser.add_argument("folder", metavar="output_dir")
    if "model_folder" in parameters:
        subparser.add_argument(
            "--models", dest="model_folder", required=True, help="a flow's output"
        )
    if "statement" in parameters:
        subparser.add_argument(
            "--statement", required=True, help="SQL over the view yellow_taxi"
        )
    for name in ("pattern", "base_month"):
        if name in parameters:
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=parameters[name].default, help="default: %(default)s"
            )
    if "options" in parameters:
        subparser.add_argument(
            "--sep", default=CsvOptions.sep, help="the field separator"
        )
        subparser.add_argument(
            "--header", choices=get_args(Header), default=CsvOptions.header
        )
        subparser.add_argument(
            "--types", choices=get_args(Types), default=CsvOptions.types
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    csv_commands = (
        (JOBS, _run_job),
        (REPORTS, _run_report),
        ({"load": TripArchive.load}, _run_load),
    )
    for jobs, handler in csv_commands:
        for name, job in jobs.items():
            subparser = subparsers.add_parser(name, help=_get_help_text(job))
            _add_file_arguments(subparser, job)
            subparser.set_defaults(run=handler)

    subparser = subparsers.add_parser(
        "train-quotes", help=_get_help_text(train_quote_models)
    )
    subparser.add_argument("trips", help="a Parquet table with the 19 trip fields")
    subparser.add_argument("model_dir")
    subparser.set_defaults(run=_run_train_quotes)

    subparser = subparsers.add_parser("quote", help=_get_help_text(quote_rides))
    subparser.add_argument("rides", help="a Parquet table of ride requests")
    subparser.add_argument("output_dir")
    subparser.add_argument(
        "--models", dest="model_dir", required=True, help="from train-quotes"
    )
    subparser.set_defaults(run=_run_quote)

    subparser = subparsers.add_parser(
        "query",
        help="Run a named query.",
        epilog="\n".join(
            f"{name}\n    {_get_help_text(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "data_dir", help="holds yellow_trips.parquet and the other tables"
    )
    subparser.add_argument("--output", help="a new folder for the whole result")
    subparser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.run(spark, args).show(50, truncate=60)
