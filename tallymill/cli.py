"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.text import NULL_MARKERS
from tallymill.operators.constraints import ConstraintError
from tallymill.plans.census.job import run_census_report
from tallymill.plans.distribution.profile import BENCHMARK, profile_numeric_text
from tallymill.plans.dormitory.job import run_dormitory_database_job, run_dormitory_job
from tallymill.plans.dormitory.load import NAMESPACE
from tallymill.plans.logs.job import run_alert_job
from tallymill.plans.logs.records import LOG_COLUMNS
from tallymill.plans.logs.rules import AlertSettings
from tallymill.plans.logs.storage import outcome_summary
from tallymill.plans.rentals.job import run_rental_reports
from tallymill.plans.rentals.tables import EXTRACT_TABLES, NORMALIZED_TABLES
from tallymill.plans.reviews.cleaning import TIME_COLUMN
from tallymill.plans.reviews.job import ReviewJob
from tallymill.session import build_session
from tallymill.sources.gate import SourceError
from tallymill.sources.jdbc import Database
from tallymill.sources.json_files import DocumentCollection
from tallymill.sources.reports import FORMATS
from tallymill.streaming.alerts import AlertStream, LiveAlerts, read_log_stream
from tallymill.streaming.quarantine import QuarantiningIngest, read_line_stream

logger = logging.getLogger(__name__)

# Maps JDBC properties to environment variables, which keeps credentials off the command line.
CREDENTIAL_VARIABLES = {
    "user": "TALLYMILL_DB_USER",
    "password": "TALLYMILL_DB_PASSWORD",
}

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _build_database(url: str) -> Database:
    env_vars = CREDENTIAL_VARIABLES.items()
    return Database(
        url, {key: os.environ[name] for key, name in env_vars if name in os.environ}
    )


def _build_alert_settings(args: argparse.Namespace) -> AlertSettings:
    return AlertSettings(
        time_column=args.time_column,
        error_level=args.error_level,
        threshold=args.threshold,
        window=timedelta(seconds=args.window_seconds),
        attribute=args.attribute,
        attribute_window=timedelta(seconds=args.attribute_window_seconds),
    )


def _read_log_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_log_stream(spark, args.inbox, multiline=not args.single_line)


def _run_alerts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the error rules to CSV log files and append to the alert log."""
    settings = _build_alert_settings(args)
    multiline = not args.single_line
    alerts = run_alert_job(spark, args.log, args.alert_log, settings, multiline)
    return alerts.groupBy("rule_name").count()


def _run_alert_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the error rules to the log files that arrived since the last run."""
    job = AlertStream(spark, args.state, _build_alert_settings(args))
    job.catch_up(_read_log_stream(spark, args))
    return job.flush().groupBy("rule_name").count()


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow a folder of log files and write each alert when its window closes."""
    job = LiveAlerts(spark, args.state, _build_alert_settings(args), args.wait)
    for progress in job.follow(_read_log_stream(spark, args), args.every):
        logger.info("Batch %d read %d rows.", progress.batchId, progress.numInputRows)
    return spark.read.text(job.alert_log).groupBy().count()


def _run_store_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store new log files whose records are single lines, and quarantine the broken lines."""
    job = QuarantiningIngest(spark, args.state, LOG_COLUMNS)
    job.catch_up(read_line_stream(spark, args.inbox))
    return outcome_summary(job.outcomes())


def _run_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a review CSV, replace the document collection and write three reports."""
    collection = DocumentCollection(f"{args.target}/documents")
    report_dir = f"{args.target}/reports"
    settings = args.time_column, args.missing_words
    return ReviewJob(args.source, args.staging, collection, report_dir, *settings).run(
        spark
    )


def _run_dormitory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and store room and student JSON files, and export four reports."""
    inputs = args.students, args.rooms, args.format, args.report_dir
    if args.url:
        database = _build_database(args.url)
        report_df = run_dormitory_database_job(
            spark, *inputs, database, args.namespace, args.as_of
        )
    else:
        report_df = run_dormitory_job(
            spark, *inputs, args.namespace, args.location, args.as_of
        )
    return report_df.groupBy("section").count()


def _run_rentals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the rental tables from a JDBC URL or a Parquet folder and write the seven reports."""
    tables = NORMALIZED_TABLES if args.normalized else EXTRACT_TABLES
    source = (
        _build_database(args.source) if args.source.startswith("jdbc:") else args.source
    )
    return run_rental_reports(spark, source, args.output_dir, tables)


def _run_census(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer the standard questions on a census CSV."""
    return run_census_report(spark, args.source, args.output_dir)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show where a benchmark lies in a sample of comma-separated numbers."""
    return profile_numeric_text(spark, args.source, args.benchmark, args.long_lines)


def _add_alert_options(subparser: argparse.ArgumentParser) -> None:
    defaults = AlertSettings()
    subparser.add_argument("--time-column", default=defaults.time_column)
    subparser.add_argument("--error-level", default=defaults.error_level)
    subparser.add_argument("--threshold", type=int, default=defaults.threshold)
    subparser.add_argument(
        "--window-seconds", type=int, default=defaults.window.seconds
    )
    subparser.add_argument("--attribute", default=defaults.attribute)
    subparser.add_argument(
        "--attribute-window-seconds",
        type=int,
        default=defaults.attribute_window.seconds,
    )
    subparser.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break: split large files",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    _add_alert_options(add_command("alerts", _run_alerts, "log", "alert_log"))

    _add_alert_options(add_command("alert-stream", _run_alert_stream, "inbox", "state"))

    add_command("store-log", _run_store_log, "inbox", "state")

    watch = add_command("watch", _run_watch, "inbox", "state")
    watch.add_argument(
        "--wait", default="10 minutes", help="how long a window takes late rows"
    )
    watch.add_argument("--every", help="keep running, with a batch at this interval")
    _add_alert_options(watch)

    reviews = add_command("reviews", _run_reviews, "source", "staging", "target")
    reviews.add_argument("--time-column", default=TIME_COLUMN)
    reviews.add_argument(
        "--missing-words",
        nargs="*",
        default=NULL_MARKERS,
        help="texts that stand for no value",
    )

    dormitory = add_command("dormitory", _run_dormitory, "students", "rooms")
    dormitory.add_argument("format", choices=FORMATS)
    dormitory.add_argument("report_dir")
    dormitory.add_argument("--namespace", default=NAMESPACE)
    storage = dormitory.add_mutually_exclusive_group()
    storage.add_argument("--location", help="where a new namespace keeps its tables")
    storage.add_argument(
        "--url", help="keep the tables in this JDBC database, all or nothing"
    )
    dormitory.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time for ages"
    )

    rentals = add_command("rentals", _run_rentals, "source", "output_dir")
    rentals.add_argument(
        "--normalized", action="store_true", help="the eleven-table layout"
    )

    add_command("census", _run_census, "source", "output_dir")

    profile = add_command("profile", _run_profile, "source")
    profile.add_argument("--benchmark", type=float, default=BENCHMARK)
    profile.add_argument(
        "--long-lines", action="store_true", help="split files at commas"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job, print its summary and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        args.job(spark or build_session(), args).show(truncate=False)
    except (SourceError, ConstraintError) as error:
        logger.error("Halted: %s", error)
        return 1
    return 0
