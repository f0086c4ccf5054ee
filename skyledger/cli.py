"""Load, maintain and analyse weather forecasts and observations with Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalogue import discover_jobs
from skyledger.collection.hourly import catch_up
from skyledger.ingest.locations import CITIES, get_latest_settings
from skyledger.session import build_session
from skyledger.sources.landing import (
    intact_files,
    read_landed,
    read_settings_files,
    stream_landed,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.collection import collection_writer
from skyledger.streaming.sink import run_available_now

_JOB_OPTIONS = ("out_dir", "as_of", "holdout_start", "timesteps", "url")


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store_locations(warehouse: Warehouse, path: str) -> DataFrame:
    """Publish and return the latest city settings. Reports expect them alongside the weather tables."""
    cities = get_latest_settings(read_settings_files(warehouse.spark, path))
    if cities.isEmpty():
        raise SystemExit(f"No city settings could be read from {path}.")
    return warehouse.publish(CITIES, cities)


def _cmd_list(args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a built-in job on a dataset directory."""
    job = discover_jobs()[args.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := sorted(
        options.keys() - inspect.signature(job).parameters
    ):
        raise SystemExit(f"{args.job} does not take: {', '.join(unsupported_options)}")
    result = job(_get_or_create_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _cmd_collect(args: argparse.Namespace) -> None:
    """Run the hourly job over the files that have landed since it last ran."""
    spark = _get_or_create_session()
    warehouse = Warehouse(
        spark, args.warehouse, timedelta(hours=args.grace_hours if args.every else 0)
    )
    writer = collection_writer(
        stream_landed(spark, args.landing, files_per_batch=args.files_per_batch),
        warehouse,
        _store_locations(warehouse, args.settings),
        clock=lambda: args.as_of or datetime.now(UTC).replace(tzinfo=None),
        overwrite_rain=not args.keep_daily_rain,
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _cmd_catch_up(args: argparse.Namespace) -> None:
    """Backfill missed runs as if each had been processed on schedule."""
    warehouse = Warehouse(_get_or_create_session(), args.warehouse)
    responses = read_landed(warehouse.spark, args.landing)
    cities = _store_locations(warehouse, args.settings)
    if args.since:
        responses = responses.filter(responses["run_date"] >= args.since)
    with intact_files(warehouse, responses) as intact_responses:
        catch_up(
            warehouse, intact_responses, cities, overwrite_rain=not args.keep_daily_rain
        )


def _cmd_obsolete(args: argparse.Namespace) -> None:
    """Print the warehouse paths that are no longer referenced by any table."""
    for path in Warehouse(_get_or_create_session(), args.warehouse).obsolete_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _cmd_list)

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "data_dir", help="folder with one Parquet table per input, or a warehouse"
    )
    run_parser.add_argument(
        "--save",
        help="new folder for the whole result; without it the first rows are shown",
    )
    run_parser.add_argument("--out-dir", help="where the job keeps its tables")
    run_parser.add_argument(
        "--as-of", type=_parse_utc_timestamp, help="the time to run as of, in ISO 8601"
    )
    run_parser.add_argument(
        "--holdout-start",
        type=date.fromisoformat,
        help="first day that models may not learn from",
    )
    run_parser.add_argument("--timesteps", nargs="+", help="forecast feeds to plan")
    run_parser.add_argument("--url", help="JDBC address to deliver to")

    collect_parser = add_command("collect", _cmd_collect)
    catch_up_parser = add_command("catch-up", _cmd_catch_up)
    for ingest_parser in (collect_parser, catch_up_parser):
        ingest_parser.add_argument("landing", help="folder of responses as JSON lines")
        ingest_parser.add_argument(
            "settings", help="city-keyed JSON settings file, or a folder of them"
        )
        ingest_parser.add_argument("warehouse", help="folder of the weather tables")
        ingest_parser.add_argument(
            "--keep-daily-rain",
            action="store_true",
            help="skip the overwrite in hour 01",
        )
    collect_parser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        help="the time to run as of; by default, now",
    )
    collect_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )
    collect_parser.add_argument(
        "--grace-hours",
        type=float,
        default=6,
        help="with --every, how long replaced files stay",
    )
    collect_parser.add_argument(
        "--files-per-batch", type=int, help="commit after at most this many files"
    )
    catch_up_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first run date to read; by default, all",
    )

    add_command("obsolete", _cmd_obsolete).add_argument(
        "warehouse", help="folder of the weather tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.action(args)
