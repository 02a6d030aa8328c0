"""Command-line interface: `python -m waymark list | run | refresh | check | publish | compact | unused`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime

from waymark import schemas
from waymark.jobs import GROUPS, JOBS, discover_jobs
from waymark.operators.checks import BadData
from waymark.plans import compaction, publish, quality
from waymark.plans.end_to_end import run_pipeline
from waymark.plans.ingestion import LiveFeeds
from waymark.plans.strictness import extract_bad_data_errors
from waymark.runtime import ConcurrentStepsError, build_session
from waymark.sources import http
from waymark.sources.jdbc import Database
from waymark.sources.tables import Lake
from waymark.streaming.runner import StreamOptions

PLACES_KEY_ENV_VAR = "WAYMARK_PLACES_KEY"
WAREHOUSE_URL_ENV_VAR = "WAYMARK_WAREHOUSE_URL"


def _list_jobs(arguments: argparse.Namespace) -> None:
    for group, modules in GROUPS.items():
        print(group)
        for name, job in discover_jobs(*modules).items():
            print(f"  {name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    available_kwargs = {
        "output": arguments.lake,
        "run_time": arguments.run_time,
        "strict": arguments.strict,
        "options": StreamOptions(arguments.interval, arguments.files_per_batch),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    if arguments.strict and "strict" not in job_kwargs:
        raise SystemExit(f"{arguments.job} has no strict form")
    result = job(build_session(arguments.master), arguments.inputs, **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _refresh(arguments: argparse.Namespace) -> None:
    services = {
        "weather": http.forecast_service(arguments.forecast_url),
        "landmarks": http.place_service(
            arguments.places_url, os.environ.get(PLACES_KEY_ENV_VAR)
        ),
    }
    lake = Lake(build_session(arguments.master), arguments.lake)
    locations = lake.spark.read.schema(schemas.to_ddl(schemas.LOCATIONS)).parquet(
        arguments.locations
    )
    export_paths = {
        "restaurants": arguments.restaurants_csv,
        "hotels": arguments.hotels_csv,
    }
    run_pipeline(
        lake,
        LiveFeeds(locations, services, export_paths),
        arguments.run_time,
        arguments.strict,
    )
    lake.table(*quality.QUALITY_REPORT).read().orderBy(
        "passed", "model", "check_name"
    ).show(100, truncate=False)


def _check(arguments: argparse.Namespace) -> None:
    lake = Lake(build_session(arguments.master), arguments.lake)
    models = quality.read_stored_models(lake)
    quality.find_key_violations(models).show(100, truncate=False)
    quality.write_quality_report(lake, models, arguments.strict).orderBy(
        "passed", "model"
    ).show(100, truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    if not (url := os.environ.get(WAREHOUSE_URL_ENV_VAR)):
        raise SystemExit(f"Set {WAREHOUSE_URL_ENV_VAR} to the warehouse's JDBC URL")
    sources = publish.operational_tables(
        Lake(build_session(arguments.master), arguments.lake)
    )
    publish.publish_to_database(
        Database(url, connections=arguments.connections), sources
    ).show(100, truncate=False)


def _compact(arguments: argparse.Namespace) -> None:
    lake = Lake(build_session(arguments.master), arguments.lake)
    compaction.compact_logs(lake, arguments.run_time, arguments.file_mb * 2**20).show(
        100
    )


def _list_unused(arguments: argparse.Namespace) -> None:
    for table in Lake(build_session(arguments.master), arguments.lake).tables():
        for path in [*table.unused_folders(), *table.unused_versions()]:
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waymark", description="Travel-destination data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job on an input folder")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--inputs", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--lake",
        help="where a job that stores tables keeps them (default: a new scratch folder)",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--interval",
        help="streams: keep running at this interval, such as '20 minutes'",
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in one micro-batch"
    )

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="fetch the live feeds and carry them through to the checked mart",
    )
    refresh_parser.set_defaults(command=_refresh)
    refresh_parser.add_argument(
        "--locations", required=True, help="Parquet data with city, lat and lon"
    )
    refresh_parser.add_argument(
        "--forecast-url", required=True, help="endpoint of the forecast service"
    )
    refresh_parser.add_argument(
        "--places-url",
        required=True,
        help=f"endpoint of the place search; key in ${PLACES_KEY_ENV_VAR}",
    )
    refresh_parser.add_argument(
        "--restaurants-csv",
        required=True,
        help="file, folder or pattern of the restaurant export",
    )
    refresh_parser.add_argument(
        "--hotels-csv",
        required=True,
        help="file, folder or pattern of the hotel export",
    )

    check_parser = subparsers.add_parser(
        "check",
        help="check the models as they are stored, and list their repeated keys",
    )
    check_parser.set_defaults(command=_check)

    publish_parser = subparsers.add_parser(
        "publish",
        help=f"copy the operational tables to the database at ${WAREHOUSE_URL_ENV_VAR}",
    )
    publish_parser.set_defaults(command=_publish)
    publish_parser.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most to open at a time",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of the payload logs' closed days"
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument(
        "--file-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="size of a merged file",
    )

    unused_parser = subparsers.add_parser(
        "unused",
        help="list the folders and files that no table of a lake needs any more",
    )
    unused_parser.set_defaults(command=_list_unused)

    lake_parsers = (
        refresh_parser,
        check_parser,
        publish_parser,
        compact_parser,
        unused_parser,
    )
    for subparser in lake_parsers:
        subparser.add_argument(
            "--lake", required=True, help="where the tables are kept"
        )
    for subparser in (run_parser, refresh_parser, check_parser):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on bad input or a failed check"
        )
    for subparser in (run_parser, refresh_parser, compact_parser):
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
    for subparser in (run_parser, *lake_parsers):
        subparser.add_argument(
            "--master", help="Spark master, if not given by spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("waymark").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (BadData, ConcurrentStepsError) as exc:
        if bad_data_errors := extract_bad_data_errors(exc):
            raise SystemExit("\n".join(map(str, bad_data_errors))) from None
        raise
