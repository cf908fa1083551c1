"""Command-line interface to run the pipeline, watch a landing folder, inspect the warehouse or run a job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from starmill.functions.times import utc_now
from starmill.ingestion.arrivals import read_folder_downloads
from starmill.ingestion.loading import (
    REVIEW_KEY,
    USER_KEY,
    load_pending,
    get_load_status,
)
from starmill.models.build import BuildOptions
from starmill.models.catalog import publish_catalog
from starmill.models.mart_refresh import RefreshStrategy
from starmill.plans import get_all_jobs
from starmill.runs.warehouse_run import check_warehouse, run_warehouse
from starmill.session import build_session
from starmill.sources.landing import list_skipped_files, watch_folder
from starmill.storage.warehouse import Target, Warehouse
from starmill.streaming.files import load_arriving_files
from starmill.streaming.runner import run_available_now, start

DEDUP_KEYS = {"user": USER_KEY, "review": REVIEW_KEY}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _cmd_run(arguments: argparse.Namespace) -> int:
    warehouse = _build_warehouse(arguments)
    _report_skipped(arguments)
    downloads = read_folder_downloads(warehouse, arguments.landing)
    default_refresh = (
        RefreshStrategy.LATE_SAFE if arguments.incremental else RefreshStrategy.FULL
    )
    options = BuildOptions(
        arguments.mart_refresh or default_refresh, arguments.incremental
    )
    run = run_warehouse(
        warehouse, downloads, arguments.run_time, DEDUP_KEYS[arguments.key], options
    )
    for report in (
        run.load.rejected,
        run.build.report(),
        run.checks.orderBy("model", "check_name"),
    ):
        report.show(arguments.show, truncate=False)
    print(f"logged run {run.run_id}")
    return int(
        "error" in run.build.status.values()
        or _fails_strict_checks(arguments, run.checks)
    )


def _cmd_load(arguments: argparse.Namespace) -> int:
    warehouse = _build_warehouse(arguments)
    load_pending(warehouse, arguments.run_time, DEDUP_KEYS[arguments.key])
    get_load_status(warehouse).orderBy("category").show(arguments.show, truncate=False)
    return 0


def _cmd_check(arguments: argparse.Namespace) -> int:
    report, failures = check_warehouse(_build_warehouse(arguments), arguments.run_time)
    for result in (report.orderBy("model", "check_name"), failures):
        result.show(arguments.show, truncate=False)
    return int(_fails_strict_checks(arguments, report))


def _cmd_catalog(arguments: argparse.Namespace) -> int:
    publish_catalog(_build_warehouse(arguments)).show(arguments.show, truncate=False)
    return 0


def _cmd_watch(arguments: argparse.Namespace) -> int:
    spark = build_session()
    _report_skipped(arguments)
    file_stream = watch_folder(spark, arguments.landing)
    loader = load_arriving_files(
        file_stream, Warehouse(spark, arguments.output), key=DEDUP_KEYS[arguments.key]
    )
    if arguments.every:
        start(spark, loader, processingTime=arguments.every).awaitTermination()
    else:
        run_available_now(spark, loader)
    return 0


def _cmd_job(arguments: argparse.Namespace) -> int:
    job = get_all_jobs()[arguments.name]
    available_kwargs = {
        "output_dir": arguments.output,
        "target": Target(arguments.target, arguments.namespace),
        "run_time": arguments.run_time,
        "cutoff": arguments.cutoff,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if value and name in inspect.signature(job).parameters
    }
    result = job(build_session(), arguments.input, **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show)
    return 0


def _cmd_jobs(_: argparse.Namespace) -> int:
    for name, job in get_all_jobs().items():
        print(f"{name:33} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        build_session(), arguments.output, Target(arguments.target, arguments.namespace)
    )


def _report_skipped(arguments: argparse.Namespace) -> None:
    for path in list_skipped_files(build_session(), arguments.landing):
        print(f"skipped, as hidden or not named .gz: {path}")


def _fails_strict_checks(arguments: argparse.Namespace, report: DataFrame) -> bool:
    return arguments.strict and not report.filter("status != 'pass'").isEmpty()


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    landing_args, output_args, load_args, check_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    landing_args.add_argument(
        "--landing", required=True, help="folder of gzip JSON-lines review files"
    )
    output_args.add_argument(
        "--output", required=True, help="root folder of the warehouse"
    )
    load_args.add_argument(
        "--key",
        choices=DEDUP_KEYS,
        default="user",
        help="keep one review per user, or all",
    )
    check_args.add_argument(
        "--strict", action="store_true", help="exit with 1 unless every check passes"
    )

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--target", default=Target.name, help="environment, such as dev or prod"
    )
    common_args.add_argument("--namespace", default=Target.base, help="base namespace")
    common_args.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=utc_now(),
        help="ISO time; default: now",
    )
    common_args.add_argument(
        "--show", type=int, default=40, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="starmill", description="A product-review warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True)

    parent_parsers = [landing_args, output_args, load_args, check_args, common_args]
    run = commands.add_parser(
        "run", parents=parent_parsers, help="load, build, check and log"
    )
    run.add_argument(
        "--incremental", action="store_true", help="refresh the models from new loads"
    )
    run.add_argument(
        "--mart-refresh",
        type=RefreshStrategy,
        choices=list(RefreshStrategy),
        help="another rule for the product mart",
    )
    run.set_defaults(command=_cmd_run)

    load = commands.add_parser(
        "load",
        parents=[output_args, load_args, common_args],
        help="load what is pending from the archive",
    )
    load.set_defaults(command=_cmd_load)

    check = commands.add_parser(
        "check",
        parents=[output_args, check_args, common_args],
        help="list what fails, without a build",
    )
    check.set_defaults(command=_cmd_check)

    catalog = commands.add_parser(
        "catalog",
        parents=[output_args, common_args],
        help="describe the stored models' columns",
    )
    catalog.set_defaults(command=_cmd_catalog)

    watch = commands.add_parser(
        "watch",
        parents=[landing_args, output_args, load_args],
        help="load files as they arrive",
    )
    watch.add_argument(
        "--every", help="keep running, and look this often, such as '1 minute'"
    )
    watch.set_defaults(command=_cmd_watch)

    job = commands.add_parser(
        "job", parents=[common_args], help="run one job on a folder of input tables"
    )
    job.add_argument("name", choices=get_all_jobs(), metavar="name")
    job.add_argument(
        "--input",
        required=True,
        help="folder of the input tables, or root of a warehouse",
    )
    job.add_argument("--output", help="root folder for the tables that the job keeps")
    job.add_argument(
        "--cutoff", type=_parse_utc_time, help="loads before this time count as history"
    )
    job.add_argument("--save", help="write the whole result to this new Parquet folder")
    job.set_defaults(command=_cmd_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_cmd_jobs)
    return parser
