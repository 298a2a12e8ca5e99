"""The command line: ``python -m armazem <command>``, or ``spark-submit armazem/__main__.py <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from armazem.catalog.database import Database
from armazem.catalog.processed import register_processed
from armazem.catalog.results import RESULT_FORMATS, ResultStore
from armazem.jobs.backup import Backup
from armazem.jobs.consolidation import Consolidation, JobConfig, RunSummary
from armazem.jobs.end_to_end import run_pipeline
from armazem.jobs.landing import Landing
from armazem.jobs.recovery import roll_back
from armazem.jobs.upkeep import RETENTION_DAYS, expire_partitions
from armazem.registry import JOBS, JOBS_BY_AREA
from armazem.schemas import API_RESPONSE_SCHEMA, to_ddl
from armazem.session import build_session
from armazem.sources.tables import read_tables
from armazem.storage.folders import scratch
from armazem.storage.processed_area import ProcessedArea
from armazem.storage.retention import find_expired_folders
from armazem.streaming.api import ContinuousLanding, FailureAlerts, Outages
from armazem.streaming.postal import FreshLookups, PostalLookup
from armazem.streaming.sales import (
    CustomerTotals,
    DailyProductRevenue,
    DistinctSales,
    EnrichedSales,
    HourlyUploads,
)

STREAMS = {
    "landing": ContinuousLanding,
    "failure-alerts": FailureAlerts,
    "outages": Outages,
    "hourly-uploads": HourlyUploads,
    "daily-revenue": DailyProductRevenue,
    "distinct-sales": DistinctSales,
    "enriched-sales": EnrichedSales,
    "customer-totals": CustomerTotals,
    "postal-lookup": PostalLookup,
    "fresh-lookups": FreshLookups,
}

_JOB_PARAMETERS = ("--job-name", "--raw-root", "--processed-root", "--database")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_job_config(args: Namespace) -> JobConfig:
    return JobConfig(
        args.job_name,
        args.raw_root,
        args.processed_root,
        args.database,
        args.packed_root,
    )


def _read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(to_ddl(API_RESPONSE_SCHEMA)).parquet(args.responses)


def _load_database(spark: SparkSession, args: Namespace) -> Database:
    """Without a metastore the catalog starts empty, and ``--processed-root`` fills it."""
    if args.processed_root:
        return register_processed(
            ProcessedArea(spark, args.processed_root), args.database
        )
    return Database(spark, args.database)


def _print_summary(summary: RunSummary) -> None:
    print(f"run {summary.run_time}")
    for name, outcome in summary.sources.items():
        print(
            f"  {name}: {outcome.state}, {outcome.good_records} good, {outcome.bad_records} bad"
        )


def land(spark: SparkSession, args: Namespace) -> None:
    """Land logged responses of the postal service in the raw area."""
    Landing(spark, args.raw_root).land(_read_responses(spark, args))


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Consolidate the raw folders into partitioned Parquet."""
    job = Consolidation(spark, _build_job_config(args))
    if args.incremental:
        _print_summary(job.run_incremental(args.run_time))
    else:
        _print_summary(job.run(args.run_time, args.keep_history))


def chain(spark: SparkSession, args: Namespace) -> None:
    """Land, consolidate and register in one go."""
    _print_summary(
        run_pipeline(
            _build_job_config(args),
            _read_responses(spark, args),
            args.run_time,
            args.incremental,
        )
    )


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the tables of a database with their columns and partitions."""
    database = _load_database(spark, args)
    for table in database.tables():
        print(table)
        for column, kind in database.columns(table).items():
            print(f"  {column} {kind}")
        if database.partition_columns(table):
            print(f"  partitions: {', '.join(database.partitions(table)) or 'none'}")


def drop(spark: SparkSession, args: Namespace) -> None:
    """Take a table out of the catalog, leaving its files."""
    Database(spark, args.database).drop(args.table)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an SQL report over the tables of a database and save its result."""
    text = args.query or args.file.read_text(encoding="utf-8")
    store = ResultStore(spark, args.results_root)
    execution_id = store.run(_load_database(spark, args), text, args.format)
    store.fetch(execution_id).show(args.show, truncate=60)
    print(f"saved in {store.path(execution_id)}")


def results(spark: SparkSession, args: Namespace) -> None:
    """List the SQL reports that were run, or show the saved result of one."""
    store = ResultStore(spark, args.results_root)
    shown = (
        store.fetch(args.execution_id)
        if args.execution_id
        else store.executions().drop("result_schema")
    )
    shown.show(args.show, truncate=60)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Move the partitions that are past retention from a dataset to an archive."""
    for run_time in expire_partitions(
        spark, args.dataset, args.archive, args.days, args.today
    ):
        print(f"expired {run_time}")


def leftovers(spark: SparkSession, args: Namespace) -> None:
    """List the replaced versions, saved results and superseded loads that are past retention."""
    for found in find_expired_folders(spark, args.root, args.days):
        print(
            found.path, found.kind, found.since.isoformat(timespec="seconds"), sep="\t"
        )


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Give the consolidated datasets the rows that they held after an earlier run."""
    roll_back(
        ProcessedArea(spark, args.processed_root),
        args.run_time,
        Database(spark, args.database),
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Check a backup against its manifest and write its tables into a new data folder."""
    Backup(spark, args.backup_root).restore_into(args.data_dir, args.generation)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a data folder with a streaming job."""
    if STREAMS[args.job] is EnrichedSales:
        job = EnrichedSales(
            *read_tables(spark, args.data_dir, "clientes", "cep_snapshots"),
            args.out_dir,
        )
    else:
        job = STREAMS[args.job](spark, args.out_dir)
    if args.every:
        job.start(args.data_dir, args.every).awaitTermination()
    else:
        job.catch_up(args.data_dir).show(args.show, truncate=60)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a report or job by name."""
    job = JOBS[args.job]
    options = {
        name: getattr(args, name)
        for name in list(inspect.signature(job).parameters)[2:]
    }
    result = job(spark, args.folder, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """One subcommand per job, whose options are the keyword parameters of its function."""
    jobs = parser.add_subparsers(
        dest="job", required=True, metavar="NAME", help="see the list command"
    )
    for name, job in JOBS.items():
        options = jobs.add_parser(name, description=inspect.getdoc(job))
        _, folder, *keywords = inspect.signature(job).parameters.values()
        options.add_argument("folder", metavar=folder.name.upper())
        options.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        options.add_argument("--show", type=int, default=20, help="rows to show")
        for keyword in keywords:
            flag = "--" + keyword.name.replace("_", "-")
            default = keyword.default
            if isinstance(default, tuple):
                options.add_argument(flag, default=default, nargs="+")
            else:
                kind = str if default is None else type(default)
                options.add_argument(
                    flag, default=default, type=kind, help="default: %(default)s"
                )


def build_parser() -> ArgumentParser:
    """The parser of all commands; each leaves the function that carries it out in ``action``."""
    parser = ArgumentParser(
        prog="armazem", description="A retailer's data lake on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="List the reports and jobs that can be run by name."
    )

    def command(action: Callable, *required: str) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=_get_docstring_summary(action)
        )
        options.set_defaults(action=action)
        for flag in required:
            options.add_argument(flag, required=True)
        return options

    command(land, "--responses", "--raw-root")
    for options in (
        command(consolidate, *_JOB_PARAMETERS),
        command(chain, *_JOB_PARAMETERS, "--responses"),
    ):
        options.add_argument(
            "--packed-root", help="where packed raw files are, if not in the raw root"
        )
        options.add_argument(
            "--run-time", help="like 2026-02-01T00:00:00; default: now"
        )
        kinds = options.add_mutually_exclusive_group()
        kinds.add_argument(
            "--incremental",
            action="store_true",
            help="take only files not taken before",
        )
        if options.get_default("action") is consolidate:
            kinds.add_argument(
                "--keep-history",
                action="store_true",
                help="keep the earlier runs' partitions",
            )

    command(tables, "--database").add_argument(
        "--processed-root", help="register this area first"
    )
    command(drop, "--database", "--table")

    options = command(sql, "--database", "--results-root")
    options.add_argument("--processed-root", help="register this area first")
    options.add_argument("--format", choices=RESULT_FORMATS, default="parquet")
    options.add_argument("--show", type=int, default=20, help="rows to show")
    text = options.add_mutually_exclusive_group(required=True)
    text.add_argument("--query")
    text.add_argument("--file", type=Path)

    options = command(results, "--results-root")
    options.add_argument("--execution-id")
    options.add_argument("--show", type=int, default=20, help="rows to show")

    options = command(expire, "--dataset", "--archive")
    options.add_argument("--days", type=int, default=RETENTION_DAYS)
    options.add_argument(
        "--today",
        type=date.fromisoformat,
        help="default: the day of the newest partition",
    )

    command(leftovers, "--root").add_argument(
        "--days", type=int, default=RETENTION_DAYS
    )
    command(rollback, "--processed-root", "--run-time", "--database")

    options = command(restore, "--backup-root", "--data-dir")
    options.add_argument("--generation", type=int, help="default: the latest")

    options = command(stream, "--data-dir", "--out-dir")
    options.add_argument("job", choices=STREAMS)
    options.add_argument(
        "--every", help="keep polling, as in '1 minute'; default: catch up and stop"
    )
    options.add_argument("--show", type=int, default=20, help="rows to show")

    _add_job_subcommands(command(run))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one, and remove its intermediate tables."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for area, jobs in JOBS_BY_AREA.items():
            print(
                area,
                *(f"  {job.__name__:30} {_get_docstring_summary(job)}" for job in jobs),
                sep="\n",
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("armazem").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"armazem {args.command}")
    with scratch(spark):
        args.action(spark, args)
