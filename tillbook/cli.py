"""Build and maintain a retail warehouse, and run audits, reports and models on it."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.feeds import FEEDS
from tillbook.incremental.deliveries import MissingHistory
from tillbook.incremental.erasure import erase_customers
from tillbook.incremental.fact_updates import backfill_from_silver
from tillbook.incremental.merges import MERGED_TABLES, merge_extracts
from tillbook.incremental.rollback import withdraw_deliveries
from tillbook.plans.bronze import build_bronze, describe_bronze
from tillbook.plans.cleaning import UnreadableNumbers
from tillbook.plans.gold import build_gold
from tillbook.plans.options import Options
from tillbook.plans.performance import ZeroDivisor
from tillbook.plans.quality_gate import Limits, gated_refresh
from tillbook.plans.refresh import (
    ReadFeed,
    control_totals,
    csv_input,
    extract_input,
    full_refresh,
    is_consistent,
)
from tillbook.plans.silver import reconcile_row_counts, build_silver
from tillbook.registry import JOBS, JOBS_BY_TOPIC, Job, get_job_summary
from tillbook.session import build_session
from tillbook.sources.csv_files import UnreadableDelivery
from tillbook.sources.warehouse import MissingTable, Warehouse
from tillbook.streaming.jobs import STREAMS


class UsageError(Exception):
    """The arguments are well-formed but do not fit the job."""


_HANDLED_ERRORS = (
    UsageError,
    UnreadableNumbers,
    UnreadableDelivery,
    ZeroDivisor,
    MissingTable,
    MissingHistory,
    FileNotFoundError,
)
_RAW_DIR_HELP = "holds a folder FEED or a file FEED_raw.csv for each feed"


def refresh(args: Namespace) -> DataFrame:
    """Rebuild all bronze, silver and gold tables from the raw folder."""
    warehouse = _warehouse(args)
    full_refresh(warehouse, *_load_raw_input(args), _options(args), args.resume)
    return control_totals(warehouse)


def publish(args: Namespace) -> DataFrame:
    """Refresh only if no feed is missing, largely rejected or much smaller than before."""
    limits = Limits(args.max_rejected, args.min_kept)
    return gated_refresh(
        _warehouse(args), *_load_raw_input(args), _options(args), limits
    )


def bronze(args: Namespace) -> DataFrame:
    """Load the CSV files of all five feeds, unchanged, into bronze."""
    warehouse = _warehouse(args)
    build_bronze(warehouse, args.raw_dir, _options(args))
    return describe_bronze(warehouse)


def silver(args: Namespace) -> DataFrame:
    """Clean bronze into silver and account for every row."""
    warehouse = _warehouse(args)
    build_silver(warehouse, options=_options(args))
    return reconcile_row_counts(warehouse, _options(args))


def gold(args: Namespace) -> DataFrame:
    """Build the fact table and the monthly channel figures from silver."""
    return build_gold(_warehouse(args), _options(args))


def merge(args: Namespace) -> None:
    """Merge one delivery into a stored table."""
    merge_extracts(
        _warehouse(args), args.table, args.delivery_dir, options=_options(args)
    )


def backfill(args: Namespace) -> None:
    """Rebuild some months of both gold tables from silver."""
    backfill_from_silver(_warehouse(args), args.months)


def withdraw(args: Namespace) -> DataFrame:
    """Take the deliveries of a period back out of all layers."""
    warehouse = _warehouse(args)
    feeds = [feed for feed in FEEDS if feed.name in args.feeds]
    withdraw_deliveries(warehouse, feeds, args.start, args.end, _options(args))
    return control_totals(warehouse)


def erase(args: Namespace) -> None:
    """Erase expired customers from all tables, and list the old folders that must be cleared."""
    for folder in erase_customers(_warehouse(args), args.cutoff):
        print(folder)


def stream(args: Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    start = STREAMS[args.table]
    start(
        _warehouse(args), args.landing_dir, args.every, _options(args)
    ).awaitTermination()


def compact(args: Namespace) -> None:
    """Rewrite a table that many small appends have scattered."""
    _warehouse(args).compact(args.table)


def tables(args: Namespace) -> None:
    """List the stored tables and say whether they come from one finished refresh."""
    warehouse = _warehouse(args)
    for table in warehouse.tables():
        print(f"{table:<36}version {warehouse.manifest(table).version}")
    print(f"From one finished refresh: {'yes' if is_consistent(warehouse) else 'no'}")


def superseded(args: Namespace) -> None:
    """List the folders that no table uses any more."""
    warehouse = _warehouse(args)
    for table in warehouse.tables():
        for folder in warehouse.superseded_folders(table):
            print(folder)


def jobs(_: Namespace) -> None:
    """List the jobs that the run command knows."""
    for topic, members in JOBS_BY_TOPIC.items():
        print(topic)
        for name, job in members.items():
            print(f"  {name:<34}{get_job_summary(job)}")


def run(args: Namespace) -> DataFrame | None:
    """Run a job on a warehouse or on a folder of Parquet extracts."""
    job = JOBS[args.job]
    options = {name: _parse_job_option(job, name, text) for name, text in args.set}
    rows = job(_create_session(args), args.data_dir, **options)
    if not args.output:
        return rows
    rows.write.parquet(args.output)
    return None


def _create_session(args: Namespace) -> SparkSession:
    return build_session(settings=dict(args.conf))


def _warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        _create_session(args), args.warehouse, args.schema_prefix, args.format
    )


def _load_raw_input(args: Namespace) -> tuple[ReadFeed, str]:
    if args.extracts:
        return extract_input(_create_session(args), args.raw_dir)
    return csv_input(_create_session(args), args.raw_dir, _options(args))


def _options(args: Namespace) -> Options:
    return Options(
        **{each.name: getattr(args, each.name, False) for each in fields(Options)}
    )


def _parse_job_option(job: Job, name: str, text: str) -> object:
    """Read an option as the type that its parameter is declared with."""
    parameters = inspect.signature(job).parameters.values()
    kinds = {
        each.name: each.annotation
        for each in parameters
        if each.default is not each.empty
    }
    if name not in kinds:
        raise UsageError(f"{job.__name__} has no option {name}; it has {list(kinds)}.")
    try:
        if kinds[name] == "Days":
            return tuple(map(date.fromisoformat, text.split(",")))
        return date.fromisoformat(text) if kinds[name].startswith("date") else text
    except ValueError as error:
        raise UsageError(f"{name} takes dates written as YYYY-MM-DD.") from error


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    """The arguments of all commands that store tables, load files, clean rows or build the fact."""
    stored, loading, cleaning, fact = (ArgumentParser(add_help=False) for _ in range(4))
    stored.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    stored.add_argument(
        "--schema-prefix", default="", help="put before each schema in the catalog"
    )
    stored.add_argument("--format", default="parquet", choices=("parquet", "orc"))
    loading.add_argument(
        "--any-headers",
        action="store_true",
        help="load files whose headers name no known column",
    )
    loading.add_argument(
        "--loose-headers",
        action="store_true",
        help="read OrderLineID as order_line_id and so on",
    )
    cleaning.add_argument(
        "--strict", action="store_true", help="stop at bad numbers and divisors"
    )
    cleaning.add_argument(
        "--ignore-unlisted",
        action="store_true",
        help="do not let extra columns tell rows apart",
    )
    fact.add_argument(
        "--by-month", action="store_true", help="partition the fact table by month"
    )
    return stored, loading, cleaning, fact


def _build_parser() -> ArgumentParser:
    stored, loading, cleaning, fact = _build_parent_parsers()
    settings = {
        "action": "append",
        "type": setting,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=200, metavar="N", help="rows to print"
    )
    parser.add_argument("--conf", **settings, help="a Spark setting")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(action: Callable, *shared: ArgumentParser) -> ArgumentParser:
        text = get_job_summary(action)
        command = commands.add_parser(
            action.__name__, parents=shared, help=text, description=text
        )
        command.set_defaults(action=action)
        return command

    rebuilds = [
        add(action, loading, stored, cleaning, fact) for action in (refresh, publish)
    ]
    for command in rebuilds:
        command.add_argument("raw_dir", help=_RAW_DIR_HELP)
        command.add_argument(
            "--extracts", action="store_true", help="read FEED_raw.parquet"
        )
    plain, gated = rebuilds
    plain.add_argument(
        "--resume", action="store_true", help="go on where a refresh stopped"
    )
    share = {"type": Fraction, "metavar": "SHARE"}
    gated.add_argument(
        "--max-rejected", **share, default=Limits.max_rejected, help="of a feed"
    )
    gated.add_argument(
        "--min-kept", **share, default=Limits.min_kept, help="of a silver table"
    )

    add(bronze, loading, stored).add_argument("raw_dir", help=_RAW_DIR_HELP)
    add(silver, stored, cleaning)
    add(gold, stored, fact)

    command = add(merge, stored, cleaning)
    command.add_argument("table", choices=MERGED_TABLES)
    command.add_argument(
        "delivery_dir", help="a folder of extracts, or a staging warehouse"
    )

    add(backfill, stored).add_argument(
        "months", nargs="+", type=month, metavar="YYYY-MM"
    )

    names = [feed.name for feed in FEEDS]
    command = add(withdraw, stored, cleaning, fact)
    command.add_argument(
        "start", type=datetime.fromisoformat, help="the first day or moment"
    )
    command.add_argument(
        "end", type=datetime.fromisoformat, help="the first one that stays"
    )
    command.add_argument("--feeds", nargs="+", choices=names, default=names)

    command = add(erase, stored)
    command.add_argument(
        "cutoff", type=date.fromisoformat, help="customers heard of since stay"
    )

    command = add(stream, loading, stored, cleaning)
    command.add_argument("table", choices=STREAMS)
    command.add_argument("landing_dir", help="holds a folder for each feed")
    command.add_argument(
        "--every", help='keep running at an interval, such as "10 minutes"'
    )

    add(compact, stored).add_argument("table")
    add(tables, stored)
    add(superseded, stored)
    add(jobs)

    command = add(run)
    command.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the jobs command"
    )
    command.add_argument("data_dir")
    command.add_argument("--set", **settings, help="an option of the job")
    command.add_argument("--output", help="write all rows to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Faults in the input or the arguments end it with a one-line message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        rows = args.action(args)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"tillbook: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"tillbook: {error}") from error
    if rows is not None:
        rows.show(args.show, truncate=False)
