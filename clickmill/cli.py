"""Land, load and report on clickstream events with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickmill.jobs.daily import DailyJob, JobSettings
from clickmill.jobs.erasure import (
    compute_erasure_stats,
    erasure_report,
    migrate_without_users,
)
from clickmill.jobs.land import land_new_batches
from clickmill.jobs.quarantine import quarantine_rows
from clickmill.jobs.reports import REPORTS, run_report
from clickmill.plans.audits import reconcile_layers
from clickmill.plans.dashboard import Selection, all_widgets
from clickmill.queries.catalog import named_queries
from clickmill.security.directory import look_up_reader
from clickmill.security.policies import Reader
from clickmill.session import build_session, stage
from clickmill.sources.landing import BATCHES_PER_RUN
from clickmill.sources.warehouse import TARGET_FILE_BYTES
from clickmill.tables import DAILY_ACTIONS, USER_SESSIONS

PREVIEW_ROWS = 50

log = logging.getLogger(__name__)


def land(options: argparse.Namespace) -> None:
    """Deliver a Parquet table of events to the landing zone, under its next free numbers."""
    events = build_session().read.parquet(options.events)
    first = land_new_batches(
        events, options.settings.landing_path, batches=options.batches
    )
    log.info("Landed batches from number %d", first)


def daily(options: argparse.Namespace) -> None:
    """Load new landed files, refresh silver and gold, and apply the access policies."""
    DailyJob(build_session(), options.settings).run(options.full_refresh)


def reconcile(options: argparse.Namespace) -> None:
    """Fail unless silver and both gold tables account for every bronze row."""
    job = DailyJob(build_session(), options.settings)
    layers = (
        table.read() for table in (job.bronze, job.silver, job.sessions, job.daily)
    )
    unbalanced = reconcile_layers(*layers).filter("NOT balanced").orderBy("event_date")
    if first_days := unbalanced.take(PREVIEW_ROWS):
        raise SystemExit(
            "\n".join(["The layers disagree, first on:", *map(str, first_days)])
        )
    log.info("The layers agree on every day")


def dashboard(options: argparse.Namespace) -> None:
    """Answer the nine dashboard queries from the stored gold tables, for one reader."""
    job = DailyJob(build_session(), options.settings)
    job.secure()
    reader = Reader(tuple(options.group), options.today)
    if options.login:
        login, directory = options.login
        reader = look_up_reader(
            job.warehouse.spark.read.parquet(directory), login, options.today
        )
    visible = (
        job.policies.read(table, reader) for table in (DAILY_ACTIONS, USER_SESSIONS)
    )
    _write_or_show(all_widgets(*visible, options.day, options.platform), options.output)


def report(options: argparse.Namespace) -> None:
    """Run an audit or analysis on the stored tables, unmasked."""
    _write_or_show(
        run_report(DailyJob(build_session(), options.settings), options.name),
        options.output,
    )


def quarantine(options: argparse.Namespace) -> None:
    """Store the raw rows that the quality rules drop, each with the rules that it fails."""
    job = DailyJob(build_session(), options.settings)
    log.info(
        "Quarantined %d rows", quarantine_rows(job.warehouse, job.raw.read()).count()
    )


def erase(options: argparse.Namespace) -> None:
    """Move the tables to a new folder without the users who asked for it, and show the proof."""
    job = DailyJob(build_session(), options.settings)
    requests = job.warehouse.spark.read.parquet(options.requests)
    before = stage(compute_erasure_stats(job.tables(), requests))
    moved = migrate_without_users(job, requests, options.location)
    moved.secure()
    _write_or_show(
        erasure_report(before, compute_erasure_stats(moved.tables(), requests)),
        options.output,
    )
    log.info(
        "Now set location to %s, and remove %s",
        moved.warehouse.root,
        job.warehouse.root,
    )


def superseded(options: argparse.Namespace) -> None:
    """List the folders of old table versions, which a retention rule may remove."""
    job = DailyJob(build_session(), options.settings)
    for table in (job.bronze, job.silver, job.sessions, job.daily):
        for folder in table.superseded_folders():
            print(folder)


def compact(options: argparse.Namespace) -> None:
    """Rewrite the small files of bronze, silver and gold into few, evenly sized ones."""
    DailyJob(build_session(), options.settings).compact(options.file_bytes)


def rules(options: argparse.Namespace) -> None:
    """Show how many rows passed and failed each quality rule, from the latest run backwards."""
    runs = DailyJob(build_session(), options.settings).rule_log.read()
    _write_or_show(
        runs.orderBy(runs.run_no.desc(), "layer", "rule_name"), options.output
    )


def query(options: argparse.Namespace) -> None:
    """Run one named query on a folder of input tables."""
    _write_or_show(
        named_queries()[options.name](build_session(), options.data_dir), options.output
    )


def queries(options: argparse.Namespace) -> None:
    """List the named queries and what each is for."""
    for name, function in named_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments` name; by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "settings", type=_settings, help="the environment's TOML file"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new folder for the result; otherwise show a preview"
    )

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        text = command.__doc__
        added = commands.add_parser(
            command.__name__, parents=shared, help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    command = add(land, settings)
    command.add_argument(
        "events", help="a Parquet table with the eight fields of an event"
    )
    command.add_argument("--batches", type=int, default=BATCHES_PER_RUN)

    command = add(daily, settings)
    command.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild every table from the landed files",
    )

    add(reconcile, settings)
    add(quarantine, settings)
    add(superseded, settings)
    add(rules, settings, output)

    command = add(erase, settings, output)
    command.add_argument(
        "requests", help="a Parquet table with the user_id of each request"
    )
    command.add_argument("location", help="a new folder for the tables")

    command = add(report, settings, output)
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )

    command = add(dashboard, settings, output)
    reader = command.add_mutually_exclusive_group()
    reader.add_argument(
        "--group", action="append", default=[], help="a group of the reader"
    )
    reader.add_argument(
        "--login",
        nargs=2,
        metavar=("NAME", "MEMBERS"),
        help="a reader and a table of memberships",
    )
    command.add_argument(
        "--today", type=date.fromisoformat, help="the day of the reading"
    )
    command.add_argument("--day", type=date.fromisoformat, help="the day selector")
    command.add_argument(
        "--platform",
        nargs="?",
        default=Selection.ALL,
        help="the platform selector; bare for null",
    )

    command = add(compact, settings)
    command.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)

    command = add(query, output)
    command.add_argument("name", choices=named_queries(), metavar="name")
    command.add_argument("data_dir", help="the folder that holds the input tables")

    add(queries)
    return parser


def _settings(path: str) -> JobSettings:
    try:
        return JobSettings.from_file(path)
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(f"{path}: {problem}") from problem


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
