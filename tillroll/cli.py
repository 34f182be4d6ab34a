"""Command-line interface. See `python -m tillroll --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import JOBS, SECTIONS
from tillroll.plans.commands import COMMANDS, run_command
from tillroll.plans.polling import poll_database
from tillroll.plans.responses import printer_responses
from tillroll.plans.state import compact, load_shop_snapshot
from tillroll.plans.sync import sync_database
from tillroll.session import build_session
from tillroll.settings import Settings
from tillroll.sources.database import ShopDatabase
from tillroll.sources.shop import Shop
from tillroll.sources.store import Store

_COMMAND_HELP = {
    "refresh": "take in the inbox's new orders and its current lines and totals",
    "refresh-pending": "take in the inbox's lines and totals of just the orders that are ready",
    "merge": "bring the stored orders up to date from the inbox's change feed",
    "dispatch": "send every order that is ready to print",
    "results": "apply the printer posts in the inbox",
    "retry": "send the orders again that failed according to the inbox's results",
    "resend": "send again the unprinted orders that are requested or failed in either feed",
    "resend-named": "send again only the unprinted orders that the inbox's requests name",
    "preview": "answer the inbox's preview requests without changing anything",
}


class UsageError(ValueError):
    """Raised when the arguments are invalid for the command."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then show the first rows of the result or write all of it as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        result_df = args.handler(spark or build_session(args.master), args)
    except UsageError as error:
        parser.error(str(error))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--output", help="write the answer to this new folder as Parquet"
    )
    common.add_argument(
        "--settings", type=Path, help="a TOML file with fields of Settings"
    )
    common.add_argument("--allow-reprint", action=argparse.BooleanOptionalAction)
    common.add_argument("--shipping-vat", help="a percentage, or zw for exempt")
    common.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: the clock"
    )
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Fiscal receipts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_state_command(
        name: str, help_text: str, handler
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=[common])
        subparser.add_argument(
            "--state", required=True, help="the folder of the stored shop"
        )
        subparser.set_defaults(handler=handler, inbox=None)
        return subparser

    load_parser = add_state_command(
        "load", "land an export of the shop as a new version", _load
    )
    load_parser.add_argument("--source", required=True, help="the folder of the export")
    load_parser.add_argument(
        "--feed-position", type=int, help="the last change that the export holds"
    )
    for name in COMMANDS:
        subparser = add_state_command(name, _COMMAND_HELP[name], _command)
        if name != "dispatch":
            subparser.add_argument(
                "--inbox", required=True, help="the folder of the feed tables"
            )
    responses_parser = add_state_command(
        "responses", "render the receipts sent as printer documents", _responses
    )
    responses_parser.add_argument(
        "--after", type=int, default=0, help="the last version already served"
    )
    compact_parser = add_state_command(
        "compact", "rewrite changed tables and list the folders left unused", _compact
    )
    compact_parser.add_argument(
        "--keep", type=int, default=10, help="versions that must stay readable"
    )
    for name, help_text, cycle in [
        ("sync", "run the print cycle against the live database", sync_database),
        (
            "poll",
            "like sync, but read only the orders that are ready or reported",
            poll_database,
        ),
    ]:
        db_parser = add_state_command(name, help_text, partial(_on_database, cycle))
        db_parser.add_argument(
            "--database", type=Path, required=True, help="TOML: url, properties"
        )
        db_parser.add_argument("--inbox", help="a folder with printer posts to apply")

    subparsers.add_parser("jobs", help="list the jobs that `run` offers")
    run_parser = subparsers.add_parser(
        "run", help="run a report, model, stream or step", parents=[common]
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--source", required=True, help="the folder of an export")
    run_parser.add_argument(
        "--state", help="a stored shop, whose tables take the place of the export's"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=tomllib.loads,
        metavar="NAME=VALUE",
        help="another argument of the job in TOML, as places=3 or first_day=2024-03-01",
    )
    run_parser.set_defaults(handler=_run_job)
    return parser


def _list_jobs() -> None:
    for title, jobs in SECTIONS.items():
        print(f"\n{title}")
        for job in jobs:
            print(f"  {job.__name__:<27}{job.__doc__.splitlines()[0]}")


def _resolve_settings(
    args: argparse.Namespace, defaults: Settings | None = None
) -> Settings:
    """Override the defaults with the settings file, then CLI flags. Run time defaults to now."""
    overrides = (
        tomllib.loads(args.settings.read_text(), parse_float=Decimal)
        if args.settings
        else {}
    )
    if unknown := overrides.keys() - {field.name for field in fields(Settings)}:
        raise UsageError(f"unknown settings: {', '.join(sorted(unknown))}")
    flags = {
        name: getattr(args, name)
        for name in ("allow_reprint", "shipping_vat", "run_time")
    }
    overrides |= {name: value for name, value in flags.items() if value is not None}
    return replace(defaults or Settings(), **{"run_time": None, **overrides})


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_shop_snapshot(
        spark, args.source, args.state, args.feed_position, _resolve_settings(args)
    )


def _command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inbox = Shop.open(spark, args.inbox) if args.inbox else Shop.of()
    return run_command(
        args.command, Store(spark, args.state), inbox, _resolve_settings(args)
    )


def _responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return printer_responses(
        Store(spark, args.state).latest(), _resolve_settings(args), args.after
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.state)
    compact(store)
    unused_folders = [(folder,) for folder in store.unused_folders(args.keep)]
    return spark.createDataFrame(unused_folders, "unused_folder string")


def _on_database(cycle, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = ShopDatabase(**tomllib.loads(args.database.read_text()))
    payloads = Shop.open(spark, args.inbox).payloads if args.inbox else None
    return cycle(Store(spark, args.state), database, _resolve_settings(args), payloads)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, source = JOBS[args.job], args.source
    parameters = inspect.signature(job).parameters
    options = {
        name: value for assignment in args.set for name, value in assignment.items()
    }
    if unknown := options.keys() - list(parameters)[2:]:
        raise UsageError(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if "settings" in parameters:
        options["settings"] = _resolve_settings(args, parameters["settings"].default)
    if args.state and "state_dir" in parameters:
        options["state_dir"] = args.state
    elif args.state:
        source = (
            Store(spark, args.state).latest().shop(fallback=Shop.open(spark, source))
        )
    return job(spark, source, **options)
