"""The ``shoptrail`` command: one subcommand per job, all working on a warehouse folder."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from shoptrail.cli import commands
from shoptrail.cli.live_tables import LIVE_TABLES
from shoptrail.queries import named_queries
from shoptrail.session import create_session
from shoptrail.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        commands.list_queries()
        return 0
    spark = create_session(f"shoptrail {options.command}", dict(options.conf))
    try:
        options.run(Warehouse(spark, options.warehouse), options)
    except commands.CommandError as error:
        print(f"shoptrail {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _instant(text: str) -> datetime:
    given = datetime.fromisoformat(text)
    return given if given.tzinfo else given.replace(tzinfo=UTC)


_KEY_VALUE_OPTIONS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

_ARGUMENTS = {
    "warehouse": {"help": "folder that holds the shop's tables"},
    "exports": {"help": "CSV file, folder or glob pattern"},
    "cutoff": {
        "type": _instant,
        "help": "ISO date or time, in UTC unless it names a zone",
    },
    "requests": {"help": "Parquet table with a column user_id"},
    "sql": {"help": "one query over the views events and user_session_summary"},
    "table": {
        "choices": sorted(LIVE_TABLES),
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "see shoptrail list",
    },
    "--conf": {**_KEY_VALUE_OPTIONS, "help": "a Spark setting"},
    "--arg": {
        **_KEY_VALUE_OPTIONS,
        "help": "value for the marker :KEY; text, unless it reads as JSON",
    },
    "--limit": {
        "type": int,
        "metavar": "N",
        "help": "only the first N events, for a trial",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, at intervals like '15 seconds'",
    },
    "--database": {
        "action": "store_true",
        "help": "use the tables of the configured database",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "keep the rejected messages in a table",
    },
    "--merge": {
        "action": "store_true",
        "help": "add only the rows that the table lacks",
    },
    "--output": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder",
    },
    "--rows": {
        "type": int,
        "default": 40,
        "metavar": "N",
        "help": "rows to print (default: 40)",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shoptrail", description="Clickstream analytics for web shops."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help=commands.list_queries.__doc__)

    def command(run: Callable[[Warehouse, Namespace], None], *arguments: str) -> None:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in ("warehouse", *arguments, "--conf"):
            subparser.add_argument(name, **_ARGUMENTS[name])

    result = ("--output", "--rows")
    command(commands.validate, "exports", *result)
    command(commands.publish, "exports", "--limit")
    command(commands.ingest, "--every", "--quarantine", "--database")
    command(commands.audit, *result)
    command(commands.backfill, "exports", "--merge", *result)
    command(commands.summarize, "--database")
    command(commands.dashboard, "--database", *result)
    command(commands.ask, "sql", "--arg", "--database", *result)
    command(commands.flow, "exports", *result)
    command(commands.catalog, *result)
    command(commands.compact, *result)
    command(commands.expire, "cutoff")
    command(commands.erase, "requests")
    command(commands.superseded)
    command(commands.live, "table", "--every")
    command(commands.show, "table", *result)
    command(commands.query, "name", *result)
    return parser
