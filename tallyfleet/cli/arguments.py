"""The commands' options."""

import json
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

from tallyfleet.cli import commands
from tallyfleet.cli.registry import REPORTS, STREAMS
from tallyfleet.layout import FLEET_LAYOUT
from tallyfleet.operators.catalogue import ISSUER_STORE
from tallyfleet.operators.fetching import Fetcher
from tallyfleet.plans.retention import RETENTION_DAYS
from tallyfleet.schemas import CENTRAL_TABLES, SYNCED_STATUSES

DATA_HELP = "folder with the input tables as NAME.parquet"
WAREHOUSE_HELP = "folder of the central tables"


def build_parser() -> ArgumentParser:
    """The parser for all commands. Parsed options carry their command's function as `run`."""
    parser = ArgumentParser(
        prog="tallyfleet", description="Sync and audit a fleet's tokens."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_options in (*option_sets, _general):
            add_options(added)
        return added

    command(commands.init, _tables)
    command(commands.import_table, _warehouse, _other_system)
    command(commands.export_table, _warehouse, _other_system)

    sync = command(commands.sync, _tables, _fleet, _consent, _output)
    sync.add_argument(
        "--clear", action="store_true", help="empty the central tables first"
    )
    sync.add_argument(
        "--cleanup-locks",
        action="store_true",
        help="delete the records with lock errors first",
    )
    depth = sync.add_mutually_exclusive_group()
    depth.add_argument(
        "--metadata-only", action="store_true", help="capture only token ids and owners"
    )
    depth.add_argument(
        "--refetch", action="store_true", help="renew all stored content too"
    )
    sync.add_argument(
        "--waves", type=int, default=1, help="commit the work in this many parts"
    )
    sync.add_argument(
        "--remember-empty",
        action="store_true",
        help="save state for databases without rows too",
    )
    sync.add_argument(
        "--fall-back-to-metadata",
        action="store_true",
        help="capture metadata if the sync fails",
    )
    sync.add_argument(
        "--fall-back-per-source",
        action="store_true",
        help="keep only the metadata of a database whose enrichment breaks down, and go on",
    )

    command(commands.restart, _tables, _fleet, _consent, _output)
    command(commands.retry_locks, _tables, _fleet, _consent, _output)
    command(commands.retry_fetches, _tables, _fleet, _output)
    command(commands.complete_metadata, _tables, _fleet)
    command(commands.fetch_missing, _tables, _fleet, _output)

    catalogue = command(commands.catalogue, _tables, _live_fetching)
    catalogue.add_argument(
        "--store", default=ISSUER_STORE, help="the issuer's content store"
    )
    catalogue.add_argument(
        "--database", help="read the token ids from this SQLite file"
    )

    load = command(commands.load, _tables, _output)
    load.add_argument("--policy", choices=commands.LOAD_POLICIES, default="newest")

    command(commands.cleanup, _warehouse, _consent, _output)
    command(commands.purge_locks, _warehouse, _consent)
    command(commands.archive, _warehouse).add_argument(
        "--days",
        type=float,
        default=RETENTION_DAYS,
        help="how long records stay in the table",
    )
    command(commands.restore, _warehouse).add_argument(
        "day", type=date.fromisoformat, help="the UTC day of syncing, as YYYY-MM-DD"
    )
    command(commands.compact, _warehouse)
    command(commands.save_state, _tables, _output)
    command(commands.close_sessions, _tables, _output)
    command(commands.export_sessions, _any_tables, _report_folder)

    logs = command(commands.logs, _any_tables, _text_logs, _report_folder, _output)
    logs.add_argument(
        "--hours", type=float, default=24, help="how far back errors count"
    )
    logs.add_argument(
        "--errors-only", action="store_true", help="write the error timeline instead"
    )
    logs.add_argument(
        "--export-csv", metavar="FOLDER", help="also write the hourly rates"
    )

    command(commands.monitor, _any_tables, _text_logs, _report_folder, _output)

    search = command(commands.search, _any_tables, _text_logs, _output)
    search.add_argument("phrase")
    search.add_argument(
        "--kind", default="errors", help="search the files sync_KIND_*.log"
    )
    search.add_argument(
        "--context", type=int, default=5, help="lines to show on each side"
    )

    collect = command(commands.collect_logs, _warehouse, _log_file_choice, _pace)
    collect.add_argument("folder")
    collect.add_argument(
        "--name", default="collect_logs", help="a name of its own for each folder"
    )

    report = command(commands.report, _any_tables, _text_logs, _output)
    _add_function_choice(report, REPORTS)
    report.add_argument(
        "--hours", type=float, help="the period, for reports that have one"
    )

    command(commands.sql, _any_tables, _text_logs, _output).add_argument("query")

    stream = command(commands.stream, _warehouse, _pace)
    _add_function_choice(stream, {name: job for name, (job, _) in STREAMS.items()})
    stream.add_argument("--data", required=True, help=DATA_HELP)
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    return parser


def _add_function_choice(
    parser: ArgumentParser, functions: dict[str, Callable]
) -> None:
    """Take one of the names, and explain each by the first line of its function's docstring."""
    parser.add_argument(
        "name", choices=functions, metavar="NAME", help="one of those below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )


def _general(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="take this ISO time (UTC by default) as now",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help=WAREHOUSE_HELP)


def _tables(parser: ArgumentParser) -> None:
    _warehouse(parser)
    parser.add_argument("--data", help=DATA_HELP)


def _any_tables(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", help=WAREHOUSE_HELP)
    parser.add_argument("--data", help=DATA_HELP)


def _other_system(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=[table.name for table in CENTRAL_TABLES])
    parser.add_argument(
        "--format", default="jdbc", help="a Spark format, such as jdbc, csv or orc"
    )
    parser.add_argument(
        "--settings",
        required=True,
        type=lambda path: json.loads(Path(path).read_text()),
        help="a JSON file with the format's options, which keeps passwords off the command line",
    )


def _fleet(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument("--root", help="search this mounted folder for SQLite files")
    origin.add_argument(
        "--images", action="store_true", help="read the SQLite files in db_images"
    )
    parser.add_argument("--source-ip", help="the one machine that --root belongs to")
    parser.add_argument(
        "--database-path",
        default=FLEET_LAYOUT.database,
        help="a database's path within its node",
    )
    parser.add_argument(
        "--statuses",
        type=int,
        nargs="+",
        default=SYNCED_STATUSES,
        help="token statuses to sync",
    )
    parser.add_argument(
        "--whole-seconds",
        action="store_true",
        help="ignore fractions of seconds in file times",
    )
    parser.add_argument(
        "--node-programs",
        action="store_true",
        help="fetch live with each node's own store program",
    )
    _live_fetching(parser)


def _live_fetching(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--program", help="fetch unrecorded content live with this store program"
    )
    parser.add_argument(
        "--fetch-timeout",
        type=float,
        default=Fetcher.timeout_seconds,
        help="seconds per live call",
    )


def _text_logs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--logs-dir", help="read the text logs below this folder as log_lines"
    )
    _log_file_choice(parser)


def _log_file_choice(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pattern", default="*.log", help="which file names to read there"
    )
    parser.add_argument("--source-ip", help="the one machine that those logs belong to")


def _pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep running at this pace, such as '30 seconds'"
    )


def _consent(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--yes", action="store_true", help="confirm that rows may be deleted"
    )


def _report_folder(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="a new folder for the JSON report")


def _output(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group()
    target.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    target.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result as CSV instead"
    )
    target.add_argument(
        "--json", metavar="FOLDER", help="write the whole result as JSON instead"
    )
