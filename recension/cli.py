"""Command-line interface. Run with `python -m recension <command>` or through `spark-submit`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension import tables
from recension.browsing import Reports
from recension.crime import REPORTS
from recension.jobs import code_list, exports, maintenance, staging
from recension.jobs.loading import Loader, daily_load
from recension.jobs.merging import read_history
from recension.operators.feed import FeedRequest
from recension.operators.ledger import LoadAttempt, LoadStatus
from recension.operators.paging import Page
from recension.plans.scratch import ScratchSpace
from recension.sources.landing import read_lines
from recension.sources.warehouse import Warehouse
from recension.spec import Rules, TableSpec
from recension.streaming.files import start_landing_stream

_Arguments = argparse.Namespace
_Command = Callable[[Warehouse, _Arguments], Sequence[LoadAttempt] | None]

_PAGED_REPORTS = {
    "change-list": Reports.change_list,
    "versions": Reports.versions,
    "deleted": Reports.deleted,
    "reclassified": Reports.reclassified,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if any file was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("recension").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"recension {arguments.command}").getOrCreate()
    attempts = arguments.run(Warehouse(spark, arguments.warehouse), arguments) or []
    for attempt in attempts:
        print(f"{attempt.filename}: {attempt.status}")
    return int(any(attempt.status is not LoadStatus.SUCCESS for attempt in attempts))


def _load(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Load one day's code file and report file."""
    attempt = daily_load(
        warehouse,
        arguments.landing,
        arguments.date,
        _build_rules(arguments),
        _build_spec(arguments),
    )
    return [attempt] if attempt else []


def _load_with_index(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Load reports at daily grain, tracking all columns, and update the shared location and time index."""
    loader = Loader.indexed(warehouse, arguments.landing, arguments.multiline)
    return (
        loader.load([REPORTS.filename(arguments.date)])
        if arguments.date
        else loader.catch_up()
    )


def _catch_up(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Load all pending code files and report files."""
    return _build_loader(warehouse, arguments).catch_up()


def _rebuild(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Rebuild the history from all code files and report files in the folder."""
    return _build_loader(warehouse, arguments).rebuild()


def _watch(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Load code files and report files as they land."""
    start_landing_stream(
        _build_loader(warehouse, arguments), arguments.every
    ).awaitTermination()


def _refresh_codes(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Upsert all code files into the stored code list."""
    return code_list.refresh_codes(warehouse, arguments.landing)


def _stage(warehouse: Warehouse, arguments: _Arguments) -> list[LoadAttempt]:
    """Archive report files as typed snapshots."""
    return staging.archive_snapshots(
        warehouse, arguments.landing, _build_spec(arguments), arguments.date
    )


def _quarantine(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Quarantine the invalid records in the given files."""
    with ScratchSpace(warehouse.spark) as scratch:
        lines_df = read_lines(
            warehouse.spark,
            arguments.landing,
            arguments.files,
            scratch,
            arguments.multiline,
        )
        staging.quarantine(warehouse, lines_df, _build_spec(arguments))
    _print_folders(warehouse, tables.QUARANTINE)


def _roll_back(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Roll back all loads at or after a timestamp."""
    maintenance.roll_back(warehouse, REPORTS, arguments.moment)


def _repair(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Repair duplicate versions, gaps and overlaps in the history."""
    maintenance.repair_history(warehouse, REPORTS)


def _rebuild_index(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Rebuild the report entries in the shared index from the history."""
    maintenance.rebuild_index(warehouse, REPORTS)


def _export(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Export all changed reports as JSON lines or, with --as-of, a point-in-time snapshot as CSV."""
    if arguments.as_of:
        exports.export_as_of(
            warehouse,
            read_history(warehouse.latest(), _build_spec(arguments)),
            arguments.as_of,
        )
    else:
        exports.export_histories(
            warehouse, read_history(warehouse.latest(), REPORTS, tables.CHANGED_RECORDS)
        )
    _print_folders(
        warehouse, exports.AS_OF_EXPORT if arguments.as_of else exports.HISTORY_EXPORT
    )


def _print_coverage(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Print the date range of the loaded data."""
    _print_page(Reports(warehouse.latest()).coverage())


def _print_report(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Print one page of a report as JSON lines."""
    parse_page = Page.parse_for_versions if arguments.name == "versions" else Page.parse
    page = parse_page(arguments.limit, arguments.offset, arguments.page)
    _print_page(
        _PAGED_REPORTS[arguments.name](Reports(warehouse.latest()), page).orderBy(
            "position"
        )
    )


def _print_detail(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Print each field of one changed report across its versions."""
    _print_page(Reports(warehouse.latest()).detail(arguments.id).orderBy("field_no"))


def _print_feed(warehouse: Warehouse, arguments: _Arguments) -> None:
    """Print one page of the changed-report feed as a JSON document."""
    request = FeedRequest(
        arguments.order_by, arguments.sort_order, arguments.limit, arguments.offset
    )
    print(Reports(warehouse.latest()).feed(request))


def _build_spec(arguments: _Arguments) -> TableSpec:
    return replace(REPORTS, multiline=arguments.multiline)


def _build_rules(arguments: _Arguments) -> Rules:
    return Rules(
        null_safe=arguments.null_safe,
        keep_first_absence=arguments.keep_first_absence,
        revive=arguments.revive,
        max_deleted_fraction=arguments.max_deleted_fraction,
    )


def _build_loader(warehouse: Warehouse, arguments: _Arguments) -> Loader:
    return Loader(
        warehouse, arguments.landing, _build_spec(arguments), _build_rules(arguments)
    )


def _print_page(page_df: DataFrame) -> None:
    for (line,) in page_df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _print_folders(warehouse: Warehouse, table: str) -> None:
    print(*warehouse.latest().folders(table), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recension", description="Track how a republished table changes."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing", required=True, help="the folder of dated CSV files"
    )
    rule_args = argparse.ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--null-safe",
        action="store_true",
        help="also version moves between null and a value",
    )
    rule_args.add_argument(
        "--keep-first-absence",
        action="store_true",
        help="date a deletion by its first day",
    )
    rule_args.add_argument(
        "--revive",
        action="store_true",
        help="lift deletion marks when a report returns",
    )
    rule_args.add_argument(
        "--max-deleted-fraction",
        type=float,
        help="refuse a file that lacks more of the live reports",
    )

    def add_command(
        name: str, handler: _Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of published tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, landing_args, csv_args, rule_args).add_argument(
        "--date", type=date.fromisoformat, help="default: today"
    )
    add_command("catch-up", _catch_up, landing_args, csv_args, rule_args)
    add_command("rebuild", _rebuild, landing_args, csv_args, rule_args)
    indexed_parser = add_command(
        "indexed-load", _load_with_index, landing_args, csv_args
    )
    indexed_parser.add_argument(
        "--date", type=date.fromisoformat, help="default: all outstanding days"
    )
    watch_parser = add_command("watch", _watch, landing_args, csv_args, rule_args)
    watch_parser.add_argument(
        "--every", help='e.g. "5 minutes"; default: stop when done'
    )
    add_command("refresh-codes", _refresh_codes, landing_args)
    add_command("stage", _stage, landing_args, csv_args).add_argument(
        "--date", type=date.fromisoformat, help="default: all days"
    )
    add_command("quarantine", _quarantine, landing_args, csv_args).add_argument(
        "files", nargs="+"
    )
    add_command("roll-back", _roll_back).add_argument(
        "moment", type=datetime.fromisoformat
    )
    add_command("repair", _repair)
    add_command("rebuild-index", _rebuild_index)
    add_command("export", _export, csv_args).add_argument(
        "--as-of", type=datetime.fromisoformat
    )
    add_command("coverage", _print_coverage)
    add_command("detail", _print_detail).add_argument("id", type=int)

    report_parser = add_command("report", _print_report)
    report_parser.add_argument("name", choices=_PAGED_REPORTS)
    for option in ("--page", "--limit", "--offset"):
        report_parser.add_argument(option)

    feed_parser = add_command("feed", _print_feed)
    feed_parser.add_argument("--order-by", default=FeedRequest.order_by)
    feed_parser.add_argument(
        "--sort-order", default=FeedRequest.sort_order, choices=("asc", "desc")
    )
    feed_parser.add_argument("--limit", default=FeedRequest.limit, type=int)
    feed_parser.add_argument("--offset", default=FeedRequest.offset, type=int)
    return parser
