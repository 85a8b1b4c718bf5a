"""Command-line interface. Commands exit with code 1 on failure so that schedulers can detect it."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.functions.times import utc_now
from tidyvault.operators.constraints import ConstraintViolation
from tidyvault.plans.backups.restore import restore, verify
from tidyvault.plans.backups.store import BackupError, BackupStore
from tidyvault.plans.backups.take import back_up
from tidyvault.plans.loading.load import run_load
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.monitoring.alerts import (
    close_recovered_backup_alerts,
    raise_alerts,
)
from tidyvault.plans.monitoring.codes import ACTIVE, has_status
from tidyvault.plans.nightly.erasure import erase_emails
from tidyvault.plans.nightly.job import (
    LISTINGS,
    SUMMARIES,
    persistent_tables,
    load_delivered_files,
    run_nightly,
)
from tidyvault.plans.nightly.recovery import recover
from tidyvault.registry import all_queries
from tidyvault.session import build_session
from tidyvault.sources.schemas import CUSTOMER_DATABASE
from tidyvault.sources.tables import StoredTable, find_unreferenced_folders
from tidyvault.streaming.jobs import STREAMS, run_named_stream

Arguments = argparse.Namespace

# A command handler returns True on failure, and False or None on success.
Command = Callable[[Arguments], bool | None]

_HANDLED_ERRORS = (
    AnalysisException,
    BackupError,
    ConstraintViolation,
    OSError,
    StreamingQueryException,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return int(bool(args.command(args)))
    except _HANDLED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _init(args: Arguments) -> None:
    """Initialize a warehouse from existing Parquet data without copying it."""
    for name, table in persistent_tables(
        _open_warehouse(args, may_be_new=True)
    ).items():
        if path := getattr(args, name):
            print(f"{name}: {table.start_from(path).count()} rows")


def _ingest_csv(args: Arguments) -> None:
    """Append new CSV files from a folder to the raw table, quarantining malformed lines."""
    warehouse = _open_warehouse(args, may_be_new=True)
    with _report_rows_added(warehouse.file_records, warehouse.raw, warehouse.bad_lines):
        run_named_stream("ingest-csv", warehouse, args.folder)


def _ingest_batches(args: Arguments) -> None:
    """Append new Parquet batches to the raw table, rejecting those that exceed column widths."""
    warehouse = _open_warehouse(args, may_be_new=True)
    with _report_rows_added(warehouse.raw, warehouse.refused_batches):
        run_named_stream("ingest-batches", warehouse, args.folder)


def _load(args: Arguments) -> bool:
    """Standardize and validate all raw records, and add new valid customers to the clean table."""
    warehouse = _open_warehouse(args)
    result = (
        load_delivered_files(warehouse, args.files)
        if args.files
        else run_load(warehouse)
    )
    log_df = warehouse.log.read().filter(F.col("log_id") >= result.first_log_id)
    log_df.orderBy("log_id").show(truncate=False)
    return result.error is not None


def _backup(args: Arguments) -> bool:
    """Back up the raw, clean and log tables."""
    tables = persistent_tables(_open_warehouse(args))
    attempt = back_up(
        _open_backup_store(args), args.database, tables, args.to, args.type.upper()
    )
    print(
        f"attempt {attempt.log_id} {'failed' if attempt.error else 'stored'}: {attempt.path}"
    )
    return attempt.error is not None


def _restore(args: Arguments) -> None:
    """Restore the tables in a backup to a new folder."""
    store = _open_backup_store(args)
    backup = store.choose(args.database, args.log_id, args.at)
    print(
        f"restored {', '.join(restore(store, backup, args.to))} from backup {backup.log_id}"
    )


def _recover(args: Arguments) -> None:
    """Create a new warehouse from a backup, ready for further loads."""
    backup = recover(
        _open_warehouse(args, may_be_new=True),
        _open_backup_store(args),
        args.log_id,
        args.at,
    )
    print(f"recovered {backup.database} from backup {backup.log_id}")


def _erase(args: Arguments) -> None:
    """Erase the customers with the given emails and exclude them from future restores."""
    emails = _spark(args).read.parquet(args.emails)
    for name, row_count in erase_emails(
        _open_warehouse(args), _open_backup_store(args), emails
    ).items():
        print(f"{name}: {row_count} rows erased")


def _verify(args: Arguments) -> bool:
    """Read a backup in full and compare it with the live tables."""
    store = _open_backup_store(args)
    live_tables = persistent_tables(_open_warehouse(args))
    backup = store.choose(args.database, args.log_id, args.at)
    checks = [
        verify(store, backup, name, table.read()).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in live_tables.items()
    ]
    results = reduce(DataFrame.union, checks).collect()
    for result in results:
        print(", ".join(f"{name}={value}" for name, value in result.asDict().items()))
    return not all(result.identical for result in results)


def _update_alerts(args: Arguments) -> None:
    """Raise any missing alerts, and close those whose backup has since succeeded."""
    store = _open_backup_store(args)
    raised = raise_alerts(store.alerts, store.log()).row_count
    close_recovered_backup_alerts(store.alerts, store.log())
    print(
        f"{raised} raised, {store.alerts.read().filter(has_status(ACTIVE)).count()} still active"
    )


def _nightly(args: Arguments) -> bool:
    """Run the load and backup, then publish the reports."""
    folder = f"{args.reports}/{utc_now():%Y-%m-%d_%H-%M-%S}"
    (result,) = run_nightly(
        _open_warehouse(args), _open_backup_store(args), args.to, folder, full=args.full
    )
    print(f"backup: {result.attempt.path}\nreports: {folder}")
    return result.error is not None


def _report(args: Arguments) -> None:
    """Show a report on the stored tables, or the current output of a streaming job."""
    if args.name in STREAMS:
        _write_or_show(
            STREAMS[args.name].result(_open_warehouse(args, may_be_new=True)), args
        )
    else:
        _write_or_show(
            (SUMMARIES | LISTINGS)[args.name](
                _open_warehouse(args), _open_backup_store(args)
            ),
            args,
        )


def _unused(args: Arguments) -> None:
    """List the folders that the warehouse's tables no longer reference. Nothing is deleted."""
    for folder in find_unreferenced_folders(_spark(args), args.warehouse):
        print(folder)


def _stream(args: Arguments) -> None:
    """Run a streaming job over the files that arrive in an inbox folder."""
    run_named_stream(
        args.name, _open_warehouse(args, may_be_new=True), args.inbox, args.every
    )


def _query(args: Arguments) -> None:
    """Run a built-in query over a folder of Parquet tables, leaving that folder unchanged."""
    _write_or_show(all_queries()[args.name](_spark(args), args.data_dir), args)


def _queries(args: Arguments) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0].replace('``', '')}")


def _spark(args: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )


def _open_warehouse(args: Arguments, may_be_new: bool = False) -> Warehouse:
    """Open the warehouse, which must already exist unless ``may_be_new`` is set.

    This prevents a mistyped path from being treated as an empty warehouse and backed up.
    """
    warehouse = Warehouse(
        _spark(args),
        args.warehouse,
        database=args.database,
        check_widths=not args.no_width_check,
    )
    if not (
        may_be_new
        or any(t.version().number for t in persistent_tables(warehouse).values())
    ):
        raise FileNotFoundError(
            f"there is no warehouse in {args.warehouse}; init or ingest first"
        )
    return warehouse


def _open_backup_store(args: Arguments) -> BackupStore:
    return BackupStore(_spark(args), args.store)


@contextmanager
def _report_rows_added(*tables: StoredTable) -> Iterator[None]:
    initial_counts = [table.count() for table in tables]
    yield
    for table, initial_count in zip(tables, initial_counts):
        print(f"{table.spec.name}: {table.count() - initial_count} rows added")


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidyvault", description="Clean, load and back up customers."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parser.set_defaults(database=CUSTOMER_DATABASE)

    warehouse, store, target, selector, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the customer tables"
    )
    warehouse.add_argument(
        "--no-width-check", action="store_true", help="let no width fail a job"
    )
    store.add_argument("--store", required=True, help="folder of the backup records")
    store.add_argument(
        "--database", default=CUSTOMER_DATABASE, help="name in the backup records"
    )
    target.add_argument("--to", required=True, help="folder to write to")
    selector_group = selector.add_mutually_exclusive_group()
    selector_group.add_argument(
        "--log-id", type=int, help="the backup of this attempt (default: the last)"
    )
    selector_group.add_argument(
        "--at",
        type=_parse_utc_time,
        help="the last backup by this time, by default UTC",
    )
    output.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    output.add_argument("--rows", type=int, default=20, help="rows to print otherwise")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    init = add_command("init", _init, warehouse)
    for name in ("raw", "clean", "log"):
        init.add_argument(
            f"--{name}", help=f"Parquet data that the {name} table starts as"
        )
    add_command("ingest-csv", _ingest_csv, warehouse).add_argument("folder")
    add_command("ingest-batches", _ingest_batches, warehouse).add_argument("folder")
    add_command("load", _load, warehouse).add_argument(
        "--files", help="CSV folder to ingest first"
    )
    backup = add_command("backup", _backup, warehouse, store, target)
    backup.add_argument(
        "--type", choices=["full", "differential", "test"], default="full"
    )
    add_command("restore", _restore, store, selector, target)
    add_command("recover", _recover, warehouse, store, selector)
    add_command("erase", _erase, warehouse, store).add_argument(
        "emails", help="Parquet with column email"
    )
    add_command("verify", _verify, warehouse, store, selector)
    add_command("update-alerts", _update_alerts, store)
    nightly = add_command("nightly", _nightly, warehouse, store, target)
    nightly.add_argument(
        "--reports", required=True, help="folder for the dated reports"
    )
    nightly.add_argument(
        "--full", action="store_true", help="take a full backup in any case"
    )
    report = add_command("report", _report, warehouse, store, output)
    report.add_argument("name", choices=[*SUMMARIES, *LISTINGS, *STREAMS])
    add_command("unused", _unused, warehouse)
    stream = add_command("stream", _stream, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    query = add_command("query", _query, output)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    add_command("queries", _queries)
    return parser
