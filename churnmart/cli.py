"""The command line: refresh or update a warehouse, and run queries or SQL on it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from churnmart.config import DEFAULTS, Calendar, Settings
from churnmart.plans import catalog, incremental, layout, reconciliation, refresh
from churnmart.queries.catalog import get_all_queries
from churnmart.runtime import build_session
from churnmart.sources import readers
from churnmart.sources.store import WriteConflictError, TableNotFoundError, TableStore

SOURCE_READERS = {
    "parquet": readers.staged_parquet,
    "csv": readers.staged_csv,
    "csv-crlf": lambda spark, folder: readers.staged_csv(spark, folder, "\r\n"),
    "catalog": readers.staged_catalog,
}


def _delivery(store: TableStore, args: argparse.Namespace) -> readers.Source:
    """Return the staging source. CSV is imported first: it is slow and a load reads it twice."""
    source = SOURCE_READERS[args.format](store.spark, args.delivery)
    if not args.format.startswith("csv"):
        return source
    refresh.import_staging(source, store)
    return layout.read_staging_layer(store)


def _refresh(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Rebuild the whole warehouse from a delivery."""
    store = TableStore(spark, args.warehouse)
    refresh.full_refresh(_delivery(store, args), store, settings, args.strict)
    return reconciliation.warehouse_report(store)


def _merge(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge a delivery into the warehouse, and update what it touches in every layer."""
    store = TableStore(spark, args.warehouse)
    return incremental.merge_delivery(_delivery(store, args), store, settings)


def _register(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Register the stored tables and both views in a database of Spark's catalog."""
    catalog.register_warehouse(
        TableStore(spark, args.warehouse), args.database, settings
    )
    return spark.sql(
        f"SHOW TABLES IN {catalog.quote_identifier(args.database)}"
    ).filter("NOT isTemporary")


def _query(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run one of the queries that `list` shows."""
    query = get_all_queries()[args.name]
    options = {"settings": settings, "output": args.output}
    accepted_names = options.keys() & inspect.signature(query).parameters.keys()
    return query(
        spark, args.data_dir, **{name: options[name] for name in accepted_names}
    )


def _sql(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a Spark SQL statement on the warehouse's tables and views."""
    refresh.register_session_views(TableStore(spark, args.warehouse), settings)
    return spark.sql(args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace, _: Settings) -> None:
    """Compact the named tables, and print the folders that the warehouse no longer uses."""
    store = TableStore(spark, args.warehouse)
    for table in args.tables:
        store.compact(table)
    for table in store.tables():
        for folder in store.unused_folders(table):
            print(folder)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    iso_date = date.fromisoformat
    iso_datetime = datetime.fromisoformat
    calendar = DEFAULTS.calendar
    parser = argparse.ArgumentParser(prog="churnmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the names and purposes of all queries.")

    def add_command(
        name: str, handler: Callable[..., DataFrame | None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--conf", type=_parse_setting, action="append", help="Spark KEY=VALUE"
        )
        subparser.add_argument(
            "--as-of", type=iso_date, default=now.date(), help="default: today, in UTC"
        )
        subparser.add_argument(
            "--loaded-at", type=iso_datetime, default=now, help="default: now, in UTC"
        )
        subparser.add_argument(
            "--calendar-start", type=iso_date, default=calendar.start
        )
        subparser.add_argument("--calendar-end", type=iso_date, default=calendar.end)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    merge_parser = add_command("merge", _merge)
    for load_parser in (refresh_parser, merge_parser):
        load_parser.add_argument(
            "delivery", help="folder, or catalog database, of the staged tables"
        )
        load_parser.add_argument("warehouse")
        load_parser.add_argument("--format", choices=SOURCE_READERS, default="parquet")
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on any violation"
    )

    register_parser = add_command("register", _register)
    register_parser.add_argument("warehouse")
    register_parser.add_argument("database")

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder of input tables, or a warehouse")
    query_parser.add_argument(
        "--output", help="folder for the tables that the query stores"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument("tables", nargs="*")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    try:
        calendar = Calendar(args.calendar_start, args.calendar_end)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("churnmart").setLevel(logging.INFO)
    settings = Settings(args.as_of, args.loaded_at, calendar)
    try:
        result = args.run(
            build_session(args.master, dict(args.conf or [])), args, settings
        )
    except (
        refresh.LoadValidationError,
        TableNotFoundError,
        WriteConflictError,
    ) as error:
        parser.exit(1, f"{args.command} failed: {error}\n")
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
