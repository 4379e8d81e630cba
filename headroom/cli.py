"""The command line: ``python -m headroom <job> ...``, or the same under ``spark-submit``."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headroom.operators.metadata import METADATA_SCHEMA
from headroom.operators.ordering import publish_order
from headroom.plans import migration
from headroom.plans.catch_up import catch_up_daily_runs
from headroom.plans.dashboard import rebuild_dashboard
from headroom.plans.exports import (
    SPREADSHEET_CHUNK_ROWS,
    export_combined_csv,
    export_for_spreadsheet,
    export_repaired_sheets,
)
from headroom.plans.ingest import run_ingest
from headroom.plans.maintenance import (
    compact_prices,
    expire_old_versions,
    merge_price_corrections,
)
from headroom.plans.publish import load_lookup, read_published, run_enrich
from headroom.plans.refresh import daily_refresh
from headroom.plans.revisions import record_revisions
from headroom.plans.warehouse import Warehouse
from headroom.runtime import apply_local_defaults
from headroom.sources.downloads import LOG_SCHEMA, read_landing_folder
from headroom.sources.grids import read_workbook
from headroom.sources.ranges import LOOKBACK_DAYS, MISSING_LIMIT, Scan
from headroom.sources.tables import RETAINED_VERSIONS
from headroom.streaming.loading import stream_ingest
from headroom.streaming.runner import read_arrivals

QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "functions",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ready-made query of this name."""
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"headroom.{package}.queries")
        found = None if name.startswith("_") else getattr(module, name, None)
        if (
            getattr(found, "__module__", None) == module.__name__
            and found.__annotations__["return"] is DataFrame
        ):
            return found
    raise argparse.ArgumentTypeError(f"there is no query named {name}")


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment


def _read_downloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_landing_folder(spark, args.landing)
        if args.landing
        else spark.read.parquet(args.log)
    )


def _read_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_workbook(spark, args.workbook_csv)
        if args.workbook_csv
        else spark.read.parquet(args.workbooks)
    )


def _read_sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.sheets:
        return spark.read.parquet(args.sheets)
    sheet_id = col("tab_index").cast("long").alias("sheet_id")
    return read_workbook(spark, args.sheets_csv).select(sheet_id, "row_no", "cells")


def _build_scan(args: argparse.Namespace) -> Scan:
    end = args.end or args.run_time.date()
    return (
        Scan(args.start, end)
        if args.start
        else Scan.lookback(end, args.max_days, args.missing_limit)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load a lookback, or a fixed range of days, into the price table."""
    return run_ingest(
        _read_downloads(spark, args),
        Warehouse(spark, args.warehouse),
        args.run_time,
        _build_scan(args),
    )


def ingest_arrivals(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load only the downloads that have arrived since the last such run, whatever their day."""
    if args.landing:
        log = read_landing_folder(spark, args.landing, streaming=True)
    else:
        log = read_arrivals(spark, args.log, LOG_SCHEMA)
    warehouse = Warehouse(spark, args.warehouse)
    n_appended = stream_ingest(
        log, warehouse.location("arrivals_checkpoint"), warehouse, args.run_time
    )
    return f"Appended {n_appended} rows"


def import_sheets(spark: SparkSession, args: argparse.Namespace) -> object:
    """Add the price history that is kept in sheets to the price table."""
    return migration.import_sheets(
        _read_sheets(spark, args), Warehouse(spark, args.warehouse)
    )


def catch_up(spark: SparkSession, args: argparse.Namespace) -> object:
    """Make up for all daily loads over the dates of the downloads."""
    return f"Appended {catch_up_daily_runs(_read_downloads(spark, args), Warehouse(spark, args.warehouse))} rows"


def publish(spark: SparkSession, args: argparse.Namespace) -> object:
    """Relabel all stored prices and replace the published table."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_id = args.workbooks or args.workbook_csv
    return run_enrich(
        warehouse.prices.read(),
        _read_workbooks(spark, args),
        warehouse,
        args.run_time,
        lookup_id,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load, publish and rebuild the dashboard's views: the whole daily job."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_id = args.workbooks or args.workbook_csv
    log = _read_downloads(spark, args)
    books = _read_workbooks(spark, args)
    report = daily_refresh(log, books, warehouse, args.run_time, lookup_id, args.run_id)
    rebuild_dashboard(read_published(warehouse), warehouse)
    return report


def merge_corrections(spark: SparkSession, args: argparse.Namespace) -> object:
    """Give stored prices the value of the latest raw line of their key."""
    warehouse = Warehouse(spark, args.warehouse)
    commit = merge_price_corrections(
        warehouse.prices, spark.read.parquet(args.lines), warehouse.table("corrections")
    )
    return f"Corrected {commit.n_written} rows"


def record_history(spark: SparkSession, args: argparse.Namespace) -> object:
    """Add raw lines to the history of every price that each key has had."""
    history = Warehouse(spark, args.warehouse).dated_table("price_history")
    return f"Wrote {record_revisions(history, spark.read.parquet(args.lines)).n_written} versions"


def expire(spark: SparkSession, args: argparse.Namespace) -> object:
    """List, one per line, the paths that no kept version of any table needs, for you to remove."""
    return "\n".join(
        expire_old_versions(Warehouse(spark, args.warehouse).tables(), args.keep).left
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> object:
    """Rewrite the price table into one folder, with the earliest loaded row of each key."""
    warehouse = Warehouse(spark, args.warehouse)
    return f"Kept {compact_prices(warehouse.prices, warehouse.table('keyless_prices')).n_written} rows"


def export_downloads(spark: SparkSession, args: argparse.Namespace) -> object:
    """Export the raw records of a lookback, or a fixed range of days, as combined CSV."""
    export = export_combined_csv(
        _read_downloads(spark, args), _build_scan(args), args.output
    )
    return export.folder if export else "No file was found"


def export_published(spark: SparkSession, args: argparse.Namespace) -> object:
    """Export the published table as CSV chunks for a spreadsheet."""
    published = Warehouse(spark, args.warehouse).published.read()
    return export_for_spreadsheet(
        published, publish_order(published), args.output, args.rows_per_file
    ).folder


def export_metadata(spark: SparkSession, args: argparse.Namespace) -> object:
    """Export the times and counts of the last runs as CSV."""
    return export_for_spreadsheet(
        Warehouse(spark, args.warehouse).metadata.read(), ["row_no"], args.output
    ).folder


def repair_sheets(spark: SparkSession, args: argparse.Namespace) -> object:
    """Repair, relabel and sort price sheets, and export each with its stamped metadata tab as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    lookup_id = args.workbooks or args.workbook_csv
    dimension = load_lookup(_read_workbooks(spark, args), warehouse)
    if args.metadata:
        tabs = spark.read.parquet(args.metadata)
    else:
        tabs = spark.createDataFrame([], f"sheet_id bigint, {METADATA_SCHEMA}")
    grids = _read_sheets(spark, args)
    return export_repaired_sheets(
        grids, tabs, dimension, warehouse, args.run_time, args.output, lookup_id
    )


def query(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run a ready-made query on a dataset and write its result as Parquet to a new folder."""
    args.query(spark, args.dataset).write.parquet(args.output)
    return args.output


def _build_parser() -> argparse.ArgumentParser:
    downloads, workbooks, warehouse, clock, days, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    sheets, lines = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    source = downloads.add_mutually_exclusive_group(required=True)
    source.add_argument("--log", help="download log in Parquet")
    source.add_argument("--landing", help="folder of daily CSV files")
    lookup = workbooks.add_mutually_exclusive_group(required=True)
    lookup.add_argument(
        "--workbooks", help="cell grids of the lookup workbooks in Parquet"
    )
    lookup.add_argument(
        "--workbook-csv", help="folder with one CSV file per tab of the lookup workbook"
    )
    grids = sheets.add_mutually_exclusive_group(required=True)
    grids.add_argument("--sheets", help="cell grids of the price sheets in Parquet")
    grids.add_argument(
        "--sheets-csv",
        help="folder with one CSV file per price sheet, numbered from 0 by name",
    )
    lines.add_argument("--lines", required=True, help="raw price lines in Parquet")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the maintained tables"
    )
    clock.add_argument(
        "--run-time",
        type=_utc_time,
        default=datetime.now(UTC),
        help="ISO time in UTC; default now",
    )
    days.add_argument(
        "--start", type=date.fromisoformat, help="first day of a fixed range"
    )
    days.add_argument(
        "--end", type=date.fromisoformat, help="last day; default the date of the run"
    )
    days.add_argument(
        "--max-days", type=int, default=LOOKBACK_DAYS, help="length of a lookback"
    )
    days.add_argument(
        "--missing-limit",
        type=int,
        default=MISSING_LIMIT,
        help="missing days that end a lookback",
    )
    output.add_argument("--output", required=True, help="folder to write to")

    parser = argparse.ArgumentParser(
        prog="headroom", description="Load, publish and analyse reserve-market prices."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, parents=options
        )
        command.set_defaults(job=job)
        return command

    add(refresh, downloads, workbooks, warehouse, clock).add_argument(
        "--run-id", help="repeat it after a stop to skip the writes that had finished"
    )
    add(ingest, downloads, warehouse, clock, days)
    add(ingest_arrivals, downloads, warehouse, clock)
    add(catch_up, downloads, warehouse)
    add(publish, workbooks, warehouse, clock)
    add(import_sheets, sheets, warehouse)
    add(repair_sheets, sheets, workbooks, warehouse, clock, output).add_argument(
        "--metadata", help="the sheets' metadata tabs in Parquet"
    )
    add(merge_corrections, lines, warehouse)
    add(record_history, lines, warehouse)
    add(compact, warehouse)
    add(expire, warehouse).add_argument(
        "--keep", type=int, default=RETAINED_VERSIONS, help="versions to keep per table"
    )
    add(export_metadata, warehouse, output)
    add(export_downloads, downloads, clock, days, output)
    add(export_published, warehouse, output).add_argument(
        "--rows-per-file", type=int, default=SPREADSHEET_CHUNK_ROWS
    )
    ready_made = add(query, output)
    ready_made.add_argument("query", type=find_query, help="name of the query")
    ready_made.add_argument("dataset", help="folder with the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("headroom")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    apply_local_defaults(spark)
    print(args.job(spark, args))
