"""Idempotent ingestion of daily files into the price table. Rerunning a load adds no rows."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, collect_set, count, to_date

from headroom.layouts import CLEAN_SCHEMA, RAW_COLUMNS
from headroom.operators.cleaning import clean_prices, high_water_mark, new_rows_only
from headroom.operators.columns import MissingColumnsError
from headroom.operators.metadata import build_load_metadata
from headroom.plans.warehouse import Warehouse
from headroom.runtime import cached
from headroom.sources.downloads import (
    RECORD_ORDER,
    parse_file_records,
    lowercase_headers,
)
from headroom.sources.ranges import Scan, cached_scan
from headroom.sources.tables import Commit, DatePartitionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Appended:
    """Result of an append: the input row count and the commit containing the new rows."""

    n_offered: int
    commit: Commit


@dataclass(frozen=True)
class IngestReport:
    """Metrics for an ingest run. ``commit`` references the appended rows."""

    n_fetched: int
    n_clean: int
    n_appended: int
    latest_before: datetime | None
    commit: Commit = field(repr=False)


def append_new_keys(
    table: DatePartitionedTable, clean_df: DataFrame, tag: str | None = None
) -> Appended:
    """Append rows whose key is not yet in the table. ``clean_df`` must have one row per key.

    Only the key columns of the batch's date partitions are read from the table, so the cost of a
    load does not grow with older history.
    """
    table.ensure(clean_df.schema)
    with cached(clean_df) as batch:
        n_input_rows, dates = batch.agg(
            count("*"), collect_set(to_date(table.column))
        ).first()
        return Appended(
            n_input_rows,
            table.append(new_rows_only(batch, table.read_dates(dates)), tag),
        )


def run_ingest(
    download_log: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    scan: Scan | None = None,
    tag: str | None = None,
) -> IngestReport:
    """Clean the scanned files, append rows with new keys and update the metadata.

    ``scan`` defaults to the standard lookback from the date of ``run_time``, which is in UTC. Missing
    tables are created. Existing rows are never updated, even if a file corrects them.
    """
    scan = scan or Scan.lookback(run_time.date())
    prices = warehouse.prices.ensure(CLEAN_SCHEMA)
    previous_high_water_mark = _get_high_water_mark(prices)
    with cached_scan(download_log, scan) as files:
        n_fetched = _validate_and_count_records(files)
        append_result = append_new_keys(
            prices, clean_prices(parse_file_records(files), run_time, RECORD_ORDER), tag
        )
    warehouse.stamp(build_load_metadata(run_time))
    commit = append_result.commit
    report = IngestReport(
        n_fetched,
        append_result.n_offered,
        commit.n_written,
        previous_high_water_mark,
        commit,
    )
    logger.info("Loaded %s to %s: %s", scan.start, scan.end, report)
    return report


def backfill(
    download_log: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    start: date = date.min,
    end: date = date.max,
) -> IngestReport:
    """Load a fixed date range, by default all available dates. Outages do not stop the scan early."""
    return run_ingest(download_log, warehouse, run_time, Scan(start, end))


def _get_high_water_mark(prices: DatePartitionedTable) -> datetime | None:
    """Return the latest stored timestamp. Older partitions are read only if the latest has no complete key."""
    (latest_timestamp,) = high_water_mark(
        prices.read_dates(prices.dates()[-1:])
    ).first()
    return latest_timestamp or high_water_mark(prices.read()).first()[0]


def _validate_and_count_records(files: DataFrame) -> int:
    """Count the records, raising an error if a required column is missing from every file."""
    column_checks = [
        bool_or(array_contains("names", name)).alias(name) for name in RAW_COLUMNS
    ]
    summary = (
        files.withColumn("names", lowercase_headers())
        .agg(F.sum("n_rows").alias("n"), *column_checks)
        .first()
    )
    missing = [name for name in RAW_COLUMNS if summary[name] is False]
    if missing:
        raise MissingColumnsError("all fetched files", missing)
    return summary["n"] or 0
