"""Predefined queries that run a batch job on a dataset in a scratch warehouse and return its output."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headroom.functions.times import timestamp_literal
from headroom.layouts import CLEAN_SCHEMA, PRICE_KEY, RAW_COLUMNS
from headroom.operators import queries as steps
from headroom.operators.enrichment import enrich_prices
from headroom.plans import (
    catch_up,
    dashboard,
    exports,
    ingest,
    maintenance,
    migration,
    publish,
    refresh,
    republish,
)
from headroom.plans.revisions import record_revisions
from headroom.plans.warehouse import Warehouse
from headroom.runtime import new_scratch_path
from headroom.sources import sheets, workbooks
from headroom.sources.dataset import AS_OF, load
from headroom.sources.downloads import FILE_KEY, read_daily_csv
from headroom.sources.grids import read_grid
from headroom.sources.ranges import Scan
from headroom.sources.tables import Table

logger = logging.getLogger(__name__)


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its price table seeded from the dataset's stored prices."""
    warehouse = Warehouse.scratch(spark)
    warehouse.prices.replace(load(spark, data_dir, "stored_prices").drop("row_id"))
    return warehouse


def _writable_copy(warehouse: Warehouse, data_dir: str, table_name: str) -> Table:
    table = warehouse.table(table_name)
    table.replace(load(warehouse.spark, data_dir, table_name))
    return table


def export_combined_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every feed's files in the lookback window as combined CSV, and read the raw fields back."""
    download_log = load(spark, data_dir, "daily_files")
    export = exports.export_combined_csv(
        download_log, Scan.lookback(AS_OF.date()), new_scratch_path(spark, "combined")
    )
    records = export.read() if export else read_daily_csv(download_log.limit(0))
    return records.select(*FILE_KEY, "line_no", *RAW_COLUMNS)


def sanitize_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price table as spreadsheet-safe CSV chunks, and read them back."""
    stored = load(spark, data_dir, "stored_prices")
    return (
        exports.export_for_spreadsheet(
            stored, ["row_id"], new_scratch_path(spark, "export")
        )
        .read()
        .fillna("")
    )


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load against the stored prices, and return the appended rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    report = ingest.run_ingest(load(spark, data_dir, "daily_files"), warehouse, AS_OF)
    return warehouse.prices.read_written(report.commit)


def backfill_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new price table from every file in the download log, and return it."""
    warehouse = Warehouse.scratch(spark)
    ingest.backfill(load(spark, data_dir, "daily_files"), warehouse, AS_OF)
    return warehouse.prices.read()


def catch_up_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price table as if the daily load had run on each day in the download log."""
    warehouse = Warehouse.scratch(spark)
    catch_up.catch_up_daily_runs(load(spark, data_dir, "daily_files"), warehouse)
    return warehouse.prices.read()


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty ten-column table, append the stored prices and reopen it."""
    table = Warehouse.scratch(spark).table("imported")
    table.ensure(CLEAN_SCHEMA).append(load(spark, data_dir, "stored_prices"))
    return table.ensure(CLEAN_SCHEMA).read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, append those with new keys to the price table, and return the full table."""
    prices = create_seeded_warehouse(spark, data_dir).prices
    ingest.append_new_keys(prices, steps.clean_prices(spark, data_dir))
    return prices.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the price table with its own enriched rows, and return it."""
    table = _writable_copy(Warehouse.scratch(spark), data_dir, "stored_prices")
    table.replace(enrich_prices(table.read(), steps.load_label_lookup(spark, data_dir)))
    return table.read()


def append_to_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, unenriched prices to a table with the published schema, and return the table."""
    table = Warehouse.scratch(spark).prices
    table.replace(steps.enrich_prices(spark, data_dir).drop("row_id"))
    append_result = ingest.append_new_keys(table, steps.clean_prices(spark, data_dir))
    logger.info(
        "Appended %d of %d clean rows",
        append_result.commit.n_written,
        append_result.n_offered,
    )
    return table.read()


def run_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored prices with labels from the workbooks, and return them in publish order."""
    warehouse = Warehouse.scratch(spark)
    publish.run_enrich(
        load(spark, data_dir, "stored_prices"),
        load(spark, data_dir, "lookup_sheets"),
        warehouse,
        AS_OF,
    )
    return publish.read_published_in_order(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and publish steps, and return the published table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    download_log = load(spark, data_dir, "daily_files")
    lookup_sheets = load(spark, data_dir, "lookup_sheets")
    refresh.daily_refresh(download_log, lookup_sheets, warehouse, AS_OF)
    return publish.read_published(warehouse)


def log_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job twice, and return the metrics for each run."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    download_log = load(spark, data_dir, "daily_files")
    lookup_sheets = load(spark, data_dir, "lookup_sheets")

    def run_refresh(run_no: int) -> DataFrame:
        report = refresh.daily_refresh(download_log, lookup_sheets, warehouse, AS_OF)
        ingest_report = report.load
        publish_report = report.publishing
        return spark.range(1).select(
            lit(run_no).alias("run_no"),
            *_counts(
                n_fetched=ingest_report.n_fetched,
                n_clean=ingest_report.n_clean,
                n_appended=ingest_report.n_appended,
            ),
            timestamp_literal(ingest_report.latest_before).alias("latest_before"),
            *_counts(
                n_lookup=publish_report.n_lookup,
                n_published=publish_report.n_rows,
                n_unmatched=publish_report.n_unmatched,
            ),
        )

    return run_refresh(1).union(run_refresh(2))


def _counts(**counts: int) -> list[Column]:
    return [lit(count).cast("long").alias(name) for name, count in counts.items()]


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's trend and spike views from the enriched prices, and return both."""
    return dashboard.rebuild_dashboard(
        steps.enrich_prices(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per resource from all valid workbooks, recording rejected workbooks separately."""
    return publish.load_lookup(
        load(spark, data_dir, "lookup_sheets"), Warehouse.scratch(spark), required=False
    )


def load_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable price sheets as one table, recording those with an unknown layout separately."""
    grids = load(spark, data_dir, "data_sheets")
    return sheets.load_stored_table(
        grids, republish.classify_sheets(grids, Warehouse.scratch(spark))
    )


def workbook_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per resource from all valid workbooks, without recording rejected workbooks."""
    return workbooks.load_dimension(
        workbooks.select_best_tabs(load(spark, data_dir, "lookup_sheets"))
    )


def republish_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, re-enrich, sort and rewrite every price sheet, and return their rows."""
    grids = load(spark, data_dir, "data_sheets")
    dimension = workbook_dimension(spark, data_dir)
    return republish.read_republished(
        republish.republish_sheets(grids, dimension, Warehouse.scratch(spark))
    )


def import_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical prices from the sheets into the price table, and return the appended rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    report = migration.import_sheets(load(spark, data_dir, "data_sheets"), warehouse)
    return warehouse.prices.read_written(report.commit)


def export_repaired_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every repaired sheet and its updated metadata tab as plain CSV, and read the files back."""
    grids = load(spark, data_dir, "data_sheets")
    metadata = load(spark, data_dir, "metadata_rows")
    dimension = workbook_dimension(spark, data_dir)
    path = new_scratch_path(spark, "repaired")
    export_dir = exports.export_repaired_sheets(
        grids, metadata, dimension, Warehouse.scratch(spark), AS_OF, path
    )
    return read_grid(spark, export_dir, exports.SHEET_TAB_KEY).withColumnRenamed(
        "row_no", "record_no"
    )


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the load time into every sheet's metadata tab, and return all tabs."""
    metadata = _writable_copy(Warehouse.scratch(spark), data_dir, "metadata_rows")
    republish.record_sheet_load(metadata, load(spark, data_dir, "data_sheets"), AS_OF)
    return metadata.read()


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the publish time and counts into each readable sheet's metadata tab, and return all tabs."""
    metadata = _writable_copy(Warehouse.scratch(spark), data_dir, "metadata_rows")
    counts = republish.sheet_counts(
        load(spark, data_dir, "data_sheets"), workbook_dimension(spark, data_dir)
    )
    republish.record_sheet_publish(metadata, counts, AS_OF)
    return metadata.read()


def merge_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected prices into a copy of the price table, and return the applied corrections."""
    warehouse = Warehouse.scratch(spark)
    prices = warehouse.prices
    corrections = warehouse.table("corrections")
    prices.replace(load(spark, data_dir, "stored_prices"))
    maintenance.merge_price_corrections(
        prices, load(spark, data_dir, "price_lines"), corrections
    )
    return corrections.read()


def compact_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the price table by key, and return it."""
    warehouse = Warehouse.scratch(spark)
    prices = _writable_copy(warehouse, data_dir, "stored_prices")
    maintenance.compact_prices(prices, warehouse.table("keyless_prices"))
    return prices.read()


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, compact, correct and publish again, expire the old versions, and return all rows still on disk."""
    warehouse = Warehouse.scratch(spark)
    lookup_sheets = load(spark, data_dir, "lookup_sheets")
    prices = warehouse.prices
    prices.replace(load(spark, data_dir, "stored_prices"))
    publish.run_enrich(prices.read(), lookup_sheets, warehouse, AS_OF)
    maintenance.compact_prices(prices, warehouse.table("keyless_prices"))
    corrections = warehouse.table("corrections")
    maintenance.merge_price_corrections(
        prices, load(spark, data_dir, "price_lines"), corrections, compacted=True
    )
    publish.run_enrich(prices.read(), lookup_sheets, warehouse, AS_OF)
    maintenance.expire_old_versions([prices, warehouse.published], keep=1)

    def read_rows_on_disk(table_name: str) -> DataFrame:
        df = warehouse.table(table_name).read_all_files()
        return df.select(
            lit(table_name).alias("table_name"), *PRICE_KEY, "marginal_price"
        )

    return read_rows_on_disk("prices").union(read_rows_on_disk("published"))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each key's price history in two batches, loading the latest month last."""
    history = Warehouse.scratch(spark).dated_table("price_history")
    lines = load(spark, data_dir, "price_lines")
    is_recent = col("fetched_at") >= timestamp_literal(AS_OF.replace(day=1, hour=0))
    for batch_filter in (~is_recent, is_recent):
        record_revisions(history, lines.filter(batch_filter))
    return history.read()
