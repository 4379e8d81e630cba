"""Predefined data-quality reports over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.queries import dedup_dimension
from headroom.operators.series import build_price_series
from headroom.plans import catch_up
from headroom.plans.queries import workbook_dimension
from headroom.plans.warehouse import Warehouse
from headroom.quality import feeds, freshness, lines, lookup, sheets
from headroom.sources.dataset import AS_OF, load
from headroom.sources.sheets import load_stored_table


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's distinct headers with their date range and missing required columns."""
    return feeds.detect_header_drift(load(spark, data_dir, "daily_files"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive missing days per feed, flagging outages long enough to stop a lookback."""
    return feeds.find_feed_outages(load(spark, data_dir, "daily_files"))


def file_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines added and removed between consecutive downloads of each file."""
    return feeds.diff_file_revisions(load(spark, data_dir, "daily_files"))


def unreached_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the usable files that the daily schedule missed, with the reason."""
    return catch_up.find_missed_files(load(spark, data_dir, "daily_files"))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected raw lines and their rejection reasons to a quarantine table, and return its contents."""
    quarantine = Warehouse.scratch(spark).table("quarantined_lines")
    quarantine.replace(lines.find_rejected_lines(load(spark, data_dir, "price_lines")))
    return quarantine.read()


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose raw lines conflict on price or region, along with the retained values."""
    return lines.find_key_conflicts(load(spark, data_dir, "price_lines"))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped region and commodity codes in the raw lines."""
    return lines.find_unmapped_codes(load(spark, data_dir, "price_lines"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of audit counts for loading the raw lines into the price table."""
    return lines.run_counts(
        load(spark, data_dir, "price_lines"), load(spark, data_dir, "stored_prices")
    )


def unmatched_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced resource names with missing or incomplete labels, numbered in sorted order."""
    return lookup.unmatched_resources(
        load(spark, data_dir, "stored_prices"), dedup_dimension(spark, data_dir)
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later resource list entries that conflict with the retained entry or would fill a blank in it."""
    return lookup.find_lookup_conflicts(load(spark, data_dir, "resource_list"))


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices with a complete, partial or missing lookup entry, by day and region."""
    return lookup.compute_lookup_coverage(
        load(spark, data_dir, "stored_prices"), dedup_dimension(spark, data_dir)
    )


def resource_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every priced or listed resource with its spelling statistics and first and last seen times."""
    return lookup.build_resource_inventory(
        load(spark, data_dir, "stored_prices"), load(spark, data_dir, "resource_list")
    )


def suggest_lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priced but unlisted resource, suggest a listed name that may be a misspelling of it."""
    stored_prices = load(spark, data_dir, "stored_prices")
    resource_list = load(spark, data_dir, "resource_list")
    return lookup.suggest_lookup_matches(stored_prices, resource_list)


def plant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listed resources into sites by shared or changed plant names."""
    return lookup.cluster_resources_by_plant(load(spark, data_dir, "resource_list"))


def stale_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the daily load and publish jobs are up to date for each sheet."""
    return sheets.check_sheet_freshness(
        load(spark, data_dir, "metadata_rows"),
        load(spark, data_dir, "data_sheets"),
        AS_OF,
    )


def relabel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labels that republishing would add, change or erase in the price sheets."""
    sheet_rows = load_stored_table(load(spark, data_dir, "data_sheets"))
    return sheets.summarize_label_changes(
        sheet_rows, workbook_dimension(spark, data_dir)
    )


def reconcile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet with the price table, counting equal, different, absent and unreadable rows."""
    sheet_rows = load_stored_table(load(spark, data_dir, "data_sheets"))
    return sheets.reconcile_sheets(sheet_rows, load(spark, data_dir, "stored_prices"))


def ingest_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag and number of late-arriving rows for each load."""
    return freshness.compute_ingest_freshness(load(spark, data_dir, "stored_prices"))


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short gaps in each price series, which suggest missing rows."""
    return freshness.interval_gaps(
        build_price_series(load(spark, data_dir, "stored_prices"))
    )
