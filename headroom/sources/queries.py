"""Predefined queries over a dataset's downloads, workbooks and sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, posexplode, size

from headroom.layouts import PUBLISHED_COLUMNS
from headroom.runtime import new_scratch_path
from headroom.sources import (
    csv_files,
    downloads,
    grids,
    listing,
    ranges,
    sheets,
    workbooks,
)
from headroom.sources.dataset import load


def discover_base_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download directory from each crawled listing page."""
    pages = listing.discover_base_paths(load(spark, data_dir, "listing_pages"))
    return pages.select("page_id", "feed_id", "base_path", "used_fallback")


def day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate dates for each fetch request."""
    return ranges.day_range(load(spark, data_dir, "fetch_requests"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path, token and download URL of each requested file."""
    return listing.build_file_manifest(
        day_range(spark, data_dir), load(spark, data_dir, "listing_pages")
    )


def mark_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of the latest download for each feed and date."""
    return downloads.mark_available(load(spark, data_dir, "daily_files"))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested files that have no usable download yet, with their URLs."""
    return listing.find_pending_downloads(
        file_manifest(spark, data_dir), mark_available(spark, data_dir)
    )


def stop_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that each request loads before its lookback hits the limit of consecutive missing days."""
    return ranges.stop_after_gap(
        load(spark, data_dir, "fetch_requests"), load(spark, data_dir, "daily_files")
    )


def read_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all usable daily files, using each file's own header."""
    return downloads.read_daily_csv(load(spark, data_dir, "daily_files"))


def load_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records for each fetch request."""
    return ranges.load_date_range(
        load(spark, data_dir, "fetch_requests"), load(spark, data_dir, "daily_files")
    )


def union_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily file records with the raw ``price_lines`` table by column name."""
    return downloads.union_days(
        spark, [read_daily_csv(spark, data_dir), load(spark, data_dir, "price_lines")]
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw price lines as CSV and read them back unchanged. Nothing is written for empty input."""
    lines = load(spark, data_dir, "price_lines")
    export = csv_files.write_csv(lines, new_scratch_path(spark, "lines"))
    return export.read() if export else lines


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price sheets as headerless CSV and read them back as ordered rows of cells."""
    path = new_scratch_path(spark, "sheets")
    grids.export_grids(load(spark, data_dir, "data_sheets"), path)
    rows = grids.read_grid(spark, path)
    return rows.withColumnRenamed("row_no", "record_no").withColumn(
        "n_cells", size("cells")
    )


def grid_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each workbook tab with its header row. Headers differ between tabs, so the result has one row per cell."""
    workbook_rows = load(spark, data_dir, "lookup_sheets")
    rows = grids.align_rows_with_headers(
        workbook_rows, workbooks.detect_header_row(workbook_rows), workbooks.TAB_KEY
    )
    cells = rows.select("*", posexplode("names").alias("column_no", "column_name"))
    return cells.withColumn("cell", get("cells", "column_no")).drop("names", "cells")


def fit_row_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each price sheet row to the width of the published table."""
    return grids.fit_row_width(
        load(spark, data_dir, "data_sheets"), len(PUBLISHED_COLUMNS)
    )


def score_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each workbook row by how many of the six lookup column names it contains."""
    scored = workbooks.score_header_rows(load(spark, data_dir, "lookup_sheets"))
    return scored.select(*workbooks.TAB_KEY, "row_no", "score")


def detect_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each workbook tab."""
    headers = workbooks.detect_header_row(load(spark, data_dir, "lookup_sheets"))
    return headers.select(*workbooks.TAB_KEY, "tab_name", "header_row", "score")


def canonicalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of each workbook tab to unique canonical column names."""
    return workbooks.canonical_columns(load(spark, data_dir, "lookup_sheets"))


def select_best_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tab that contains each workbook's lookup table and report whether it can be loaded."""
    tabs = workbooks.select_best_tabs(load(spark, data_dir, "lookup_sheets"))
    return workbooks.validate_workbooks(tabs).drop("missing_columns")


def infer_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the layout of each price sheet from its first row."""
    return sheets.infer_layout(load(spark, data_dir, "data_sheets")).select(
        "sheet_id", "layout", "n_cells", "n_rows"
    )
