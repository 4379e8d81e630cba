"""CSV exports of raw downloads, the price table and repaired sheets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from headroom.functions.text import ColumnOrName
from headroom.operators.metadata import build_publish_metadata, upsert_metadata
from headroom.plans.publish import DEFAULT_LOOKUP_ID
from headroom.plans.republish import republish_sheets, count_republished_rows
from headroom.plans.warehouse import Warehouse
from headroom.runtime import write_scratch_table
from headroom.sources.csv_files import (
    CURRENT,
    CsvExport,
    replacing_export,
    sanitize_for_export,
)
from headroom.sources.downloads import RECORD_ORDER, parse_file_records_with_extras
from headroom.sources.grids import export_grids
from headroom.sources.ranges import Scan, cached_scan

# Maximum number of rows per spreadsheet import.
SPREADSHEET_CHUNK_ROWS = 5000
SHEET_TAB_KEY = ("sheet_id", "tab_name")


def export_combined_csv(
    download_log: DataFrame, scan: Scan, path: str
) -> CsvExport | None:
    """Export the raw records of all scanned files with all their columns, oldest day first.

    Return ``None`` without writing anything if the scan finds no files.
    """
    with cached_scan(download_log, scan) as files:
        if files.isEmpty():
            return None
        return CsvExport(download_log.sparkSession, path).replace(
            parse_file_records_with_extras(files).orderBy(*RECORD_ORDER)
        )


def export_for_spreadsheet(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    path: str,
    rows_per_file: int = SPREADSHEET_CHUNK_ROWS,
) -> CsvExport:
    """Export sorted rows in chunks that a spreadsheet can import, overwriting any previous export."""
    sanitized = sanitize_for_export(df.orderBy(*order_by))
    return CsvExport(df.sparkSession, path).replace(
        sanitized, rows_per_file, quote_empty=False
    )


def export_repaired_sheets(
    sheets: DataFrame,
    metadata: DataFrame,
    dimension: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    path: str,
    lookup_id: str = DEFAULT_LOOKUP_ID,
) -> str:
    """Repair, re-enrich and export every readable sheet with updated metadata; return the export directory.

    Tabs are written to ``sheet_id=<id>/tab_name=data/rows-00000.csv`` and the equivalent ``metadata``
    path. Very long tabs continue in ``rows-00001.csv``. Sheets with an unknown layout are recorded
    in the warehouse's ``unknown_sheets`` table.
    """
    republished = republish_sheets(sheets, dimension, warehouse)
    counts, _ = write_scratch_table(count_republished_rows(republished), "sheet-counts")
    publish_metadata = build_publish_metadata(
        run_time, col("n_rows"), col("n_unmatched"), lookup_id
    )
    upserted = upsert_metadata(
        metadata.join(counts, "sheet_id", "semi"),
        publish_metadata,
        counts,
        ["sheet_id"],
    )
    metadata_rows = upserted.select(
        "sheet_id", "row_no", array("label", "label_value").alias("cells")
    )
    data_rows = republished.read().withColumn("tab_name", lit("data"))
    tabs = data_rows.unionByName(metadata_rows.withColumn("tab_name", lit("metadata")))
    with replacing_export(warehouse.spark, path) as staging_path:
        export_grids(tabs, staging_path, by=SHEET_TAB_KEY, as_csv=True)
    return f"{path}/{CURRENT}"
