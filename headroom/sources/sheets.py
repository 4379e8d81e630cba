"""Load price tables from spreadsheets whose headers may be spelled differently, reordered or missing.

A sheets table has ``sheet_id``, ``row_no`` and ``cells``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lower, min_by, size, when

from headroom.functions.cells import (
    cells_at,
    is_blank_row,
    leftmost_indexes,
    find_missing_names,
    normalize_headers,
    string_array_literal,
)
from headroom.functions.text import or_empty, resource_key, strip_text, tidy_text
from headroom.layouts import (
    CLEAN_COLUMNS,
    LEGACY_PUBLISHED_COLUMNS,
    PUBLISHED_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
)
from headroom.market import PUBLISHER
from headroom.operators.enrichment import UNPUBLISHED_COLUMNS
from headroom.operators.joins import lookup_join

SHEET_COLUMNS = (*PUBLISHED_COLUMNS, *UNPUBLISHED_COLUMNS)
HEADERLESS_LAYOUTS = {
    "published": PUBLISHED_COLUMNS,
    "published_old": LEGACY_PUBLISHED_COLUMNS,
    "clean": CLEAN_COLUMNS,
}


def infer_layout(sheets: DataFrame, publisher: str = PUBLISHER) -> DataFrame:
    """Classify each sheet by its first row as ``headed``, a headerless layout, or ``unknown``.

    ``names`` holds the sheet's column names from left to right, and is null if they are unknown.
    """
    first_rows = sheets.groupBy("sheet_id").agg(
        F.min("row_no").alias("first_row"),
        min_by("cells", "row_no").alias("cells"),
        count("*").alias("n_rows"),
    )
    headers = normalize_headers("cells")
    width = size("cells")
    source, url = (
        lower(tidy_text(get("cells", LEGACY_PUBLISHED_COLUMNS.index(name))))
        for name in ("source", "source_url")
    )
    has_legacy_source_columns = (source == publisher.lower()) & url.startswith("http")
    layout = (
        when(size(find_missing_names(headers, REQUIRED_PRICE_COLUMNS)) == 0, "headed")
        .when(
            (width == len(LEGACY_PUBLISHED_COLUMNS)) & has_legacy_source_columns,
            "published_old",
        )
        .when(width == len(PUBLISHED_COLUMNS), "published")
        .when(width == len(CLEAN_COLUMNS), "clean")
        .otherwise("unknown")
    )
    column_names = when(col("layout") == "headed", headers)
    for layout_name, columns in HEADERLESS_LAYOUTS.items():
        column_names = column_names.when(
            col("layout") == layout_name, string_array_literal(columns)
        )
    return first_rows.withColumn("layout", layout).select(
        "sheet_id",
        "layout",
        width.alias("n_cells"),
        "n_rows",
        "first_row",
        column_names.alias("names"),
    )


def unknown_sheets(layouts: DataFrame) -> DataFrame:
    """Return the sheets that cannot be loaded because their layout is unknown, with their column and row counts."""
    return layouts.filter(col("layout") == "unknown").select(
        "sheet_id", "n_cells", "n_rows"
    )


def extract_sheet_rows(sheets: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract the data rows of sheets with known ``names`` into named string columns, and add a resource key.

    Cells beyond the width of a sheet's first row are ignored, and blank rows are dropped. Each row
    retains its ``cells`` and the remaining sheet metadata from ``layouts``.
    """
    known_layouts = layouts.filter(col("names").isNotNull())
    indexed_layouts = known_layouts.withColumn(
        "indexes", leftmost_indexes("names", SHEET_COLUMNS)
    ).drop("names")
    is_header = (col("layout") == "headed") & (col("row_no") == col("first_row"))
    is_blank = is_blank_row(F.slice("cells", 1, col("n_cells")))
    values = {
        name: or_empty(cell)
        for name, cell in cells_at("cells", "indexes", SHEET_COLUMNS).items()
    }
    raw_name = values["resource_name"]
    return (
        lookup_join(sheets, indexed_layouts, ["sheet_id"], "inner")
        .filter(~is_header & ~is_blank)
        .withColumns(
            {
                **values,
                "resource_name": strip_text(raw_name),
                "resource_key": resource_key(raw_name),
            }
        )
    )


def load_stored_table(sheets: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Load all readable sheets into one table, inferring their layouts if ``layouts`` is not provided."""
    rows = extract_sheet_rows(
        sheets, infer_layout(sheets) if layouts is None else layouts
    )
    return rows.select("sheet_id", "row_no", *SHEET_COLUMNS, "resource_key")
