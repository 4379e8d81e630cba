"""Extract the resource lookup table from manually maintained workbooks.

A workbooks DataFrame has ``book_id``, ``tab_index``, ``tab_name``, ``row_no`` and ``cells``.
The lookup table may be on any tab, start below title rows, and use alternative headings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    desc,
    get,
    posexplode,
    size,
    when,
)

from headroom.functions.cells import (
    canonicalize_headers,
    cells_at,
    is_blank_row,
    leftmost_indexes,
    find_missing_names,
    normalize_heading,
    make_names_unique,
)
from headroom.functions.text import or_empty
from headroom.layouts import LOOKUP_ALIASES, LOOKUP_COLUMNS
from headroom.operators.dedup import first_per_key
from headroom.operators.enrichment import dedup_dimension
from headroom.operators.joins import lookup_join

TAB_KEY = ("book_id", "tab_index")

# The number of leading rows to search for a header, and the minimum number of lookup columns it must contain.
HEADER_SEARCH_ROWS = 10
MIN_TABLE_SCORE = 4


def score_header_rows(workbooks_df: DataFrame) -> DataFrame:
    """Score each row as a candidate header, adding its canonical ``names``, ``missing`` columns and ``score``."""
    return (
        workbooks_df.withColumn("names", canonicalize_headers("cells", LOOKUP_ALIASES))
        .withColumn("missing", find_missing_names("names", LOOKUP_COLUMNS))
        .withColumn("score", len(LOOKUP_COLUMNS) - size("missing"))
    )


def detect_header_row(
    workbooks_df: DataFrame, group_keys: Sequence[str] = TAB_KEY
) -> DataFrame:
    """Return the highest-scoring leading row per tab or workbook, breaking ties by earliest position."""
    candidates_df = score_header_rows(
        workbooks_df.filter(col("row_no") < HEADER_SEARCH_ROWS)
    )
    headers_df = first_per_key(
        candidates_df, group_keys, [desc("score"), "tab_index", "row_no"]
    )
    return headers_df.withColumnRenamed("row_no", "header_row")


def canonical_columns(workbooks_df: DataFrame) -> DataFrame:
    """Return each tab's headings with their normalized names and unique canonical names."""
    columns = posexplode(make_names_unique("names")).alias("column_no", "column_name")
    heading = or_empty(get("cells", "column_no"))
    return (
        detect_header_row(workbooks_df)
        .select(*TAB_KEY, "cells", columns)
        .withColumns(
            {"heading": heading, "normalized_name": normalize_heading(heading)}
        )
        .select(*TAB_KEY, "column_no", "heading", "normalized_name", "column_name")
    )


def select_best_tabs(workbooks_df: DataFrame) -> DataFrame:
    """Return all rows of each workbook's highest-scoring tab, joined with its header metadata."""
    headers_df = detect_header_row(workbooks_df, ["book_id"]).select(
        *TAB_KEY,
        "tab_name",
        "header_row",
        "score",
        array_join("missing", ",").alias("missing_columns"),
        leftmost_indexes("names", LOOKUP_COLUMNS).alias("indexes"),
    )
    return lookup_join(workbooks_df.drop("tab_name"), headers_df, TAB_KEY, "inner")


def validate_workbooks(tabs_df: DataFrame) -> DataFrame:
    """Classify each tab from ``select_best_tabs`` as ``ok``, ``no_table``, ``empty`` or ``missing_columns``."""
    is_data_row = (col("row_no") > col("header_row")) & ~is_blank_row("cells")
    verdict = (
        when(col("score") < MIN_TABLE_SCORE, "no_table")
        .when(col("n_rows") == 0, "empty")
        .when(col("missing_columns") != "", "missing_columns")
        .otherwise("ok")
    )
    return (
        tabs_df.groupBy(*TAB_KEY, "tab_name", "header_row", "score", "missing_columns")
        .agg(count_if(is_data_row).alias("n_rows"))
        .withColumn("verdict", verdict)
    )


def rejected_workbooks(validation_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the reason and any missing columns."""
    return validation_df.filter(col("verdict") != "ok").select(
        "book_id", "tab_name", "verdict", "missing_columns"
    )


def load_dimension(tabs_df: DataFrame) -> DataFrame:
    """Build the resource dimension from the ``select_best_tabs`` tabs that have all required columns.

    Deduplicates by resource, keeping the entry with the lowest ``book_id``, then ``row_no``.
    """
    data_rows_df = tabs_df.filter(
        (col("missing_columns") == "") & (col("row_no") > col("header_row"))
    )
    entries_df = data_rows_df.withColumns(cells_at("cells", "indexes", LOOKUP_COLUMNS))
    precedence = ["book_id", "row_no"]
    return dedup_dimension(entries_df, precedence).select(
        "resource_key", *LOOKUP_COLUMNS, *precedence
    )
