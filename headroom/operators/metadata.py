"""Metadata tabs: ordered label-value rows in which jobs record their last run."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, inline, lit, struct, when

from headroom.functions.text import strip_text
from headroom.functions.times import format_timestamp, timestamp_literal, to_market_time

METADATA_SCHEMA = "row_no bigint, label string, label_value string"

# Labels read by dashboards: two are written by the load job and five by the publish job.
LOADED_UTC = "last_updated_utc"
LOADED_MARKET = "last_updated_pht"
PUBLISHED_UTC = "data_prep_last_updated_utc"
PUBLISHED_MARKET = "data_prep_last_updated_pht"
PUBLISHED_ROWS = "data_prep_rows"
UNMATCHED_RESOURCES = "data_prep_unmatched_resources"
LOOKUP_ID = "reference_gsheet_id"


def build_load_metadata(run_time: datetime) -> dict[str, Column]:
    """Return the metadata labels and values for a load run."""
    utc = timestamp_literal(run_time)
    return {
        LOADED_UTC: format_timestamp(utc),
        LOADED_MARKET: format_timestamp(to_market_time(utc)),
    }


def build_publish_metadata(
    run_time: datetime, n_rows: Column, n_unmatched: Column, lookup_id: str
) -> dict[str, Column]:
    """Return the metadata labels and values for a publish run."""
    utc = timestamp_literal(run_time)
    return {
        PUBLISHED_UTC: format_timestamp(utc),
        PUBLISHED_MARKET: format_timestamp(to_market_time(utc)),
        PUBLISHED_ROWS: n_rows,
        UNMATCHED_RESOURCES: n_unmatched,
        LOOKUP_ID: lit(lookup_id),
    }


def row_no_for_label(label: str) -> Column:
    """Return ``row_no`` for rows matching ``label``, ignoring surrounding whitespace, and null otherwise."""
    return when(strip_text("label") == label, col("row_no"))


def upsert_metadata(
    current_df: DataFrame,
    values: Mapping[str, Column],
    tabs: DataFrame | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Update the first row for each label, or append a row if there is none. Other rows are unchanged.

    By default ``current_df`` is a single tab. If it holds several, ``group_cols`` identifies them and
    ``tabs`` has one row per tab to update, whose columns ``values`` may reference.
    """
    first_row_nos = [F.min(row_no_for_label(label)) for label in values]
    positions = current_df.groupBy(*group_cols).agg(
        F.max("row_no").alias("_last"), array(*first_row_nos).alias("_found")
    )
    if tabs is not None:
        positions = tabs.join(positions, list(group_cols), "left")

    last_row_no = coalesce("_last", lit(-1))
    updates = []
    for index, (label, value) in enumerate(values.items()):
        existing_row_no = get("_found", index)
        last_row_no = last_row_no + existing_row_no.isNull().cast("int")
        row_no = coalesce(existing_row_no, last_row_no).alias("row_no")
        updates.append(
            struct(
                row_no, lit(label).alias("_label"), value.cast("string").alias("_value")
            )
        )

    merged_df = current_df.join(
        positions.select(*group_cols, inline(array(*updates))),
        [*group_cols, "row_no"],
        "full",
    )
    new_value = when(col("_label").isNull(), col("label_value")).otherwise(
        col("_value")
    )
    return merged_df.select(
        *group_cols,
        "row_no",
        coalesce("label", "_label").alias("label"),
        new_value.alias("label_value")
    )
