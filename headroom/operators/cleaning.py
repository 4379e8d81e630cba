"""Cleaning and deduplication of raw prices, and detection of new rows for incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from headroom.functions.codes import battery_flag, commodity_name, map_region
from headroom.functions.numbers import is_finite, parse_price
from headroom.functions.text import null_if_empty, strip_text, tidy_text, title_case
from headroom.functions.times import (
    parse_timestamp,
    timestamp_literal,
    truncate_to_seconds,
)
from headroom.layouts import CLEAN_COLUMNS, PRICE_KEY, RAW_COLUMNS
from headroom.market import PUBLISHER, SOURCE_URL
from headroom.operators.columns import (
    lowercase_columns,
    require_columns,
    select_columns,
)
from headroom.operators.dedup import first_per_key
from headroom.operators.filters import (
    all_not_null,
    drop_blank_keys,
    filter_without_pushdown,
)

# Columns that must be non-null in a valid row; region and resource type are optional.
ESSENTIAL_COLUMNS = (*PRICE_KEY, "marginal_price")


def standardize_prices(raw_df: DataFrame) -> DataFrame:
    """Parse the six raw fields, map their codes and flag batteries. Other columns pass through.

    Column names are case-insensitive. Unparseable values become null; no rows are dropped.
    """
    raw_df = require_columns(lowercase_columns(raw_df), RAW_COLUMNS, "the raw lines")
    return raw_df.withColumns(
        {
            "time_interval": parse_timestamp("time_interval"),
            "region_name": map_region("region_name"),
            "commodity_type": commodity_name("commodity_type"),
            "resource_type": title_case("resource_type"),
            "resource_name": null_if_empty(strip_text("resource_name")),
            "marginal_price": parse_price("marginal_price"),
            "is_battery": battery_flag("resource_name"),
        }
    )


def drop_incomplete(
    standardized_df: DataFrame, subset: Sequence[str] = ESSENTIAL_COLUMNS
) -> DataFrame:
    """Drop rows without a complete key or a price. Zero, negative and infinite prices are kept."""
    return filter_without_pushdown(standardized_df, subset, all_not_null(subset))


def get_valid_lines(raw_df: DataFrame) -> DataFrame:
    """Standardize raw lines and keep those with a complete key and a price."""
    return drop_incomplete(standardize_prices(raw_df))


def get_finite_price_lines(raw_df: DataFrame) -> DataFrame:
    """Standardize raw lines and keep those with a complete key and a finite price."""
    is_valid = all_not_null(PRICE_KEY) & is_finite("marginal_price")
    return filter_without_pushdown(
        standardize_prices(raw_df), ESSENTIAL_COLUMNS, is_valid
    )


def dedup_prices(
    valid_df: DataFrame,
    input_order: Sequence[str] = ("line_id",),
    load_order: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the first row by region (ascending, nulls last) and then ``input_order``.

    For rows from multiple loads, ``load_order`` takes precedence so that the earliest load is preferred.
    """
    return first_per_key(
        valid_df, PRICE_KEY, [*load_order, asc_nulls_last("region_name"), *input_order]
    )


def add_lineage(
    df: DataFrame,
    run_time: datetime | Column,
    source: str = PUBLISHER,
    source_url: str = SOURCE_URL,
) -> DataFrame:
    """Add lineage columns: source, source URL and ingestion time (UTC, whole seconds)."""
    if isinstance(run_time, datetime):
        run_time = timestamp_literal(run_time.replace(microsecond=0))
    return df.withColumns(
        {
            "source": lit(source),
            "source_url": lit(source_url),
            "ingested_at_utc": run_time,
        }
    )


def clean_prices(
    raw_df: DataFrame,
    run_time: datetime | Column,
    input_order: Sequence[str] = ("line_id",),
    load_order: Sequence[str] = (),
) -> DataFrame:
    """Build the ten-column clean table: standardize, drop incomplete rows, deduplicate and add lineage."""
    deduped_df = dedup_prices(get_valid_lines(raw_df), input_order, load_order)
    return select_columns(add_lineage(deduped_df, run_time), CLEAN_COLUMNS)


def normalize_keys(stored_df: DataFrame) -> DataFrame:
    """Normalize stored keys to match the clean table: truncate timestamps to seconds and trim strings."""
    return require_columns(stored_df, PRICE_KEY, "the price table").withColumns(
        {
            "time_interval": truncate_to_seconds("time_interval"),
            "resource_name": tidy_text("resource_name"),
            "commodity_type": tidy_text("commodity_type"),
        }
    )


def get_rows_with_complete_keys(stored_df: DataFrame) -> DataFrame:
    """Normalize stored keys and keep the rows whose key is complete."""
    return drop_blank_keys(normalize_keys(stored_df), PRICE_KEY)


def get_existing_keys(stored_df: DataFrame) -> DataFrame:
    """Return the distinct complete keys of a price table with their row counts."""
    return (
        get_rows_with_complete_keys(stored_df)
        .groupBy(*PRICE_KEY)
        .agg(count("*").alias("n_rows"))
    )


def new_rows_only(clean_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the clean rows whose key is not stored yet. Existing keys are skipped even if the price differs."""
    # Both sides are already partitioned by the join key, so the sort-merge join needs no extra shuffle.
    return clean_df.join(
        get_existing_keys(stored_df).hint("merge"), list(PRICE_KEY), "left_anti"
    ).select(*clean_df.columns)


def high_water_mark(stored_df: DataFrame) -> DataFrame:
    """Return one row with ``latest_interval``: the latest timestamp among complete keys, or null if there are none."""
    return get_rows_with_complete_keys(stored_df).agg(
        F.max("time_interval").alias("latest_interval")
    )
