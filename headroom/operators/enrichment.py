"""Enrichment of prices with resource attributes: plant, unit, location, fuel and owner."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from headroom.functions.numbers import finite_or_null
from headroom.functions.text import resource_key, tidy_text
from headroom.layouts import (
    ATTRIBUTES,
    LOOKUP_COLUMNS,
    PUBLISHED_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
)
from headroom.operators.columns import drop_columns, reorder_columns, require_columns
from headroom.operators.dedup import first_per_key
from headroom.operators.filters import drop_blank_keys, fill_blank, filter_any_blank
from headroom.operators.joins import Lookup
from headroom.operators.periods import PERIOD_COLUMN, PeriodLookup, Periods

# Internal columns that are excluded from the published table.
UNPUBLISHED_COLUMNS = ("resource_type", "is_battery")

# Maximum number of unmatched names displayed per run; the stored report is always complete.
PREVIEW_SIZE = 50


def normalize_lookup_entries(entries_df: DataFrame) -> DataFrame:
    """Normalize resource list entries and add ``resource_key``. Entries without a name are dropped."""
    require_columns(entries_df, LOOKUP_COLUMNS, "the resource list")
    normalized_df = entries_df.withColumns(
        {name: tidy_text(name) for name in LOOKUP_COLUMNS}
    )
    keyed_df = normalized_df.withColumn("resource_key", resource_key("resource_name"))
    return drop_blank_keys(keyed_df, ["resource_key"])


def dedup_dimension(
    entries_df: DataFrame, order_by: Sequence[str] = ("entry_id",)
) -> DataFrame:
    """Deduplicate by ``resource_key``, keeping the entire first entry even if a later one is more complete."""
    return first_per_key(
        normalize_lookup_entries(entries_df), ["resource_key"], order_by
    )


def build_label_lookup(dimension_df: DataFrame) -> Lookup:
    """Build an attribute lookup from a dimension, for reuse across price tables or batches."""
    return Lookup(dimension_df.select("resource_key", *ATTRIBUTES), ["resource_key"])


def prune_label_lookup(prices_df: DataFrame, lookup: Lookup) -> Lookup:
    """Prune the lookup to the resources in ``prices_df``, which may make it small enough to broadcast."""
    keys_df = distinct_values(prices_df, "resource_name").select(
        resource_key("resource_name").alias("resource_key")
    )
    return Lookup(lookup.rows.join(keys_df, lookup.keys, "semi"), lookup.keys)


def build_period_lookup(
    prices_df: DataFrame, lookup: Lookup, periods: Periods
) -> PeriodLookup:
    """Build a lookup of the normalized names priced in each period, to avoid computing ``resource_key`` per price.

    Each name has at most one row per period, so a regular join is not skewed.
    """
    names_df = (
        periods.mark(prices_df)
        .select(PERIOD_COLUMN, tidy_text("resource_name").alias("resource_name"))
        .distinct()
    )
    enriched_df = names_df.withColumn(
        "resource_key", resource_key("resource_name")
    ).join(lookup.rows.hint("merge"), lookup.keys, "left")
    return PeriodLookup(enriched_df.drop("resource_key"), ["resource_name"], periods)


def enrich_prices(prices_df: DataFrame, lookup: Lookup | PeriodLookup) -> DataFrame:
    """Join resource attributes to prices and put the published columns first. No rows are dropped or duplicated.

    Existing attributes are overwritten, so that all historical rows reflect the current
    lookup. Unmatched resources get empty strings.
    """
    require_columns(prices_df, REQUIRED_PRICE_COLUMNS, "the price table")
    keyed_df = drop_columns(prices_df, [*ATTRIBUTES, *UNPUBLISHED_COLUMNS]).withColumns(
        {
            "resource_name": tidy_text("resource_name"),
            "resource_key": resource_key("resource_name"),
        }
    )
    enriched_df = fill_blank(lookup.join(keyed_df), ATTRIBUTES).drop("resource_key")
    return reorder_columns(enriched_df, PUBLISHED_COLUMNS)


def prepare_prices_for_publish(
    prices_df: DataFrame, lookup: Lookup | PeriodLookup
) -> DataFrame:
    """Apply ``enrich_prices`` and replace NaN and infinite prices with null, since spreadsheets reject them."""
    return enrich_prices(prices_df, lookup).withColumn(
        "marginal_price", finite_or_null("marginal_price")
    )


def enrich_summary(summary_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the five attributes to rows that are aggregated per ``resource_key``.

    Aggregating first removes hot keys, so a regular join is not skewed.
    """
    attributes_df = dimension_df.select(
        "resource_key", *ATTRIBUTES, lit(True).alias("is_listed")
    )
    enriched_df = summary_df.join(attributes_df, "resource_key", "left")
    return fill_blank(enriched_df, ATTRIBUTES).fillna({"is_listed": False})


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column without normalizing them."""
    return df.select(column).distinct()


def find_unmatched_names(published_df: DataFrame) -> DataFrame:
    """Return the distinct resource names in an enriched table that have at least one blank attribute."""
    return distinct_values(filter_any_blank(published_df, ATTRIBUTES), "resource_name")


def find_unmatched_names_by_lookup(prices_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Like ``find_unmatched_names``, but read only the name column and look up each distinct name once."""
    names_df = distinct_values(prices_df, "resource_name").withColumn(
        "resource_key", resource_key("resource_name")
    )
    return filter_any_blank(lookup.join(names_df), ATTRIBUTES).select("resource_name")
