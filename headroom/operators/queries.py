"""Predefined queries that run cleaning and enrichment on a dataset, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headroom.functions.text import resource_key
from headroom.layouts import (
    ATTRIBUTES,
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    LOOKUP_COLUMNS,
    PRICE_KEY,
    PUBLISHED_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
)
from headroom.operators import cleaning, columns, enrichment, filters, ordering
from headroom.operators.joins import Lookup
from headroom.sources.dataset import AS_OF, load


def standardize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line with typed values, codes mapped to names and a battery flag."""
    lines = load(spark, data_dir, "price_lines")
    return cleaning.standardize_prices(lines).select(
        "line_id", *RAW_COLUMNS, "is_battery"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized lines that have a complete key and a price."""
    return cleaning.drop_incomplete(standardize_prices(spark, data_dir))


def dedup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete lines to one per key."""
    return cleaning.dedup_prices(drop_incomplete(spark, data_dir))


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source, source URL and run time to the standardized lines."""
    return cleaning.add_lineage(standardize_prices(spark, data_dir), AS_OF)


def sort_for_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the standardized lines by time, region and input order."""
    return ordering.add_position_to_sorted(
        ordering.sort_for_ingest(standardize_prices(spark, data_dir), ["line_id"])
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw lines into the clean ten-column table, with one row per key."""
    return cleaning.clean_prices(load(spark, data_dir, "price_lines"), AS_OF)


def existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys of the price table, against which new rows are checked."""
    return cleaning.get_existing_keys(load(spark, data_dir, "stored_prices"))


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean prices whose key is not stored yet."""
    return cleaning.new_rows_only(
        clean_prices(spark, data_dir), load(spark, data_dir, "stored_prices")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp among the complete keys of the price table."""
    return cleaning.high_water_mark(load(spark, data_dir, "stored_prices"))


def dedup_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the resource list, keeping the first entry per resource."""
    dimension = enrichment.dedup_dimension(load(spark, data_dir, "resource_list"))
    return dimension.select("resource_key", "entry_id", *LOOKUP_COLUMNS)


def load_label_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    """Build the label lookup from the resource list."""
    return enrichment.build_label_lookup(dedup_dimension(spark, data_dir))


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored row's resource key to its attributes, which are null for unmatched keys."""
    facts = load(spark, data_dir, "stored_prices").select(
        "row_id", resource_key("resource_name").alias("resource_key")
    )
    return load_label_lookup(spark, data_dir).join(facts)


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored price with the plant, unit, fuel, owner and location of its resource."""
    enriched_df = enrichment.enrich_prices(
        load(spark, data_dir, "stored_prices"), load_label_lookup(spark, data_dir)
    )
    return enriched_df.select("row_id", *PUBLISHED_COLUMNS)


def sort_for_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the stored prices in the sort order of the published table."""
    return ordering.add_position_to_sorted(
        ordering.sort_for_publish(load(spark, data_dir, "stored_prices"), ["row_id"])
    )


def first_n_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first unmatched names in sorted order, as previewed by the publish job."""
    unmatched_names = enrichment.find_unmatched_names(enrich_prices(spark, data_dir))
    return ordering.first_n_sorted(
        unmatched_names, "resource_name", enrichment.PREVIEW_SIZE
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct spellings of resource names in the price table."""
    return enrichment.distinct_values(
        load(spark, data_dir, "stored_prices"), "resource_name"
    )


def filter_any_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched prices with at least one blank attribute."""
    return filters.filter_any_blank(enrich_prices(spark, data_dir), ATTRIBUTES)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entirely blank rows from the price sheets."""
    return filters.drop_blank_rows(load(spark, data_dir, "data_sheets"), ["cells"])


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stored prices in which any key column is null or empty."""
    return filters.drop_blank_keys(load(spark, data_dir, "stored_prices"), PRICE_KEY)


def fill_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing attributes in the resource list with empty strings."""
    return filters.fill_blank(load(spark, data_dir, "resource_list"), ATTRIBUTES)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after validating that it has the columns required for publishing."""
    return columns.require_columns(
        load(spark, data_dir, "stored_prices"), REQUIRED_PRICE_COLUMNS
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select exactly the ten clean columns from the price table."""
    return columns.select_columns(load(spark, data_dir, "stored_prices"), CLEAN_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the price table columns that publishing discards or replaces."""
    cols_to_drop = [*ATTRIBUTES, *enrichment.UNPUBLISHED_COLUMNS]
    return columns.drop_columns(load(spark, data_dir, "stored_prices"), cols_to_drop)


def reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table with its published columns first."""
    return columns.reorder_columns(
        load(spark, data_dir, "stored_prices"), PUBLISHED_COLUMNS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the resource list's columns to their display names."""
    return columns.rename_columns(load(spark, data_dir, "resource_list"))


def unique_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored name to its spelling in the resource list, which is renamed to ``resource_name_1``."""
    name_lookup = Lookup(
        dedup_dimension(spark, data_dir).select("resource_key", "resource_name"),
        ["resource_key"],
    )
    stored_df = load(spark, data_dir, "stored_prices").select("row_id", "resource_name")
    return columns.make_column_names_unique(
        name_lookup.join(
            stored_df.withColumn("resource_key", resource_key("resource_name"))
        )
    )


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the enriched prices to the clean ten-column schema by column name."""
    return columns.align_to_schema(
        enrich_prices(spark, data_dir), StructType.fromDDL(CLEAN_SCHEMA)
    )
