"""Audit reports on raw line cleaning: rejected lines, key conflicts, unmapped codes and row counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from headroom.functions.text import ColumnOrName
from headroom.layouts import PRICE_KEY, RAW_COLUMNS
from headroom.market import COMMODITY_NAMES, REGION_NAMES
from headroom.operators.cleaning import (
    ESSENTIAL_COLUMNS,
    normalize_keys,
    standardize_prices,
    get_valid_lines,
)
from headroom.operators.filters import all_not_null
from headroom.operators.joins import lookup_join

# Rejection reason for each column that is null after standardization, in order of precedence.
REJECTION_REASONS = {
    "time_interval": "bad_time",
    "resource_name": "no_resource",
    "commodity_type": "no_commodity",
    "marginal_price": "bad_price",
}


def _dedup_priority(*extra_columns: str) -> Column:
    """Build a struct whose minimum per key identifies the line that deduplication keeps."""
    return struct(
        col("region_name").isNull().alias("no_region"),
        "region_name",
        "line_id",
        *extra_columns
    )


def _has_multiple_values(column: ColumnOrName) -> Column:
    return F.min(column) != F.max(column)


def _find_conflicting_keys(
    valid_lines: DataFrame, has_conflict: Column, *aggregates: Column
) -> DataFrame:
    """Return the few keys with conflicting lines, to limit further checks. Rescans the input instead of copying it."""
    keys = valid_lines.groupBy(*PRICE_KEY).agg(
        has_conflict.alias("is_contested"), *aggregates
    )
    return keys.filter("is_contested").drop("is_contested")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning rejects, with the reason and, for duplicates, the retained line's ID.

    The retained line is looked up only for keys with multiple lines. A line delivered twice counts
    once and is not reported as a duplicate of itself.
    """
    raw_columns = ["line_id", "feed_id", "file_date", *RAW_COLUMNS]
    rejection_reason = coalesce(
        *[
            when(col(name).isNull(), reason)
            for name, reason in REJECTION_REASONS.items()
        ]
    )
    standardized = standardize_prices(lines.withColumn("raw", struct(*raw_columns)))
    checked_lines = standardized.select(
        "raw", "line_id", *PRICE_KEY, rejection_reason.alias("defect")
    )
    retained_line_id = F.min(_dedup_priority())["line_id"].alias("winner")
    duplicate_keys = _find_conflicting_keys(
        get_valid_lines(lines), _has_multiple_values("line_id"), retained_line_id
    )
    return (
        lookup_join(checked_lines, duplicate_keys, PRICE_KEY)
        .filter(col("defect").isNotNull() | (col("winner") != col("line_id")))
        .select(
            "raw.*",
            coalesce("defect", lit("duplicate_key")).alias("reason"),
            when(col("defect").isNull(), col("winner")).alias("winner_line_id"),
        )
        .distinct()
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with conflicting prices or regions, along with the values that deduplication keeps."""
    price = col("marginal_price")
    region = struct("region_name")
    valid_lines = get_valid_lines(lines).select(
        *PRICE_KEY, "line_id", "region_name", "marginal_price"
    )
    conflicting_keys = _find_conflicting_keys(
        valid_lines,
        _has_multiple_values(price) | _has_multiple_values(xxhash64("region_name")),
    )
    retained_line = F.min(_dedup_priority("marginal_price"))
    return (
        lookup_join(valid_lines, conflicting_keys, PRICE_KEY, "semi")
        .groupBy(*PRICE_KEY)
        .agg(
            count_distinct("line_id").alias("n_lines"),
            count_distinct(price).alias("n_prices"),
            count_distinct(region).alias("n_regions"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            retained_line["marginal_price"].alias("kept_price"),
            retained_line["region_name"].alias("kept_region"),
        )
    )


def find_unmapped_codes(lines: DataFrame) -> DataFrame:
    """Find unmapped region and commodity codes, with their line counts, feed counts and date ranges."""

    def extract_unmapped_code(field: str, code_map: Mapping[str, str]) -> Column:
        value = when(~col(field).isin(*code_map), col(field))
        return struct(lit(field).alias("field_name"), value.alias("raw_value"))

    codes = array(
        extract_unmapped_code("region_name", REGION_NAMES),
        extract_unmapped_code("commodity_type", COMMODITY_NAMES),
    )
    return (
        lines.select("line_id", "feed_id", "file_date", inline(codes))
        .filter(col("raw_value").isNotNull())
        .distinct()
        .groupBy("field_name", "raw_value")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("feed_id").alias("n_feeds"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def run_counts(lines: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Return one row of audit counts for a load, from fetched lines through to new keys.

    The two inputs are unioned and counted per key, which takes one scan of each and one shuffle.
    """
    incoming = standardize_prices(lines).select(
        *PRICE_KEY,
        lit(False).alias("is_stored"),
        all_not_null(ESSENTIAL_COLUMNS).alias("is_usable")
    )
    has_key = (
        col("time_interval").isNotNull()
        & (col("resource_name") != "")
        & (col("commodity_type") != "")
    )
    existing = normalize_keys(stored_prices).select(
        *PRICE_KEY, lit(True).alias("is_stored"), has_key.alias("is_usable")
    )
    is_stored = col("is_stored")
    is_usable = col("is_usable")
    key_counts = (
        incoming.unionByName(existing)
        .groupBy(*PRICE_KEY, is_usable)
        .agg(count_if(~is_stored).alias("n_lines"), count_if(is_stored).alias("n_rows"))
    )
    is_clean = is_usable & (col("n_lines") > 0)
    is_existing = is_usable & (col("n_rows") > 0)
    return key_counts.agg(
        zeroifnull(F.sum("n_lines")).alias("n_fetched"),
        zeroifnull(F.sum(when(is_usable, col("n_lines")))).alias("n_valid"),
        count_if(is_clean).alias("n_clean"),
        count_if(is_clean & ~is_existing).alias("n_new"),
        zeroifnull(F.sum("n_rows")).alias("n_stored"),
        count_if(is_existing).alias("n_stored_keys"),
        F.max(when(is_existing, col("time_interval"))).alias("latest_before"),
        F.max(when(is_usable, col("time_interval"))).alias("latest_after"),
    )
