"""Price sheet checks: freshness, reconciliation with the price table, and outdated labels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from headroom.functions.numbers import parse_price
from headroom.functions.text import or_empty, null_if_empty, strip_text
from headroom.functions.times import (
    parse_formatted_timestamp,
    parse_timestamp,
    timestamp_literal,
)
from headroom.layouts import ATTRIBUTES, PRICE_KEY
from headroom.operators.cleaning import ESSENTIAL_COLUMNS, get_rows_with_complete_keys
from headroom.operators.enrichment import build_label_lookup
from headroom.operators.filters import all_not_null
from headroom.operators.joins import Lookup, lookup_join
from headroom.operators.metadata import LOADED_UTC, PUBLISHED_UTC, row_no_for_label
from headroom.runtime import checkpoint


def check_sheet_freshness(
    metadata: DataFrame,
    sheets: DataFrame,
    now: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Use each sheet's metadata tab to check whether the load and publish jobs are up to date."""

    def get_timestamp(label: str) -> Column:
        return parse_formatted_timestamp(min_by("label_value", row_no_for_label(label)))

    run_times = metadata.groupBy("sheet_id").agg(
        get_timestamp(LOADED_UTC).alias("loaded_at"),
        get_timestamp(PUBLISHED_UTC).alias("published_at"),
    )
    loaded_at = col("loaded_at")
    published_at = col("published_at")
    health = (
        when(loaded_at.isNull(), "unknown")
        .when(loaded_at < timestamp_literal(now - max_age), "load_overdue")
        .when(published_at >= loaded_at, "ok")
        .otherwise("publish_behind")
    )
    return (
        sheets.select("sheet_id")
        .distinct()
        .join(run_times, "sheet_id", "full")
        .withColumn("health", health)
    )


def summarize_label_changes(sheet_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summarize the labels that republishing would add, change or erase, with affected row and sheet counts."""
    old_labels = [strip_text(name).alias(f"old_{name}") for name in ATTRIBUTES]
    label_counts = sheet_rows.groupBy("sheet_id", "resource_key", *old_labels).count()
    comparisons = [
        struct(
            lit(name).alias("attribute_name"),
            col(f"old_{name}").alias("old_value"),
            or_empty(name).alias("new_value"),
        )
        for name in ATTRIBUTES
    ]
    old_value = col("old_value")
    new_value = col("new_value")
    change_kind = (
        when(old_value == "", "added")
        .when(new_value == "", "erased")
        .otherwise("changed")
    )
    return (
        build_label_lookup(dimension)
        .join(label_counts)
        .select("sheet_id", "resource_key", "count", inline(array(*comparisons)))
        .filter(old_value != new_value)
        .groupBy(
            "resource_key",
            "attribute_name",
            old_value,
            new_value,
            change_kind.alias("change_kind"),
        )
        .agg(
            F.sum("count").alias("n_rows"), count_distinct("sheet_id").alias("n_sheets")
        )
    )


def reconcile_sheets(sheet_rows: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Reconcile each sheet with the price table, counting equal, different, absent and unreadable rows."""
    sheet_prices = checkpoint(
        sheet_rows.select(
            "sheet_id",
            parse_timestamp("time_interval").alias("time_interval"),
            null_if_empty("resource_name").alias("resource_name"),
            null_if_empty(strip_text("commodity_type")).alias("commodity_type"),
            parse_price("marginal_price").alias("marginal_price"),
        )
    )
    # Filter the price table to keys that appear in the sheets before deduplicating it.
    matched_prices = lookup_join(
        get_rows_with_complete_keys(stored_prices).select(*ESSENTIAL_COLUMNS),
        sheet_prices.select(*PRICE_KEY).distinct(),
        PRICE_KEY,
        "semi",
    )
    price_lookup = Lookup(
        matched_prices.distinct().withColumn("has_price", lit(True)), ESSENTIAL_COLUMNS
    )
    stored_keys = price_lookup.rows.select(
        *PRICE_KEY, lit(True).alias("has_key")
    ).distinct()
    match_status = (
        when(~all_not_null(ESSENTIAL_COLUMNS), "unreadable")
        .when(col("has_price"), "equal")
        .when(col("has_key"), "different")
        .otherwise("absent")
    )
    counts = [
        count_if(match_status == status).alias(f"n_{status}")
        for status in ("unreadable", "absent", "equal", "different")
    ]
    joined = lookup_join(price_lookup.join(sheet_prices), stored_keys, PRICE_KEY)
    return joined.groupBy("sheet_id").agg(count("*").alias("n_rows"), *counts)
