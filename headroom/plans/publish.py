"""Publish job: enrich all stored prices from the current lookup and overwrite the published table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from headroom.functions.text import tidy_text
from headroom.layouts import REQUIRED_PRICE_COLUMNS
from headroom.operators.columns import (
    rename_columns,
    reorder_columns,
    require_columns,
    restore_column_names,
)
from headroom.operators.enrichment import (
    PREVIEW_SIZE,
    build_period_lookup,
    prune_label_lookup,
    prepare_prices_for_publish,
    build_label_lookup,
    find_unmatched_names_by_lookup,
)
from headroom.operators.joins import Lookup
from headroom.operators.metadata import build_publish_metadata
from headroom.operators.ordering import (
    first_n_sorted,
    add_position_from_files,
    publish_order,
    sort_for_publish,
    sort_then_enrich,
    storage_order,
)
from headroom.operators.periods import (
    PERIOD_COLUMN,
    PriceTableStats,
    build_balanced_periods,
    build_sort_periods,
    compute_price_table_stats,
)
from headroom.plans.warehouse import Warehouse
from headroom.runtime import checkpoint, checkpoint_with_metric
from headroom.sources.workbooks import (
    select_best_tabs,
    load_dimension,
    rejected_workbooks,
    validate_workbooks,
)

logger = logging.getLogger(__name__)

DEFAULT_LOOKUP_ID = "lookup_sheets"


class NoUsableLookupError(ValueError):
    """Raised when no workbook contains a complete lookup, since publishing would erase every label.

    ``rejected`` lists every workbook with its rejection reason. The message reports counts per
    reason, and the number of reasons is bounded by the subsets of the six lookup columns.
    """

    def __init__(self, rejected: DataFrame):
        reason_counts = sorted(
            rejected.groupBy("verdict", "missing_columns").count().collect()
        )
        details = "".join(
            f"; {n} {status}" + (missing and f" (no {missing})")
            for status, missing, n in reason_counts
        )
        super().__init__(
            f"None of {sum(n for _, _, n in reason_counts)} workbooks holds a usable lookup{details}"
        )
        self.rejected = rejected


@dataclass(frozen=True)
class PublishReport:
    """Metrics for a publish run. ``preview`` holds the first unmatched names in sorted order."""

    n_lookup: int
    n_rows: int
    n_unmatched: int
    preview: list[str]


def load_lookup(
    lookup_sheets: DataFrame, warehouse: Warehouse, required: bool = True
) -> DataFrame:
    """Load the resource dimension from all valid workbooks, recording the rest in ``rejected_workbooks``."""
    tabs = checkpoint(select_best_tabs(lookup_sheets))
    validation_results, n_valid = checkpoint_with_metric(
        validate_workbooks(tabs), count_if(col("verdict") == "ok")
    )
    rejected = rejected_workbooks(validation_results)
    if required and not n_valid:
        raise NoUsableLookupError(rejected)
    warehouse.table("rejected_workbooks").replace(rejected)
    return load_dimension(tabs)


def run_enrich(
    prices: DataFrame,
    lookup_sheets: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    lookup_id: str = DEFAULT_LOOKUP_ID,
    tag: str | None = None,
) -> PublishReport:
    """Overwrite the published table, report unmatched resources and update the metadata.

    Nothing is written if a required column is missing or no workbook is valid. Ties in the
    publish order are broken by ``row_id`` if present, otherwise by ingestion time.
    Table versions published by this process are expired, except for the latest two.
    """
    require_columns(prices, REQUIRED_PRICE_COLUMNS, "the price table")
    published = warehouse.published
    label_lookup = build_label_lookup(load_lookup(lookup_sheets, warehouse))
    if commit := published.commit_tagged(tag):
        resource_names = published.read()
    else:
        stats = compute_price_table_stats(prices)
        commit = published.replace(
            build_published_table(prices, label_lookup, stats), tag
        )
        resource_names = stats.names

    unmatched = find_unmatched_names_by_lookup(resource_names, label_lookup).orderBy(
        "resource_name"
    )
    n_unmatched = warehouse.unmatched.replace(unmatched, tag).n_written
    preview = first_n_sorted(warehouse.unmatched.read(), "resource_name", PREVIEW_SIZE)
    report = PublishReport(
        label_lookup.n_rows,
        commit.n_written,
        n_unmatched,
        [name for (name,) in preview.collect()],
    )
    warehouse.stamp(
        build_publish_metadata(
            run_time, lit(report.n_rows), lit(n_unmatched), lookup_id
        )
    )
    published.expire()
    logger.info("Published %s", report)
    return report


def build_published_table(
    prices: DataFrame, label_lookup: Lookup, stats: PriceTableStats | None = None
) -> DataFrame:
    """Enrich and sort the prices, then rename the columns to their display names.

    Prices are shuffled once, then joined to a lookup that is either broadcast or partitioned by period.
    A second shuffle is needed only if the lookup is large and the prices cannot be split into periods.
    Precomputed ``stats`` avoid the scans that collect resource names and determine the partitioning.
    """
    if not label_lookup.is_small:
        stats = stats or compute_price_table_stats(prices)
        label_lookup = prune_label_lookup(stats.names, label_lookup)
    if label_lookup.is_small:
        normalized = prices.withColumn("resource_name", tidy_text("resource_name"))
        order_by = [*publish_order(prices), *storage_order(prices)]
        periods = build_sort_periods(stats) if stats else None
        sorted_df = sort_then_enrich(
            normalized,
            order_by,
            lambda df: prepare_prices_for_publish(df, label_lookup),
            periods,
        )
    elif periods := build_balanced_periods(prices, stats):
        enriched = prepare_prices_for_publish(
            periods.deal(periods.mark(prices)),
            build_period_lookup(prices, label_lookup, periods),
        )
        sorted_df = enriched.drop(PERIOD_COLUMN).sortWithinPartitions(
            *publish_order(prices), *storage_order(prices)
        )
    else:
        sorted_df = sort_for_publish(
            prepare_prices_for_publish(prices, label_lookup),
            then_by=storage_order(prices),
        )
    return rename_columns(sorted_df.drop("row_id"))


def read_published(warehouse: Warehouse) -> DataFrame:
    """Read the published table with its internal column names restored."""
    return restore_column_names(warehouse.published.read())


def read_published_in_order(warehouse: Warehouse) -> DataFrame:
    """Read the table written by ``run_enrich``, adding each row's ``position`` in file order."""
    with_position = restore_column_names(
        add_position_from_files(warehouse.published.read())
    )
    return reorder_columns(with_position, ["position"])
