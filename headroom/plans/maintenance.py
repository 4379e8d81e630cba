"""Periodic maintenance of the append-only price table: corrections, compaction and version expiration."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    isnan,
    lit,
    struct,
    to_date,
    when,
)

from headroom.functions.times import extract_date_text
from headroom.layouts import PRICE_KEY, RAW_COLUMNS
from headroom.operators.cleaning import (
    normalize_keys,
    get_finite_price_lines,
    get_rows_with_complete_keys,
    standardize_prices,
)
from headroom.operators.columns import lowercase_columns, require_columns
from headroom.operators.dedup import first_per_key
from headroom.operators.filters import any_blank
from headroom.operators.frequent_keys import (
    transform_by_key_frequency,
    transform_per_price_key,
    sample_rows,
    sample_with_distinct_values,
)
from headroom.operators.joins import lookup_join
from headroom.operators.ordering import storage_order
from headroom.runtime import checkpoint
from headroom.sources.tables import (
    RETAINED_VERSIONS,
    Commit,
    DatePartitionedTable,
    ExpirationResult,
    Table,
)


def find_price_corrections(
    stored: DataFrame,
    lines: DataFrame,
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Return stored rows whose price differs from the latest raw line for their key, with ``row_id`` if present.

    Passing ``samples`` of both inputs avoids the scan for skewed keys. They affect partition balance, never results.
    """
    id_columns = [name for name in ("row_id", *PRICE_KEY) if name in stored.columns]
    price = col("marginal_price")
    is_line = col("is_line")
    latest_first = [desc("is_line"), desc("fetched_at"), desc("line_id")]

    def union_inputs(stored_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        existing = get_rows_with_complete_keys(stored_df).select(
            *id_columns, price, lit(False).alias("is_line")
        )
        incoming = get_finite_price_lines(raw_df).select(
            *PRICE_KEY, price, "fetched_at", "line_id", lit(True).alias("is_line")
        )
        return existing.unionByName(incoming, allowMissingColumns=True)

    def select_changes(matched: DataFrame) -> DataFrame:
        old_price = when(~isnan(price), price).alias("old_price")
        return matched.filter(~price.eqNullSafe(col("new_price"))).select(
            *id_columns, old_price, "new_price", "line_id"
        )

    def compare_with_window(df: DataFrame, keys: list[str]) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*latest_first)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        latest_values = {
            "new_price": first(when(is_line, price)).over(window),
            "line_id": first("line_id").over(window),
        }
        return select_changes(
            df.withColumns(latest_values).filter(
                ~is_line & col("new_price").isNotNull()
            )
        )

    def compare_with_join(df: DataFrame) -> DataFrame:
        latest_lines = first_per_key(df.filter(is_line), PRICE_KEY, latest_first)
        latest_prices = latest_lines.select(
            *PRICE_KEY, price.alias("new_price"), "line_id"
        )
        return select_changes(
            lookup_join(
                df.filter(~is_line).select(*id_columns, price),
                latest_prices,
                PRICE_KEY,
                "inner",
            )
        )

    samples = samples or (sample_rows(stored), sample_rows(lines))
    return transform_per_price_key(
        union_inputs(stored, lines),
        compare_with_window,
        compare_with_join,
        union_inputs(*samples),
    )


def merge_price_corrections(
    prices: DatePartitionedTable,
    lines: DataFrame,
    corrections: Table,
    compacted: bool = False,
) -> Commit:
    """Merge the publisher's late corrections, which ingestion ignores, into the price table.

    Overwrite ``corrections`` with this run's changes and return that commit. Only date partitions
    referenced by ``lines`` are read, and only those with a price change are rewritten.
    A freshly ``compacted`` table has one row per key, so it is not sampled for skewed keys.
    """
    line_dates, line_sample = _collect_dates_and_sample(prices, lines)
    stored = prices.read_dates(line_dates)
    stored_sample = stored.limit(0) if compacted else sample_rows(stored)
    commit = corrections.replace(
        find_price_corrections(stored, lines, samples=(stored_sample, line_sample))
    )
    if commit.n_written:
        changes = corrections.read()
        changed_dates = prices.dates_of(changes)
        prices.replace_dates(
            changed_dates,
            _apply_corrections(prices.read_dates(changed_dates), changes),
            grouped=True,
        )
    return commit


def _collect_dates_and_sample(
    prices: DatePartitionedTable, lines: DataFrame
) -> tuple[list[date], DataFrame]:
    """Collect all dates in ``lines`` and a row sample in one pass. Each distinct date string is parsed once."""
    raw_df = require_columns(lowercase_columns(lines), RAW_COLUMNS, "the raw lines")
    with_date_text = raw_df.select(
        *RAW_COLUMNS,
        "fetched_at",
        "line_id",
        extract_date_text("time_interval").alias("day"),
    )
    sample = checkpoint(sample_with_distinct_values(with_date_text, "day"))
    return (
        prices.dates_of(
            standardize_prices(sample.withColumn("time_interval", col("day")))
        ),
        sample,
    )


def _apply_corrections(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored rows with corrected prices, still grouped by date. Only rows that may change are shuffled.

    Keys are normalized for the join but keep their original values in the output.
    """

    def update_prices(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, changes.select(*PRICE_KEY, "new_price").distinct(), PRICE_KEY
        )
        updates = {
            "marginal_price": coalesce("new_price", "marginal_price"),
            "_date": to_date("time_interval"),
        }
        updated = (
            joined.select("row.*", "new_price").withColumns(updates).drop("new_price")
        )
        return updated.hint("rebalance", "_date").drop("_date")

    normalized = normalize_keys(stored.select(*PRICE_KEY, struct("*").alias("row")))
    return transform_by_key_frequency(
        normalized,
        PRICE_KEY,
        changes,
        0,
        rare=lambda df: df.select("row.*"),
        frequent=update_prices,
    )


def compact_prices(prices: Table, quarantine: Table) -> Commit:
    """Deduplicate a price table, normalizing its keys and keeping the first row per key.

    Rows with an incomplete key are first appended to ``quarantine``. The append is idempotent, so
    retrying a failed rewrite does not duplicate them.
    """
    stored = prices.read()
    has_incomplete_key = col("time_interval").isNull() | any_blank(
        ["resource_name", "commodity_type"]
    )
    sample = checkpoint(sample_rows(stored, also=has_incomplete_key))
    quarantine.append(
        sample.filter(has_incomplete_key),
        tag=f"{prices.path}@{prices.latest_commit().version}",
    )

    def deduplicate(df: DataFrame, keys: Sequence[str] = PRICE_KEY) -> DataFrame:
        return first_per_key(df, keys, storage_order(stored))

    return prices.replace(
        transform_per_price_key(
            get_rows_with_complete_keys(stored),
            deduplicate,
            deduplicate,
            get_rows_with_complete_keys(sample),
        )
    )


def expire_old_versions(
    tables: Iterable[Table], keep: int = RETAINED_VERSIONS
) -> ExpirationResult:
    """Delete files superseded by full or partial rewrites, retaining each table's last ``keep`` versions.

    Only files written by this process are deleted. Stale files from earlier runs are listed in
    ``left`` for the storage owner to clean up.
    """
    results = [table.expire(keep) for table in tables]
    return ExpirationResult(
        [path for result in results for path in result.removed],
        [path for result in results for path in result.left],
    )
