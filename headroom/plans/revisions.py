"""SCD Type 2 history of the publisher's prices for each key, used to audit corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    to_date,
    when,
)

from headroom.layouts import PRICE_KEY
from headroom.operators.cleaning import get_finite_price_lines
from headroom.operators.dedup import first_per_key
from headroom.operators.frequent_keys import transform_per_price_key
from headroom.runtime import write_scratch_table
from headroom.sources.tables import Commit, DatePartitionedTable

HISTORY_SCHEMA = (
    "time_interval timestamp_ntz, resource_name string, commodity_type string, version_no int, "
    "marginal_price double, line_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)
_QUOTE_COLUMNS = (*PRICE_KEY, "marginal_price", "line_id", "valid_from")


def record_revisions(history: DatePartitionedTable, lines: DataFrame) -> Commit:
    """Merge prices from newly fetched raw lines into ``history``, closing the versions they supersede.

    Only date partitions referenced by ``lines`` are read and rewritten. Reloading lines is idempotent.
    """
    history.ensure(HISTORY_SCHEMA)
    quotes = (
        get_finite_price_lines(lines)
        .withColumnRenamed("fetched_at", "valid_from")
        .select(*_QUOTE_COLUMNS)
    )
    quotes, _ = write_scratch_table(quotes, "quotes")
    dates = history.dates_of(quotes)
    return history.replace_dates(
        dates,
        build_price_versions(
            history.read_dates(dates).select(*_QUOTE_COLUMNS).union(quotes)
        ),
    )


def build_price_versions(quotes: DataFrame) -> DataFrame:
    """Return the quotes that change their key's price, with ``version_no`` and ``valid_to`` assigned.

    Quotes with the same key and ``valid_from`` are deduplicated, keeping the highest ``line_id``.
    """
    return transform_per_price_key(
        quotes, _build_versions_single_pass, _build_versions_by_day
    )


def _build_versions_single_pass(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Build price versions with a single sort, since all three window steps share the same ordering."""
    price = col("marginal_price")
    valid_from = col("valid_from")
    key_window = Window.partitionBy(*keys).orderBy(valid_from, desc("line_id"))
    deduplicated = quotes.withColumn(
        "counts", ~valid_from.eqNullSafe(lag(valid_from).over(key_window))
    ).filter("counts")
    changes = deduplicated.withColumn(
        "changes", ~price.eqNullSafe(lag(price).over(key_window))
    ).filter("changes")
    version_no = row_number().over(key_window)
    valid_to = lead(valid_from).over(key_window)
    return changes.select(
        *PRICE_KEY,
        version_no.alias("version_no"),
        price,
        "line_id",
        valid_from,
        valid_to.alias("valid_to"),
    )


def _build_versions_by_day(quotes: DataFrame) -> DataFrame:
    """Build price versions for skewed keys by also partitioning on the date of ``valid_from``.

    The window over the whole key processes only one summary row per day.
    """
    price = col("marginal_price")
    day_keys = [*PRICE_KEY, "day"]
    day_window = Window.partitionBy(*day_keys).orderBy("valid_from")
    key_window = Window.partitionBy(*PRICE_KEY).orderBy("day")
    deduplicated = first_per_key(quotes, [*PRICE_KEY, "valid_from"], [desc("line_id")])
    with_previous_price = deduplicated.withColumn(
        "day", to_date("valid_from")
    ).withColumn("before", lag(price).over(day_window))
    candidates, _ = write_scratch_table(
        with_previous_price.filter(~price.eqNullSafe(col("before"))), "price-changes"
    )

    is_first_of_day = col("before").isNull()
    daily_summaries = candidates.groupBy(*day_keys).agg(
        count("*").alias("n"),
        min_by(price, "valid_from").alias("open"),
        max_by(price, "valid_from").alias("close"),
        F.min("valid_from").alias("first_at"),
        F.min(when(~is_first_of_day, col("valid_from"))).alias("second_at"),
    )
    matches_previous_close = col("carries_over")
    first_change_at = when(matches_previous_close, col("second_at")).otherwise(
        col("first_at")
    )
    day_boundaries = daily_summaries.withColumn(
        "carries_over", col("open").eqNullSafe(lag("close").over(key_window))
    ).select(
        *day_keys,
        matches_previous_close,
        F.sum(col("n") - matches_previous_close.cast("int"))
        .over(key_window)
        .alias("n_so_far"),
        col("n"),
        F.min(first_change_at)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_change"),
    )
    version_no = (col("n_so_far") - col("n") + row_number().over(day_window)).cast(
        "int"
    )
    valid_to = coalesce(lead("valid_from").over(day_window), "next_change")
    versions = candidates.join(day_boundaries, day_keys).withColumns(
        {"version_no": version_no, "valid_to": valid_to}
    )
    return versions.filter(~(is_first_of_day & matches_previous_close)).select(
        *PRICE_KEY, "version_no", price, "line_id", "valid_from", "valid_to"
    )
