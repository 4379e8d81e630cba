"""The two base views of stored prices used by reports: by market and by resource series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
)

from headroom.functions.numbers import is_finite
from headroom.functions.text import resource_key, tidy_text
from headroom.functions.times import interval_literal, floor_time
from headroom.market import INTERVAL
from headroom.operators.filters import drop_blank_keys, fill_blank
from headroom.operators.ordering import storage_order

MARKET_KEY = ("region_name", "commodity_type")
SERIES_KEY = ("resource_name", "commodity_type")


def filter_timestamped_rows(stored_df: DataFrame) -> DataFrame:
    """Keep rows with a timestamp and add ``price_date``. A null region or commodity becomes an empty string."""
    timestamped_df = stored_df.filter(col("time_interval").isNotNull())
    return fill_blank(timestamped_df, MARKET_KEY).withColumn(
        "price_date", to_date("time_interval")
    )


def filter_priced_rows(stored_df: DataFrame) -> DataFrame:
    """Keep the rows from ``filter_timestamped_rows`` that have a finite price. Duplicate keys are retained."""
    return filter_timestamped_rows(stored_df).filter(is_finite("marginal_price"))


def with_resource_key(df: DataFrame) -> DataFrame:
    """Add ``resource_key`` and drop rows where it is blank."""
    return drop_blank_keys(
        df.withColumn("resource_key", resource_key("resource_name")), ["resource_key"]
    )


def filter_series_rows(stored_df: DataFrame) -> DataFrame:
    """Keep the rows from ``filter_priced_rows`` with a complete series key: trimmed resource name and commodity."""
    return drop_blank_keys(
        filter_priced_rows(stored_df).withColumns(
            {name: tidy_text(name) for name in SERIES_KEY}
        ),
        SERIES_KEY,
    )


def build_price_series(stored_df: DataFrame) -> DataFrame:
    """Deduplicate to one price per series and timestamp, keeping the earliest stored row."""
    sort_col, *tiebreakers = storage_order(stored_df)
    first_price = min_by(
        "marginal_price", struct(sort_col, *tiebreakers) if tiebreakers else sort_col
    ).alias("marginal_price")
    return (
        filter_series_rows(stored_df)
        .groupBy(*SERIES_KEY, "time_interval")
        .agg(first_price)
    )


def partition_series_by_day(
    series: DataFrame, lookback: timedelta
) -> tuple[DataFrame, WindowSpec]:
    """Partition series by day to spread large ones across tasks, and return the rows and the per-day window.

    Each ``day`` also gets copies, flagged ``is_context``, of the rows up to ``lookback`` before it starts.
    Looking back by at most ``lookback`` within a day therefore gives the same result as over the whole series.
    """
    row_date = to_date("time_interval")
    last_date = to_date(col("time_interval") + interval_literal(lookback))
    exploded_df = series.withColumn(
        "_ahead", explode(sequence(lit(0), datediff(last_date, row_date)))
    )
    flagged_df = exploded_df.withColumns(
        {"day": date_add(row_date, "_ahead"), "is_context": col("_ahead") > 0}
    )
    return flagged_df.drop("_ahead"), Window.partitionBy(*SERIES_KEY, "day").orderBy(
        "time_interval"
    )


def partition_series_by_interval_offset(
    series: DataFrame,
) -> tuple[DataFrame, WindowSpec]:
    """Partition series by ``track``, the offset within the market interval, and return the rows and their window.

    Each partition has at most 288 rows per day, regardless of the series' reporting frequency.
    """
    with_offset_df = series.withColumn(
        "track", col("time_interval") - floor_time("time_interval", INTERVAL)
    )
    return with_offset_df, Window.partitionBy(*SERIES_KEY, "track").orderBy(
        "time_interval"
    )
