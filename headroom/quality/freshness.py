"""Freshness and completeness checks on the price table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, to_date, when

from headroom.functions.times import interval_literal, to_market_time
from headroom.market import INTERVAL
from headroom.operators.joins import lookup_join
from headroom.operators.ordering import add_preceding_max
from headroom.operators.series import SERIES_KEY, partition_series_by_day
from headroom.runtime import checkpoint


def compute_ingest_freshness(stored_prices: DataFrame) -> DataFrame:
    """Compute each load's ingestion lag and count its late rows, those older than the previous high-water mark."""
    run_key = "ingested_at_utc"
    event_time = col("time_interval")
    row_count = col("count")
    arrivals = checkpoint(
        stored_prices.filter(event_time.isNotNull() & col(run_key).isNotNull())
        .groupBy(run_key, event_time)
        .count()
    )
    latest_per_run = arrivals.groupBy(run_key).agg(F.max(event_time).alias("newest"))
    watermarks = add_preceding_max(
        latest_per_run, col("newest"), "mark", [run_key], to_date(run_key)
    ).select(run_key, "mark")
    lag_hours = (to_market_time(run_key) - event_time).cast("decimal(20,6)").cast(
        "double"
    ) / 3600
    return (
        lookup_join(arrivals, watermarks, [run_key])
        .groupBy(run_key)
        .agg(
            to_market_time(run_key).alias("ingested_at_market"),
            F.sum(row_count).alias("n_rows"),
            F.max(event_time).alias("newest_interval"),
            (F.sum(lag_hours * row_count) / F.sum(row_count)).alias("mean_lag_hours"),
            F.max(lag_hours).alias("max_lag_hours"),
            F.max("mark").alias("previous_mark"),
            F.sum(when(event_time < col("mark"), row_count).otherwise(0)).alias(
                "n_late"
            ),
        )
    )


def interval_gaps(
    series: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find gaps of at least one interval in each series. Gaps over ``max_gap`` count as inactivity and are ignored."""
    partitioned, day_window = partition_series_by_day(series, max_gap)
    consecutive_rows = partitioned.select(
        *SERIES_KEY,
        "is_context",
        lag("time_interval").over(day_window).alias("gap_after"),
        col("time_interval").alias("resumed_at"),
        lag("marginal_price").over(day_window).alias("price_before"),
        col("marginal_price").alias("price_after"),
    )
    elapsed = col("resumed_at") - col("gap_after")
    n_missing = (
        (floor(elapsed.cast("long") / INTERVAL.total_seconds()) - 1)
        .cast("int")
        .alias("n_missing")
    )
    gaps = consecutive_rows.filter(
        ~col("is_context")
        & elapsed.between(interval_literal(2 * INTERVAL), interval_literal(max_gap))
    )
    return gaps.select(
        *SERIES_KEY, "gap_after", "resumed_at", n_missing, "price_before", "price_after"
    )
