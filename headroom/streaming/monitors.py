"""Streaming summary tables that accept arbitrarily late data.

Without a watermark, nothing could be evicted from a state store, so the summary table itself holds
the state: each micro-batch is aggregated separately and merged into it in one tagged, atomic write.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, desc, lit, when

from headroom.functions.text import or_empty
from headroom.functions.times import (
    date_literal,
    interval_literal,
    floor_time,
    hour_start,
)
from headroom.layouts import PRICE_KEY
from headroom.market import SPIKE_PRICE
from headroom.operators.cleaning import get_finite_price_lines
from headroom.operators.dedup import first_per_key, get_latest_candidates
from headroom.operators.series import MARKET_KEY, SERIES_KEY, filter_priced_rows
from headroom.plans.ingest import append_new_keys
from headroom.runtime import cached
from headroom.sources.downloads import is_good_reply
from headroom.sources.ranges import MISSING_LIMIT
from headroom.sources.tables import DatePartitionedTable, Table
from headroom.streaming.runner import drain

HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, region_name string, commodity_type string, "
    "n_prices bigint, mean_price double, min_price double, max_price double"
)
ALERT_SCHEMA = (
    "region_name string, commodity_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_rows bigint, peak_price double"
)
FEED_STATUS_SCHEMA = (
    "feed_id bigint, n_fetches bigint, n_failed bigint, newest_file date, last_good_at timestamp_ntz, "
    "is_silent boolean"
)


def _merge_into(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    tag: str,
) -> None:
    table.replace(merge_fn(table.read().unionByName(updates_df)), tag)
    table.expire()


def stream_hourly_prices(
    lines_df: DataFrame,
    checkpoint_dir: str,
    hourly_table: Table,
    dedup_table: DatePartitionedTable,
) -> None:
    """Maintain hourly statistics per market in ``hourly_table``; ``dedup_table`` stores the first line per key."""
    hourly_table.ensure(HOURLY_SCHEMA)

    def merge_hourly_stats(partial_stats_df: DataFrame) -> DataFrame:
        return partial_stats_df.groupBy("hour_start", *MARKET_KEY).agg(
            F.sum("n_prices").alias("n_prices"),
            (F.sum(col("mean_price") * col("n_prices")) / F.sum("n_prices")).alias(
                "mean_price"
            ),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        deduped_df = first_per_key(
            get_finite_price_lines(batch_df), PRICE_KEY, ["fetched_at", "line_id"]
        )
        append_result = append_new_keys(
            dedup_table,
            deduped_df.select(*PRICE_KEY, "region_name", "marginal_price"),
            tag,
        )
        updates_df = dedup_table.read_written(append_result.commit).select(
            hour_start("time_interval").alias("hour_start"),
            or_empty("region_name").alias("region_name"),
            "commodity_type",
            lit(1).alias("n_prices"),
            *[
                col("marginal_price").alias(name)
                for name in ("mean_price", "min_price", "max_price")
            ],
        )
        _merge_into(hourly_table, updates_df, merge_hourly_stats, tag)

    drain(lines_df, checkpoint_dir, process_batch)


def stream_latest_prices(
    lines_df: DataFrame, checkpoint_dir: str, latest_table: Table
) -> None:
    """Upsert the latest price per series into ``latest_table``. Corrections replace it; older intervals never do."""
    prices_df = get_finite_price_lines(lines_df).select(
        *SERIES_KEY,
        "time_interval",
        "marginal_price",
        "region_name",
        "fetched_at",
        "line_id",
    )
    latest_table.ensure(prices_df.schema)
    order_columns = ["time_interval", "fetched_at", "line_id"]

    def get_latest_prices(candidates_df: DataFrame) -> DataFrame:
        return first_per_key(
            candidates_df, SERIES_KEY, [desc(name) for name in order_columns]
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        _merge_into(
            latest_table,
            get_latest_candidates(batch_df, SERIES_KEY, order_columns),
            get_latest_prices,
            tag,
        )

    drain(prices_df, checkpoint_dir, process_batch)


def stream_spike_alerts(
    prices_df: DataFrame,
    checkpoint_dir: str,
    alerts_table: Table,
    threshold: float = SPIKE_PRICE,
    max_gap: timedelta = timedelta(minutes=15),
) -> None:
    """Sessionize each market's price spikes, maintaining one alert per run of spikes at most ``max_gap`` apart.

    Spikes in the same ``max_gap``-sized time bucket always share a session, so they are pre-aggregated.
    The per-market sort is then bounded by the time range rather than the number of prices.
    """
    alerts_table.ensure(ALERT_SCHEMA)
    alert_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        F.max("peak_price").alias("peak_price"),
    ]

    def merge_intervals(intervals_df: DataFrame) -> DataFrame:
        market_window = Window.partitionBy(*MARKET_KEY).orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            market_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = intervals_df.withColumn(
            "opens", col("started_at") > max_prior_end + interval_literal(max_gap)
        )
        sessionized_df = flagged_df.withColumn(
            "alert", count_if("opens").over(market_window)
        )
        return (
            sessionized_df.groupBy(*MARKET_KEY, "alert").agg(*alert_aggs).drop("alert")
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        buckets_df = batch_df.groupBy(
            *MARKET_KEY, floor_time("started_at", max_gap).alias("slot")
        ).agg(*alert_aggs)
        _merge_into(alerts_table, buckets_df.drop("slot"), merge_intervals, tag)

    spikes_df = filter_priced_rows(
        prices_df.filter(col("marginal_price") >= threshold)
    ).select(
        *MARKET_KEY,
        col("time_interval").alias("started_at"),
        col("time_interval").alias("ended_at"),
        lit(1).alias("n_rows"),
        col("marginal_price").alias("peak_price"),
    )
    drain(spikes_df, checkpoint_dir, process_batch)


def stream_feed_health(
    fetch_log_df: DataFrame,
    checkpoint_dir: str,
    status_table: Table,
    dedup_table: DatePartitionedTable,
    silent_days: int = MISSING_LIMIT,
) -> None:
    """Track each feed's failures and latest valid file in ``status_table``; ``dedup_table`` stores processed fetches.

    A feed is silent once its latest valid file is at least ``silent_days`` behind the latest date of any feed.
    ``dedup_table`` must be partitioned by ``file_date``; each batch reads only the partitions for its own dates.
    """
    attempts_df = fetch_log_df.select(
        "fetch_id",
        "feed_id",
        "file_date",
        "fetched_at",
        is_good_reply().alias("is_good"),
    )
    status_table.ensure(FEED_STATUS_SCHEMA)
    dedup_table.ensure(attempts_df.schema)
    is_good = col("is_good")

    def merge_feed_stats(partial_stats_df: DataFrame) -> DataFrame:
        days_behind = datediff(
            date_literal(max(dedup_table.dates(), default=None)), F.max("newest_file")
        )
        return partial_stats_df.groupBy("feed_id").agg(
            *[F.sum(name).alias(name) for name in ("n_fetches", "n_failed")],
            *[F.max(name).alias(name) for name in ("newest_file", "last_good_at")],
            coalesce(days_behind >= silent_days, lit(True)).alias("is_silent"),
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df.distinct()) as fetches_df:
            existing_df = dedup_table.read_dates(dedup_table.dates_of(fetches_df))
            commit = dedup_table.append(
                fetches_df.join(existing_df, "fetch_id", "left_anti"), tag
            )
        updates_df = dedup_table.read_written(commit).select(
            "feed_id",
            lit(1).alias("n_fetches"),
            (~is_good).cast("int").alias("n_failed"),
            when(is_good, col("file_date")).alias("newest_file"),
            when(is_good, col("fetched_at")).alias("last_good_at"),
            lit(None).alias("is_silent"),
        )
        _merge_into(status_table, updates_df, merge_feed_stats, tag)

    drain(attempts_df, checkpoint_dir, process_batch)
