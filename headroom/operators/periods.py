"""Partitioning of prices into consecutive periods, so one shuffle serves both a join and a sort by time."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    least,
    when,
    window,
)

from headroom.functions.text import tidy_text
from headroom.functions.times import timestamp_literal
from headroom.market import INTERVAL
from headroom.runtime import (
    checkpoint,
    checkpoint_with_metric,
    get_shuffle_partitions,
    small_tasks,
)

PERIOD_COLUMN = "_period"
# A period ends with the market interval in which it reaches this many rows.
PERIOD_ROWS = 500_000
# Fewer rows than this are not worth splitting across tasks, regardless of the shuffle partition count.
_FEW_ROWS = 50_000
# One count per interval goes through a window and a broadcast. This limit covers over nine years of intervals.
_MAX_INTERVALS = 1_000_000
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForDistribution"


@dataclass(frozen=True)
class PriceTableStats:
    """A price table's normalized resource ``names``, one row per spelling, and row ``counts`` per market interval."""

    names: DataFrame
    counts: DataFrame
    n_intervals: int
    n_rows: int
    n_busiest: int


@dataclass(frozen=True)
class Periods:
    """A mapping from a table's market intervals to 0-based, chronological period ids. Null timestamps come last."""

    intervals: DataFrame
    n_periods: int

    def mark(self, prices: DataFrame) -> DataFrame:
        """Add ``PERIOD_COLUMN`` to rows of the table these periods were built from."""
        with_interval_df = prices.withColumn("_interval", _interval_start())
        return with_interval_df.join(
            broadcast(self.intervals), "_interval", "left"
        ).drop("_interval")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the output of ``mark``, using each row's period as its partition id."""
        return df.repartitionById(self.n_periods, PERIOD_COLUMN)


class PeriodLookup:
    """A lookup with one row per period and key, co-partitioned with the facts to avoid reshuffling them."""

    def __init__(self, df: DataFrame, keys: Sequence[str], periods: Periods):
        self.keys = [PERIOD_COLUMN, *keys]
        self.rows = periods.deal(df)

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join facts already partitioned by the same periods. Each task hashes only the rows of its own period."""
        return facts.join(self.rows.hint("shuffle_hash"), self.keys, how)


def compute_price_table_stats(prices: DataFrame) -> PriceTableStats:
    """Compute resource names and per-interval row counts in one scan. Only ``timestamp_ntz`` times are counted."""
    is_timestamp_ntz = dict(prices.dtypes).get("time_interval") == "timestamp_ntz"
    interval = _interval_start() if is_timestamp_ntz else timestamp_literal(None)
    grouping_sets = (
        [["resource_name"], ["_interval"]] if is_timestamp_ntz else [["resource_name"]]
    )
    projected_df = prices.select("resource_name", interval.alias("_interval"))
    is_interval = col("_interval").isNotNull()
    n_prices = when(is_interval, col("count"))
    with small_tasks(prices.sparkSession):
        counts, metrics = checkpoint_with_metric(
            projected_df.groupingSets(grouping_sets, *projected_df.columns).count(),
            array(count(n_prices), F.sum(n_prices), F.max(n_prices)),
        )
    names = counts.filter(~is_interval).select(
        tidy_text("resource_name").alias("resource_name")
    )
    return PriceTableStats(
        names,
        counts.filter(is_interval).select("_interval", "count"),
        *(metric or 0 for metric in metrics),
    )


def build_balanced_periods(
    prices: DataFrame, stats: PriceTableStats | None = None
) -> Periods | None:
    """Build periods with roughly equal row counts, or return ``None`` if partitioning by time alone is unsuitable.

    That is the case if one interval is too large for a task, if the times are not ``timestamp_ntz`` or
    span too many intervals, or if the session would reshuffle the partitioned rows for a join.
    """
    spark = prices.sparkSession
    if spark.conf.get(_ALL_KEYS_SETTING) != "false":
        return None
    stats = stats or compute_price_table_stats(prices)
    is_skewed = stats.n_busiest > max(
        PERIOD_ROWS, stats.n_rows / get_shuffle_partitions(spark)
    )
    return None if is_skewed else _build_periods(stats, PERIOD_ROWS)


def build_sort_periods(stats: PriceTableStats) -> Periods | None:
    """Build periods no larger than a balanced range partition, or return ``None`` if time alone cannot ensure that."""
    rows_per_partition = max(
        _FEW_ROWS, stats.n_rows // get_shuffle_partitions(stats.counts.sparkSession)
    )
    # A period may exceed its target size by up to one interval.
    target_size = rows_per_partition - stats.n_busiest
    return (
        None
        if target_size < stats.n_busiest
        else _build_periods(stats, min(PERIOD_ROWS, target_size))
    )


def _build_periods(stats: PriceTableStats, max_size: int) -> Periods | None:
    if not stats.n_rows or stats.n_intervals > _MAX_INTERVALS:
        return None
    target_size = min(
        max_size,
        math.ceil(
            stats.n_rows / stats.counts.sparkSession.sparkContext.defaultParallelism
        ),
    )
    n_preceding = F.sum("count").over(Window.orderBy("_interval")) - col("count")
    intervals = stats.counts.select(
        "_interval", floor(n_preceding / target_size).cast("int").alias(PERIOD_COLUMN)
    )
    return Periods(checkpoint(intervals), math.ceil(stats.n_rows / target_size))


def _interval_start() -> Column:
    """Return the start of each row's market interval.

    A tumbling window is cheaper than ``floor_time`` but drops nulls, so they are mapped to the maximum timestamp.
    """
    timestamp = least("time_interval", timestamp_literal(datetime.max))
    return window(timestamp, f"{INTERVAL.total_seconds():.0f} seconds")["start"]
