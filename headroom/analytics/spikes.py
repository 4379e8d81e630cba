"""Spike detection on each resource's price series. Both functions take the output of ``build_price_series``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from headroom.functions.times import interval_literal
from headroom.market import INTERVAL, SPIKE_PRICE
from headroom.operators.series import SERIES_KEY, partition_series_by_day


def price_spikes(
    series: DataFrame, factor: float = 3.0, min_history: int = 6
) -> DataFrame:
    """Return prices above ``factor`` times the mean of their series' positive prices in the preceding 24 hours.

    The lookback covers the current day before the row, plus the previous day from the same time
    onward. Each positive price is duplicated one day later (``is_echo``), so two running sums within
    the day can replace a sliding window, which Spark would recompute for every row.
    """
    price = col("marginal_price")
    is_shifted = col("is_echo")
    shifted_time = col("time_interval") + interval_literal(timedelta(days=1))
    events = (
        series.withColumn(
            "is_echo",
            explode(when(price > 0, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "clock", when(is_shifted, shifted_time).otherwise(col("time_interval"))
        )
        .withColumn("day", to_date("clock"))
        .drop("time_interval")
    )
    day_window = Window.partitionBy(*SERIES_KEY, "day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = day_window.orderBy("clock")
    desc_window = day_window.orderBy(desc("clock"), desc("is_echo"))
    same_day_price = when(~is_shifted & (price > 0), price)
    prev_day_price = when(is_shifted, price)
    n_history = count(same_day_price).over(asc_window) + count(prev_day_price).over(
        desc_window
    )
    total = zeroifnull(F.sum(same_day_price).over(asc_window)) + zeroifnull(
        F.sum(prev_day_price).over(desc_window)
    )
    return (
        events.withColumns({"n_history": n_history, "total": total})
        .withColumn("baseline", try_divide("total", "n_history"))
        .filter(
            ~is_shifted
            & (col("n_history") >= min_history)
            & (price > factor * col("baseline"))
        )
        .select(
            *SERIES_KEY,
            col("clock").alias("time_interval"),
            price,
            "n_history",
            "baseline"
        )
        .withColumn("ratio", price / col("baseline"))
    )


def spike_episodes(series: DataFrame, threshold: float = SPIKE_PRICE) -> DataFrame:
    """Group consecutive prices at or above ``threshold``, at most one interval apart, into episodes.

    Each day is sessionized separately. Only the segments at a day boundary, at most two per day,
    are then merged across days within each series.
    """
    time = col("time_interval")
    price = col("marginal_price")
    partitioned_series, day_window = partition_series_by_day(series, INTERVAL)
    continues_episode = (lag(price).over(day_window) >= threshold) & (
        time <= lag(time).over(day_window) + interval_literal(INTERVAL)
    )
    segments = (
        partitioned_series.withColumn(
            "opening", when(continues_episode, None).otherwise(time)
        )
        .filter((price >= threshold) & ~col("is_context"))
        .withColumn("started_at", F.max("opening").over(day_window))
        .groupBy(*SERIES_KEY, "day", "started_at")
        .agg(
            F.max(time).alias("ended_at"),
            count("*").alias("n"),
            F.sum(price).alias("total"),
            F.min(struct((-price).alias("negated"), time)).alias("peak"),
        )
    )
    ends_within_day = to_date(col("ended_at") + interval_literal(INTERVAL)) == col(
        "day"
    )
    merge_window = Window.partitionBy(*SERIES_KEY, "standalone").orderBy("ended_at")
    return (
        segments.withColumn("standalone", when(ends_within_day, col("started_at")))
        .withColumn("started_at", F.max("started_at").over(merge_window))
        .groupBy(*SERIES_KEY, "standalone", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n").alias("n_intervals"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
            (-F.min("peak")["negated"]).alias("peak_price"),
            F.min("peak")["time_interval"].alias("peak_at"),
        )
        .drop("standalone")
    )
