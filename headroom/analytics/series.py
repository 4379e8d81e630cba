"""Aggregations over each resource's price series. All functions take the output of ``build_price_series``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    sequence,
    to_date,
    unix_date,
    when,
)

from headroom.functions.times import (
    date_literal,
    interval_literal,
    hour_start,
    month_start,
)
from headroom.market import INTERVAL
from headroom.operators.series import SERIES_KEY, partition_series_by_interval_offset
from headroom.runtime import checkpoint_with_metric


def hourly_price_bars(series: DataFrame) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and mean price per series and hour."""
    return series.groupBy(
        *SERIES_KEY, hour_start("time_interval").alias("hour_start")
    ).agg(
        min_by("marginal_price", "time_interval").alias("open_price"),
        F.max("marginal_price").alias("high_price"),
        F.min("marginal_price").alias("low_price"),
        max_by("marginal_price", "time_interval").alias("close_price"),
        avg("marginal_price").alias("mean_price"),
        count("*").alias("n_intervals"),
    )


def daily_closing_prices(series: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Return each series' daily closing price, forward-filled for up to ``max_age_days``."""
    closes = series.groupBy(
        *SERIES_KEY, to_date("time_interval").alias("closed_on")
    ).agg(
        max_by("marginal_price", "time_interval").alias("marginal_price"),
        F.max("time_interval").alias("priced_at"),
    )
    closes, last_date = checkpoint_with_metric(closes, F.max("closed_on"))
    next_date = lead("closed_on").over(
        Window.partitionBy(*SERIES_KEY).orderBy("closed_on")
    )
    valid_until = least(
        date_sub(next_date, 1),
        date_add("closed_on", max_age_days),
        date_literal(last_date),
    )
    price_date = date_add("closed_on", "age_days").alias("price_date")
    return (
        closes.withColumn("oldest", datediff(valid_until, "closed_on"))
        .withColumn("age_days", explode(sequence(lit(0), "oldest")))
        .select(*SERIES_KEY, price_date, "marginal_price", "priced_at", "age_days")
    )


def price_volatility(series: DataFrame) -> DataFrame:
    """Summarize price changes between rows exactly one interval apart, per series and month."""
    partitioned_series, offset_window = partition_series_by_interval_offset(series)
    is_consecutive = col("time_interval") == lag("time_interval").over(
        offset_window
    ) + interval_literal(INTERVAL)
    change = when(
        is_consecutive,
        col("marginal_price") - lag("marginal_price").over(offset_window),
    )
    price_changes = partitioned_series.withColumn("change", change).filter(
        col("change").isNotNull()
    )
    return price_changes.groupBy(
        *SERIES_KEY, month_start("time_interval").alias("month_start")
    ).agg(
        count("*").alias("n_steps"),
        count_if(col("change") == 0).alias("n_flat"),
        avg(F.abs("change")).alias("mean_abs_change"),
        F.max("change").alias("max_change"),
        F.min("change").alias("min_change"),
    )


def price_trend_slopes(series: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares line to the daily mean prices of each series with at least ``min_days`` days of data."""
    means = series.groupBy(*SERIES_KEY, to_date("time_interval").alias("day")).agg(
        avg("marginal_price").alias("y")
    )
    x = unix_date("day")
    slope = when(F.min("y") == F.max("y"), 0.0).otherwise(regr_slope("y", x))
    trends = means.groupBy(*SERIES_KEY).agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        count("*").alias("n_days"),
        (avg("y") + slope * (F.min(x) - avg(x))).alias("start_level"),
        (avg("y") + slope * (F.max(x) - avg(x))).alias("end_level"),
        slope.alias("slope"),
    )
    return trends.filter(col("n_days") >= min_days)
