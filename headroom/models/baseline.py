"""Baseline price estimation using iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, hour, stddev_samp, when

from headroom.operators.joins import Lookup
from headroom.operators.series import MARKET_KEY, filter_priced_rows
from headroom.runtime import write_scratch_table

_GROUP_KEY = (*MARKET_KEY, "hour_of_day")
# Squaring prices larger than _HUGE risks overflow, so groups containing them are scaled down by _HUGE_UNIT.
_HUGE, _HUGE_UNIT = 2.0**450, 2.0**600


def clipped_price_baseline(
    prices_df: DataFrame, sigmas: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute the mean price per market and hour of day, excluding outliers.

    Each pass removes prices more than ``sigmas`` sample standard deviations from the mean of the
    remaining prices. These always form a contiguous range, so a pass is a single aggregation over a
    narrow projection of the prices, joined to one row per group that has not yet converged.
    """
    hourly_df = filter_priced_rows(prices_df).withColumn(
        "hour_of_day", hour("time_interval")
    )
    projected_df, _ = write_scratch_table(
        hourly_df.select(*_GROUP_KEY, "marginal_price"), "hourly-prices"
    )
    price, low, high, mean, max_deviation = map(
        col, ("marginal_price", "low_price", "high_price", "baseline", "reach")
    )

    def aggregate_without_overflow(agg_func: Callable[[Column], Column]) -> Column:
        scaled = agg_func(price / _HUGE_UNIT) * _HUGE_UNIT
        return when(F.max(F.abs(price)) > _HUGE, scaled).otherwise(agg_func(price))

    # Spark's stddev uses a running mean, so previously removed outliers cannot degrade its precision.
    aggregations = [
        count("*").alias("n_kept"),
        aggregate_without_overflow(avg).alias("baseline"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        (sigmas * aggregate_without_overflow(stddev_samp)).alias("reach"),
    ]
    has_outlier = (low < high) & (greatest(mean - low, high - mean) > max_deviation)
    is_inlier = price.between(low, high) & (F.abs(price - mean) <= max_deviation)
    group_stats = Lookup(
        projected_df.groupBy(*_GROUP_KEY).agg(
            count("*").alias("n_rows"), *aggregations
        ),
        _GROUP_KEY,
    )
    for _ in range(max_passes):
        if group_stats.rows.filter(has_outlier).isEmpty():
            break
        inliers_df = group_stats.join(projected_df, "inner").filter(
            has_outlier & is_inlier
        )
        clipped_stats = inliers_df.groupBy(*_GROUP_KEY, "n_rows").agg(*aggregations)
        group_stats = Lookup(
            clipped_stats.unionByName(
                group_stats.rows.filter(~has_outlier)
            ).repartition(*_GROUP_KEY),
            _GROUP_KEY,
        )
    return group_stats.rows.drop("reach")
