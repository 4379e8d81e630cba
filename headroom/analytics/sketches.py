"""Approximate aggregations using fixed-size sketches. Each scans once and shuffles one sketch per group and task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from headroom.functions.numbers import is_finite
from headroom.functions.text import or_empty
from headroom.functions.times import month_start
from headroom.operators.series import (
    MARKET_KEY,
    filter_priced_rows,
    filter_timestamped_rows,
    with_resource_key,
)


def approx_price_quantiles(prices: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each market's monthly p50, p95 and p99 prices, with relative rank error at most ``rank_error``."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx(
        "marginal_price", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        filter_priced_rows(prices)
        .groupBy(month_start("time_interval").alias("month_start"), *MARKET_KEY)
        .agg(
            count("*").alias("n_rows"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
        )
    )


def approx_active_resources(prices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct count of active resources per region, daily and over the trailing 30 days.

    The rolling count merges daily HyperLogLog sketches to avoid reprocessing rows. The
    default sketch size has a standard error of 0.8 percent.
    """
    daily_sketches = (
        with_resource_key(filter_timestamped_rows(prices))
        .groupBy("region_name", "price_date")
        .agg(hll_sketch_agg("resource_key", lg_config_k).alias("sketch"))
    )
    rolling_30d_window = (
        Window.partitionBy("region_name")
        .orderBy(unix_date("price_date"))
        .rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "region_name",
        "price_date",
        hll_sketch_estimate("sketch").alias("n_resources"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_30d_window)).alias(
            "n_resources_30d"
        ),
    )


def approx_frequent_prices(
    prices: DataFrame, min_share: float = 0.0015, fan_in: int = 1000
) -> DataFrame:
    """Find exact price values, such as a floor or cap, that occur in at least ``min_share`` of a commodity's rows.

    The frequent-items sketch is sized to keep the count error below a quarter of that share.
    Since commodity cardinality is low, map-task sketches are first merged in groups of ``fan_in``.
    """
    max_frequent_items = int(1 / min_share) + 1
    max_items_tracked = lit(16 * max_frequent_items)
    # Adding 0.0 normalizes -0.0, which the sketch would otherwise count as a separate value.
    sketch = call_function(
        "approx_top_k_accumulate", col("marginal_price") + 0.0, max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_prices = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * max_frequent_items)
    )
    return (
        prices.filter(is_finite("marginal_price"))
        .withColumn("shard", floor(spark_partition_id() / fan_in))
        .groupBy(or_empty("commodity_type").alias("commodity_type"), "shard")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy("commodity_type")
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(
            "commodity_type",
            inline(frequent_prices).alias("marginal_price", "n_estimate"),
            "n_total",
        )
        .filter(col("n_estimate") >= min_share * col("n_total"))
    )
