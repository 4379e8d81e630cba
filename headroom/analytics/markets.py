"""Market-level price aggregations. A market is a (region, commodity) pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    least,
    lit,
    sequence,
    transform,
    unix_date,
    weekday,
    when,
)

from headroom.functions.codes import battery_flag
from headroom.functions.times import hour_start, week_start
from headroom.market import REGION_NAMES
from headroom.operators.quantiles import exact_median, values_at_ranks
from headroom.operators.series import MARKET_KEY, filter_priced_rows


def daily_price_trend(prices: DataFrame) -> DataFrame:
    """Compute daily price statistics per market, with the 7-day rolling mean and the previous day's mean."""
    daily_stats = (
        filter_priced_rows(prices)
        .groupBy(*MARKET_KEY, "price_date")
        .agg(
            count("*").alias("n_rows"),
            avg("marginal_price").alias("mean_price"),
            F.min("marginal_price").alias("min_price"),
            F.max("marginal_price").alias("max_price"),
            F.sum("marginal_price").alias("total"),
        )
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("day_no")
    rolling_7d_window = market_window.rangeBetween(-6, 0)
    prev_day_window = market_window.rangeBetween(-1, -1)
    return (
        daily_stats.withColumn("day_no", unix_date("price_date"))
        .withColumns(
            {
                "mean_7d": F.sum("total").over(rolling_7d_window)
                / F.sum("n_rows").over(rolling_7d_window),
                "previous_mean": F.max("mean_price").over(prev_day_window),
            }
        )
        .drop("total", "day_no")
    )


def weekly_price_profile(prices: DataFrame) -> DataFrame:
    """Compute each market's mean and exact median price by day of week (Monday = 1) and hour."""
    priced_rows = filter_priced_rows(prices).withColumns(
        {"day_of_week": weekday("price_date") + 1, "hour_of_day": hour("time_interval")}
    )
    group_cols = [*MARKET_KEY, "day_of_week", "hour_of_day"]
    means = priced_rows.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_distinct("price_date").alias("n_dates"),
        avg("marginal_price").alias("mean_price"),
    )
    return means.join(
        exact_median(priced_rows, group_cols, "marginal_price", "median_price"),
        group_cols,
    )


def price_duration_curve(prices: DataFrame) -> DataFrame:
    """Return the price met or exceeded in ``pct`` percent of each market's rows, for ``pct`` from 1 to 100."""

    def compute_ranks(n_rows: Column) -> Column:
        return transform(
            sequence(lit(1), lit(100)),
            lambda pct: n_rows + 1 - ceil(n_rows * pct / 100),
        )

    curve = values_at_ranks(
        filter_priced_rows(prices), MARKET_KEY, "marginal_price", compute_ranks
    )
    return curve.select(
        *MARKET_KEY, (col("slot") + 1).alias("pct"), "n_rows", "marginal_price"
    )


def regional_spread(prices: DataFrame) -> DataFrame:
    """Pivot hourly mean prices by region and compute the spread between the highest and the lowest."""
    region_cols = {
        f"{region.lower()}_price": region for region in REGION_NAMES.values()
    }
    mean_exprs = [
        avg(when(col("region_name") == region, col("marginal_price"))).alias(name)
        for name, region in region_cols.items()
    ]
    n_regions = sum(col(name).isNotNull().cast("int") for name in region_cols)
    spread = when(n_regions > 1, greatest(*region_cols) - least(*region_cols))
    return (
        filter_priced_rows(
            prices.filter(col("region_name").isin(*region_cols.values()))
        )
        .groupBy("commodity_type", hour_start("time_interval").alias("hour_start"))
        .agg(*mean_exprs)
        .withColumns({"n_regions": n_regions, "spread": spread})
    )


def battery_comparison(prices: DataFrame) -> DataFrame:
    """Compute the battery share of rows and the battery and non-battery mean prices per week and market.

    Batteries are identified by resource name, since the stored flag may be missing or edited.
    """
    is_battery = col("is_battery")
    price = col("marginal_price")
    priced_rows = filter_priced_rows(prices).withColumn(
        "is_battery", battery_flag("resource_name")
    )
    return priced_rows.groupBy(
        week_start("time_interval").alias("week_start"), *MARKET_KEY
    ).agg(
        count_if(is_battery).alias("n_battery"),
        count_if(~is_battery).alias("n_other"),
        avg(is_battery.cast("int")).alias("battery_share"),
        avg(when(is_battery, price)).alias("battery_price"),
        avg(when(~is_battery, price)).alias("other_price"),
    )
