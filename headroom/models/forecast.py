"""Next-day forecasts of each market's median price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from headroom.functions.times import date_literal
from headroom.market import COMMODITY_NAMES, REGION_NAMES
from headroom.operators.quantiles import exact_median
from headroom.operators.series import MARKET_KEY, filter_priced_rows
from headroom.runtime import checkpoint_with_metric

# Window sizes of the ensemble's rolling medians, counting only days with prices.
_SPAN_DAYS = (1, 3, 7, 14, 28)
# Lookback for the error that weights each base forecast, counting only days with prices.
_ERROR_HISTORY_DAYS = 28
# Pseudo-count, in days, that shrinks the weekend effect towards zero.
_PRIOR_DAYS = 5


def daily_medians(stored_df: DataFrame) -> DataFrame:
    """Compute the exact daily median, as ``actual_price``, for each known region and commodity."""
    is_known_region = col("region_name").isin(*REGION_NAMES.values())
    is_known_commodity = col("commodity_type").isin(*COMMODITY_NAMES.values())
    priced_df = filter_priced_rows(
        stored_df.filter(is_known_region & is_known_commodity)
    )
    return exact_median(
        priced_df, [*MARKET_KEY, "price_date"], "marginal_price", "actual_price"
    )


def forecast_daily_prices(stored_df: DataFrame, test_days: int = 28) -> DataFrame:
    """Run a walk-forward backtest over the last ``test_days`` and return forecast and actual prices.

    The forecast is an ensemble of the last price, the expanding mean and several weekend-adjusted
    rolling medians, each weighted by the inverse square of its recent mean absolute error. Liquid
    markets therefore track recent prices, while thin, noisy ones rely on a longer history.
    """
    daily_df, last_date = checkpoint_with_metric(
        daily_medians(stored_df), F.max("price_date")
    )
    actual = col("actual_price")
    seasonal_factor = col("season")
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("price_date")
    adjusted_median = percentile(actual / seasonal_factor, 0.5)
    base_forecasts = {
        "last": lag(actual).over(market_window),
        "mean": avg(actual).over(
            market_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        **{
            f"median_{n}": adjusted_median.over(market_window.rowsBetween(-n, -1))
            * seasonal_factor
            for n in _SPAN_DAYS
        },
    }
    error_window = market_window.rowsBetween(-_ERROR_HISTORY_DAYS, -1)
    weights = {
        f"{name}_weight": F.pow(
            zeroifnull(avg(F.abs(col(name) - actual)).over(error_window)) + 1e-6, -2
        )
        for name in base_forecasts
    }
    weighted_sum = sum(col(name) * col(f"{name}_weight") for name in base_forecasts)
    forecast = coalesce(try_divide(weighted_sum, sum(map(col, weights))), "last")
    return (
        _add_seasonal_factor(daily_df)
        .withColumns(base_forecasts)
        .withColumns(weights)
        .filter(
            col("last").isNotNull()
            & (datediff(date_literal(last_date), "price_date") < test_days)
        )
        .select(*MARKET_KEY, "price_date", actual, forecast.alias("forecast_price"))
    )


def _add_seasonal_factor(daily_df: DataFrame) -> DataFrame:
    """Add ``season``: 1 on weekdays, and the region's historical weekend-to-weekday price ratio on weekends."""
    prior_week_window = (
        Window.partitionBy(*MARKET_KEY).orderBy("price_date").rowsBetween(-7, -1)
    )
    ratio = try_divide(
        "actual_price", percentile("actual_price", 0.5).over(prior_week_window)
    )
    region_window = (
        Window.partitionBy("region_name")
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_weekend = weekday("price_date") >= 5

    def mean_log_ratio(condition: Column) -> Column:
        clipped_ratio = least(greatest("ratio", lit(0.5)), lit(2.0))
        term = when(condition & col("ratio").isNotNull(), log(clipped_ratio))
        return zeroifnull(F.sum(term).over(region_window)) / (
            count(term).over(region_window) + _PRIOR_DAYS
        )

    factor = when(
        is_weekend, exp(mean_log_ratio(is_weekend) - mean_log_ratio(~is_weekend))
    ).otherwise(1.0)
    return daily_df.withColumns(
        {"ratio": ratio, "day_no": unix_date("price_date")}
    ).withColumn("season", factor)
