"""Predefined price analytics queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from headroom.analytics import markets, ownership, series, sketches, smoothing, spikes
from headroom.operators.queries import dedup_dimension
from headroom.operators.series import build_price_series
from headroom.sources.dataset import load


def _load_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_prices")


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics per region and commodity, with 7-day rolling and previous-day means."""
    return markets.daily_price_trend(_load_stored_prices(spark, data_dir))


def weekly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median price by day of week and hour for each region and commodity."""
    return markets.weekly_price_profile(_load_stored_prices(spark, data_dir))


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price met or exceeded in each percentage of rows, per region and commodity."""
    return markets.price_duration_curve(_load_stored_prices(spark, data_dir))


def regional_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean prices for the three regions and the spread between them."""
    return markets.regional_spread(_load_stored_prices(spark, data_dir))


def battery_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly row share and mean price of batteries with all other resources."""
    return markets.battery_comparison(_load_stored_prices(spark, data_dir))


def fuel_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly prices by fuel, owner and plant, with subtotals."""
    return ownership.fuel_owner_rollup(
        _load_stored_prices(spark, data_dir), dedup_dimension(spark, data_dir)
    )


def owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ownership concentration for each region and commodity."""
    return ownership.owner_concentration(
        _load_stored_prices(spark, data_dir), dedup_dimension(spark, data_dir)
    )


def top_priced_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced resources per day and commodity, with their plant, fuel and owner."""
    return ownership.top_priced_resources(
        _load_stored_prices(spark, data_dir), dedup_dimension(spark, data_dir)
    )


def hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly open, high, low and close (OHLC) prices for each resource and commodity."""
    return series.hourly_price_bars(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def daily_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price per resource and commodity at the end of each day."""
    return series.daily_closing_prices(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price changes between consecutive intervals, per series and month."""
    return series.price_volatility(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def price_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend for each resource and commodity."""
    return series.price_trend_slopes(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price spikes relative to each series' trailing 24-hour baseline."""
    return spikes.price_spikes(build_price_series(_load_stored_prices(spark, data_dir)))


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high prices in each series, with their length and peak."""
    return spikes.spike_episodes(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to the full history of each series."""
    return smoothing.smoothed_prices(
        build_price_series(_load_stored_prices(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 prices per month, region and commodity."""
    return sketches.approx_price_quantiles(_load_stored_prices(spark, data_dir))


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active resources per region, daily and over the trailing 30 days."""
    return sketches.approx_active_resources(_load_stored_prices(spark, data_dir))


def approx_frequent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent clearing prices for each commodity, with approximate counts."""
    return sketches.approx_frequent_prices(_load_stored_prices(spark, data_dir))
