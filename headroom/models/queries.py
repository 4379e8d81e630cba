"""Predefined queries that fit a model to a dataset and return its results."""

from pyspark.sql import DataFrame, SparkSession

from headroom.models import (
    anomalies,
    baseline,
    forecast,
    price_index,
    profiles,
    sheet_layouts,
    spike_risk,
)
from headroom.operators.queries import dedup_dimension
from headroom.sources.dataset import load


def _load_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_prices")


def clipped_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline price per region, commodity and hour of day, excluding spikes."""
    return baseline.clipped_price_baseline(_load_stored_prices(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's daily price index, adjusted for resource mix."""
    return price_index.mix_adjusted_price_index(_load_stored_prices(spark, data_dir))


def forecast_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day median price forecasts and actuals for the last four weeks."""
    return forecast.forecast_daily_prices(_load_stored_prices(spark, data_dir))


def predict_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute-ahead spike probabilities and actual outcomes for the last three weeks."""
    return spike_risk.predict_spikes(_load_stored_prices(spark, data_dir))


def infer_missing_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's known fuel and the fuel predicted from its duty profile."""
    return profiles.infer_missing_fuel(
        _load_stored_prices(spark, data_dir), dedup_dimension(spark, data_dir)
    )


def cluster_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resources into six peer groups by which reserves they supply and when."""
    return profiles.cluster_resources(_load_stored_prices(spark, data_dir))


def score_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's most anomalous day relative to its own history and its regional peers."""
    return anomalies.score_price_anomalies(
        _load_stored_prices(spark, data_dir), dedup_dimension(spark, data_dir)
    )


def infer_unknown_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names, with confidence scores, for sheets with an unknown layout."""
    return sheet_layouts.infer_unknown_layouts(load(spark, data_dir, "data_sheets"))


def rescue_unknown_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from sheets with an unknown layout, using inferred column names.

    An unrecoverable sheet yields a single row with a null ``row_no`` that lists its ``missing_columns``.
    """
    recovered_df, skipped_df = sheet_layouts.rescue_unknown_sheets(
        load(spark, data_dir, "data_sheets")
    )
    return recovered_df.unionByName(
        skipped_df.select("sheet_id", "missing_columns"), allowMissingColumns=True
    )
