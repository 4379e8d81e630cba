"""Queries that apply each column function to a full dataset table and return its input and output."""

from pyspark.sql import Column, DataFrame, SparkSession

from headroom.functions import codes, text, times
from headroom.sources.dataset import load


def _select_from_price_lines(
    spark: SparkSession, data_dir: str, input_col: str, result: Column
) -> DataFrame:
    return load(spark, data_dir, "price_lines").select("line_id", input_col, result)


def _select_from_stored_prices(
    spark: SparkSession, data_dir: str, input_col: str, result: Column
) -> DataFrame:
    return load(spark, data_dir, "stored_prices").select("row_id", input_col, result)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's timestamp, returning null if it is invalid."""
    return _select_from_price_lines(
        spark,
        data_dir,
        "time_interval",
        times.parse_timestamp("time_interval").alias("parsed"),
    )


def map_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw line's commodity code to its name."""
    return _select_from_price_lines(
        spark,
        data_dir,
        "commodity_type",
        codes.map_commodity("commodity_type").alias("mapped"),
    )


def map_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw line's region code to its name."""
    return _select_from_price_lines(
        spark, data_dir, "region_name", codes.map_region("region_name").alias("mapped")
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw line's resource type to title case."""
    return _select_from_price_lines(
        spark,
        data_dir,
        "resource_type",
        text.title_case("resource_type").alias("titled"),
    )


def battery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw lines whose resource name identifies a battery."""
    return _select_from_price_lines(
        spark,
        data_dir,
        "resource_name",
        codes.battery_flag("resource_name").alias("is_battery"),
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each stored resource name."""
    return _select_from_stored_prices(
        spark,
        data_dir,
        "resource_name",
        text.strip_text("resource_name").alias("stripped"),
    )


def resource_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join key for each stored resource name."""
    return _select_from_stored_prices(
        spark,
        data_dir,
        "resource_name",
        text.resource_key("resource_name").alias("resource_key"),
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored timestamp for spreadsheet output."""
    return _select_from_stored_prices(
        spark,
        data_dir,
        "time_interval",
        times.format_timestamp("time_interval").alias("formatted"),
    )


def to_market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored row's ingestion timestamp to market local time."""
    ingested_at_market = times.to_market_time("ingested_at_utc").alias(
        "ingested_at_market"
    )
    return _select_from_stored_prices(
        spark, data_dir, "ingested_at_utc", ingested_at_market
    )
