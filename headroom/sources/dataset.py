"""Load input tables from a dataset directory, where each is stored as ``<name>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headroom.sources.tables import read_in_small_splits

TABLES = (
    "daily_files",
    "data_sheets",
    "fetch_requests",
    "listing_pages",
    "lookup_sheets",
    "metadata_rows",
    "price_lines",
    "resource_list",
    "stored_prices",
)

# These tables need small splits: they compress to about ten bytes per row and are sorted by key before the shuffle.
_DENSE_TABLES = ("price_lines", "stored_prices")

# UTC run timestamp for the predefined queries, fixed so that results are reproducible.
# The underlying jobs take the timestamp as an argument.
AS_OF = datetime(2024, 4, 30, 23, 0, 0)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a dataset."""
    path = f"{data_dir}/{name}.parquet"
    return (
        read_in_small_splits(spark, path)
        if name in _DENSE_TABLES
        else spark.read.parquet(path)
    )
