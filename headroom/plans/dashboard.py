"""Pre-aggregated views that the dashboard reads instead of the full published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from headroom.market import SPIKE_PRICE
from headroom.operators.series import MARKET_KEY, filter_priced_rows
from headroom.plans.warehouse import Warehouse
from headroom.sources.tables import Table


def build_dashboard_views(
    published: DataFrame, threshold: float = SPIKE_PRICE
) -> DataFrame:
    """Aggregate prices into the trend and spike views, identified by the ``view`` column.

    ``trend`` has one row per day, region, commodity and fuel. ``spike`` drills down to each
    resource that reached ``threshold`` on that day. Both include every finite price, and their means
    can be re-aggregated exactly when weighted by ``n_rows``.
    """
    price = col("marginal_price")
    trend_keys = ["price_date", *MARKET_KEY, "fuel"]
    resource_keys = ["resource_name", "plant_name", "operator_owner"]
    spike_time = when(price >= threshold, col("time_interval"))
    daily_resource_stats = (
        filter_priced_rows(published)
        .groupBy(*trend_keys, *resource_keys)
        .agg(
            count("*").alias("n_rows"),
            F.sum(price).alias("total"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            count(spike_time).alias("n_spikes"),
            F.min(spike_time).alias("first_spike_at"),
            F.max(spike_time).alias("last_spike_at"),
        )
    )
    views = when(col("n_spikes") > 0, lit(["trend", "spike"])).otherwise(lit(["trend"]))
    detail_columns = [
        when(col("view") == "spike", col(name)).alias(name) for name in resource_keys
    ]
    return (
        daily_resource_stats.withColumn("view", explode(views))
        .groupBy("view", *trend_keys, *detail_columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("n_spikes").alias("n_spikes"),
            F.min("first_spike_at").alias("first_spike_at"),
            F.max("last_spike_at").alias("last_spike_at"),
        )
    )


def rebuild_dashboard(published: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the ``dashboard`` table. Both views are written in one commit, so they stay consistent."""
    dashboard = warehouse.table("dashboard")
    dashboard.replace(build_dashboard_views(published))
    return dashboard
