"""Price aggregations by plant, fuel and owner.

Prices are pre-aggregated per resource, so the dimension join processes only summary rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    struct,
    upper,
)

from headroom.functions.text import resource_key
from headroom.functions.times import month_start
from headroom.operators.dedup import top_n_per_key
from headroom.operators.enrichment import enrich_summary
from headroom.operators.series import MARKET_KEY, filter_priced_rows, with_resource_key


def _add_month_and_resource_key(prices: DataFrame) -> DataFrame:
    return filter_priced_rows(prices).withColumns(
        {
            "month_start": month_start("time_interval"),
            "resource_key": resource_key("resource_name"),
        }
    )


def fuel_owner_rollup(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up monthly price statistics at four levels: month total, fuel, owner and plant."""
    levels = ["fuel", "operator_owner", "plant_name"]
    resource_stats = (
        _add_month_and_resource_key(prices)
        .groupBy("month_start", "resource_key")
        .agg(
            count("*").alias("n"),
            F.sum("marginal_price").alias("total"),
            F.max("marginal_price").alias("peak"),
        )
    )
    grouping_sets = [
        ["month_start", *levels[:depth]] for depth in range(len(levels) + 1)
    ]
    totals = (
        enrich_summary(resource_stats, dimension)
        .groupingSets(grouping_sets, "month_start", *levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("n").alias("n_rows"),
            count_if(col("resource_key") != "").alias("n_resources"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
            F.max("peak").alias("max_price"),
        )
    )
    return totals.select(
        "month_start",
        "depth",
        *levels,
        "n_rows",
        "n_resources",
        "mean_price",
        "max_price"
    )


def owner_concentration(prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each market's monthly Herfindahl index and top owner, based on owners' shares of rows."""
    group_cols = ["month_start", *MARKET_KEY]
    resource_counts = (
        _add_month_and_resource_key(prices).groupBy(*group_cols, "resource_key").count()
    )
    owner_counts = (
        enrich_summary(resource_counts, dimension)
        .filter(col("operator_owner") != "")
        .groupBy(*group_cols, upper("operator_owner").alias("owner"))
        .agg(F.sum("count").alias("n"))
    )
    n_rows = F.sum("n")
    return owner_counts.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        count("*").alias("n_owners"),
        (F.sum(F.pow("n", 2)) / F.pow(n_rows, 2)).alias("concentration"),
        F.min(struct(-col("n"), "owner"))["owner"].alias("top_owner"),
        (F.max("n") / n_rows).alias("top_share"),
    )


def top_priced_resources(
    prices: DataFrame, dimension: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` resources by peak price per day and commodity, with their plant, fuel and owner."""
    group_cols = ["price_date", "commodity_type"]
    peak = F.min(struct((-col("marginal_price")).alias("negated"), "time_interval"))
    daily_peaks = (
        with_resource_key(filter_priced_rows(prices))
        .groupBy(*group_cols, "resource_key")
        .agg(
            (-peak["negated"]).alias("peak_price"),
            peak["time_interval"].alias("peak_at"),
        )
    )
    ranked = top_n_per_key(
        daily_peaks, group_cols, [desc("peak_price"), "resource_key"], n, "price_rank"
    )
    return enrich_summary(ranked, dimension).select(
        *group_cols,
        "price_rank",
        "resource_key",
        "peak_price",
        "peak_at",
        "plant_name",
        "fuel",
        "operator_owner"
    )
