"""Detect resources whose prices deviate from both their own history and their regional peers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exp,
    hour,
    least,
    log,
    sqrt,
    to_date,
    try_divide,
    var_samp,
    when,
)

from headroom.functions.times import floor_time
from headroom.operators.dedup import first_per_key
from headroom.operators.enrichment import enrich_summary
from headroom.operators.joins import lookup_join
from headroom.operators.series import filter_priced_rows, with_resource_key
from headroom.runtime import checkpoint

# Resources are peers if they have prices in the same region and time slot of this length.
PEER_SLOT = timedelta(minutes=15)

# Floor on the standard deviation of daily log prices, so that a flat history does not cause false positives.
_NOISE_FLOOR = 0.1


def score_price_anomalies(
    prices_df: DataFrame,
    dimension_df: DataFrame,
    history_days: int = 28,
    min_history: int = 4,
    alert_threshold: float = 4.0,
) -> DataFrame:
    """Return the most anomalous day for each resource with a positive price, with plant and operator details.

    ``own_score`` is the z-score of that day's log price against the resource's previous
    ``history_days`` priced days, adjusted for commodity and hour. ``peer_score`` is the z-score of its
    premium over its peers. ``anomaly_score`` is the smaller absolute value if both have the same sign
    and 0 otherwise, so region-wide spikes and consistently expensive plants are not flagged. It is null
    for a resource that never had ``min_history`` prior days with peers. ``n_unusual_days`` counts the
    days that score at least ``alert_threshold``.
    """
    resource_window = Window.partitionBy("resource_key")
    history_window = resource_window.orderBy("price_date").rowsBetween(
        -history_days, -1
    )

    def compute_z_score(name: str) -> Column:
        stddev = sqrt(var_samp(name).over(history_window) + _NOISE_FLOOR**2)
        return when(
            count(name).over(history_window) >= min_history,
            (col(name) - avg(name).over(history_window)) / stddev,
        )

    own_score, peer_score, anomaly_score, level = map(
        col, ("own_score", "peer_score", "anomaly_score", "level")
    )
    combined_score = when(
        own_score * peer_score > 0, least(F.abs(own_score), F.abs(peer_score))
    ).when(own_score * peer_score <= 0, 0.0)
    daily_scores = (
        _add_peer_premium(_compute_slot_levels(prices_df))
        .groupBy("resource_key", to_date("slot").alias("price_date"))
        .agg(*[avg(name).alias(name) for name in ("level", "excess", "premium")])
        .withColumns(
            {
                "day_price": exp(level),
                "usual_price": exp(
                    level - col("excess") + avg("excess").over(history_window)
                ),
                "peer_price": exp(level - col("premium")),
                "own_score": compute_z_score("excess"),
                "peer_score": compute_z_score("premium"),
            }
        )
        .withColumn("anomaly_score", combined_score)
        .withColumn("n_scored_days", count(anomaly_score).over(resource_window))
        .withColumn(
            "n_unusual_days",
            count_if(anomaly_score >= alert_threshold).over(resource_window),
        )
    )
    top_anomalies = first_per_key(
        daily_scores,
        ["resource_key"],
        [desc_nulls_last(anomaly_score), desc("price_date")],
    )
    resource_columns = [
        "resource_key",
        "plant_name",
        "location",
        "fuel",
        "operator_owner",
    ]
    detail_columns = [
        "price_date",
        "day_price",
        "usual_price",
        "peer_price",
        own_score,
        peer_score,
    ]
    return enrich_summary(top_anomalies, dimension_df).select(
        *resource_columns,
        anomaly_score,
        "n_scored_days",
        "n_unusual_days",
        *detail_columns
    )


def _compute_slot_levels(prices_df: DataFrame) -> DataFrame:
    """Compute the mean log price (``level``) per resource and slot, and its ``excess`` over the commodity-hour mean."""
    slot_key = ["resource_key", "region_name", "slot"]
    slot_prices = checkpoint(
        with_resource_key(
            filter_priced_rows(prices_df).filter(col("marginal_price") > 0)
        )
        .withColumn("slot", floor_time("time_interval", PEER_SLOT))
        .groupBy(*slot_key, "commodity_type")
        .agg(avg(log("marginal_price")).alias("level"), hour("slot").alias("hour"))
    )
    hourly_means = slot_prices.groupBy("commodity_type", "hour").agg(
        avg("level").alias("norm")
    )
    return (
        lookup_join(slot_prices, hourly_means, ["commodity_type", "hour"])
        .groupBy(*slot_key)
        .agg(
            avg("level").alias("level"), avg(col("level") - col("norm")).alias("excess")
        )
    )


def _add_peer_premium(levels: DataFrame) -> DataFrame:
    """Add ``premium``: a resource's excess minus the mean excess of its peers, or null if it has no peers."""
    region_totals = levels.groupBy("region_name", "slot").agg(
        F.sum("excess").alias("total"), count("*").alias("n")
    )
    peer_mean = try_divide(col("total") - col("excess"), col("n") - 1)
    return lookup_join(levels, region_totals, ["region_name", "slot"]).withColumn(
        "premium", col("excess") - peer_mean
    )
