"""Resource clustering and fuel classification based on duty profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    avg,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    lower,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from headroom.functions.text import null_if_empty
from headroom.market import COMMODITY_NAMES
from headroom.operators.enrichment import enrich_summary
from headroom.operators.joins import lookup_join
from headroom.operators.series import (
    filter_priced_rows,
    filter_timestamped_rows,
    with_resource_key,
)
from headroom.runtime import checkpoint_with_metric

# Approximate number of fuel centroids that a resource is compared with per block.
_FUELS_PER_BLOCK = 500


def duty_shares() -> list[Column]:
    """Return aggregate expressions for the fraction of a resource's rows in each commodity and four-hour block."""
    block = floor(hour("time_interval") / 4)
    conditions = [
        F.col("commodity_type") == name for name in COMMODITY_NAMES.values()
    ] + [block == n for n in range(6)]
    return [count_if(condition) / count("*") for condition in conditions]


def cluster_resources(
    stored_df: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster resources into peer groups using k-means on their ``duty_shares``."""
    valid_df = filter_timestamped_rows(
        stored_df.filter(F.col("commodity_type").isin(*COMMODITY_NAMES.values()))
    )
    profiles_df = (
        with_resource_key(valid_df)
        .groupBy("resource_key")
        .agg(
            count("*").alias("n_rows"),
            array_to_vector(array(*duty_shares())).alias("features"),
        )
    )
    profiles_df, n_resources = checkpoint_with_metric(profiles_df, count("*"))
    if n_resources < 2:
        return profiles_df.withColumn("cluster_no", lit(0)).drop("features")
    # The default solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=50,
        tol=0.002,
        solver="row",
        predictionCol="cluster_no",
    )
    return k_means.fit(profiles_df).transform(profiles_df).drop("features")


def infer_missing_fuel(stored_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Predict each priced resource's fuel with a nearest-centroid classifier on duty and price features.

    A resource with a known fuel is excluded from that fuel's centroid when it is classified, so
    comparing ``predicted_fuel`` with ``known_fuel`` gives the leave-one-out accuracy.
    """
    # The square root transform stabilizes variance across small and large shares.
    features = [
        *map(sqrt, duty_shares()),
        avg(log1p(greatest("marginal_price", lit(0.0)))),
    ]
    profiles_df = (
        with_resource_key(filter_priced_rows(stored_df))
        .groupBy("resource_key")
        .agg(array(*features).alias("traits"))
    )
    labelled_df = enrich_summary(profiles_df, dimension_df).select(
        "resource_key", null_if_empty(lower("fuel")).alias("known_fuel"), "traits"
    )
    feature_cols = [F.col("traits")[index] for index in range(len(features))]
    metrics = array(approx_count_distinct("known_fuel"), *map(var_pop, feature_cols))
    labelled_df, (n_fuels, *variances) = checkpoint_with_metric(labelled_df, metrics)
    n_blocks = 1 + int(n_fuels or 0) // _FUELS_PER_BLOCK

    def distance_to(fuel: Column) -> Column:
        terms = [
            F.pow(col - fuel["centre"][i], 2) / variances[i]
            for i, col in enumerate(feature_cols)
            if variances[i]
        ]
        # Excluding one of n members scales its distance to the centroid by n / (n - 1).
        leave_one_out_scale = coalesce(
            F.pow(try_divide(fuel["n"], fuel["n"] - 1), 2), lit(float("nan"))
        )
        scale = when(
            fuel["name"] == F.col("known_fuel"), leave_one_out_scale
        ).otherwise(1.0)
        return struct(
            (sum(terms, lit(0.0)) * scale).alias("distance"), fuel["name"].alias("name")
        )

    replicated_df = labelled_df.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    joined_df = lookup_join(
        replicated_df,
        _fit_fuel_centroids(labelled_df, feature_cols, n_blocks),
        ["block"],
    )
    nearest = F.min(array_min(transform("fuels", distance_to)))
    return joined_df.groupBy("resource_key", "known_fuel").agg(
        nearest["name"].alias("predicted_fuel")
    )


def _fit_fuel_centroids(
    labelled_df: DataFrame, feature_cols: list[Column], n_blocks: int
) -> DataFrame:
    """Return one ``fuels`` array per ``block``, with each fuel's ``name``, count ``n`` and centroid ``centre``."""
    centroids_df = (
        labelled_df.filter(F.col("known_fuel").isNotNull())
        .groupBy(F.col("known_fuel").alias("name"))
        .agg(count("*").alias("n"), array(*map(avg, feature_cols)).alias("centre"))
    )
    block = pmod(F.hash("name"), lit(n_blocks)).alias("block")
    return centroids_df.groupBy(block).agg(
        collect_list(struct("name", "n", "centre")).alias("fuels")
    )
