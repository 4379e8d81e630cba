"""Coverage and consistency checks on the manually maintained resource list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from headroom.functions.text import resource_key, tidy_text
from headroom.layouts import ATTRIBUTES
from headroom.operators.enrichment import (
    PREVIEW_SIZE,
    dedup_dimension,
    enrich_summary,
    normalize_lookup_entries,
)
from headroom.operators.filters import filter_any_blank
from headroom.operators.graph import connected_components
from headroom.operators.joins import Lookup, lookup_join
from headroom.operators.ordering import add_position
from headroom.operators.series import filter_timestamped_rows, with_resource_key
from headroom.operators.similarity import find_fuzzy_matches
from headroom.runtime import checkpoint


def unmatched_resources(stored_prices: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the resource names that lack a label, numbered in sorted order, with their row counts.

    ``is_listed`` distinguishes an incomplete lookup entry from a missing one.
    """
    name_counts = stored_prices.groupBy(
        tidy_text("resource_name").alias("resource_name")
    ).agg(count("*").alias("n_rows"))
    enriched = enrich_summary(
        name_counts.withColumn("resource_key", resource_key("resource_name")), dimension
    )
    unmatched = filter_any_blank(enriched, ATTRIBUTES).select(
        "resource_name", "is_listed", "n_rows"
    )
    in_preview = (col("position") <= PREVIEW_SIZE).alias("in_preview")
    numbered = add_position(unmatched, ["resource_name"])
    return numbered.select(
        "resource_name", "position", in_preview, "is_listed", "n_rows"
    )


def find_lookup_conflicts(resource_list: DataFrame) -> DataFrame:
    """Find attributes where a later entry conflicts with the retained entry or would fill a blank in it."""
    retained_entries = dedup_dimension(resource_list).select(
        "resource_key", struct("entry_id", *ATTRIBUTES).alias("kept")
    )
    comparisons = [
        struct(
            lit(name).alias("attribute_name"),
            col(f"kept.{name}").alias("kept_value"),
            col(name).alias("ignored_value"),
        )
        for name in ATTRIBUTES
    ]
    kept_entry_id = col("kept.entry_id").alias("kept_entry_id")
    kept_value = col("kept_value")
    ignored_value = col("ignored_value")
    return (
        lookup_join(
            normalize_lookup_entries(resource_list), retained_entries, ["resource_key"]
        )
        .select("entry_id", "resource_key", kept_entry_id, inline(array(*comparisons)))
        .filter((ignored_value != "") & (ignored_value != kept_value))
        .select(
            "entry_id",
            "attribute_name",
            "resource_key",
            "kept_entry_id",
            kept_value,
            ignored_value,
        )
        .withColumn("fills_blank", kept_value == "")
    )


def compute_lookup_coverage(
    stored_prices: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Count the prices with a complete, partial or missing lookup entry, by day and region."""
    group_columns = ["price_date", "region_name"]
    resource_counts = (
        filter_timestamped_rows(stored_prices)
        .groupBy(*group_columns, resource_key("resource_name").alias("resource_key"))
        .count()
    )
    is_listed = col("is_listed")
    is_incomplete = least(*ATTRIBUTES) == ""
    n_complete, n_partial, n_unlisted = (
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (~is_incomplete, is_listed & is_incomplete, ~is_listed)
    )
    return (
        enrich_summary(resource_counts, dimension)
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("n_rows"),
            n_complete.alias("n_complete"),
            n_partial.alias("n_partial"),
            n_unlisted.alias("n_unlisted"),
            (n_complete / F.sum("count")).alias("complete_share"),
            count_if(~is_listed & (col("resource_key") != "")).alias("n_unlisted_keys"),
        )
    )


def build_resource_inventory(
    stored_prices: DataFrame, resource_list: DataFrame
) -> DataFrame:
    """List every priced or listed resource with its spelling statistics and first and last seen times."""
    spellings = stored_prices.groupBy("resource_name").agg(
        count("*").alias("n"),
        F.min("time_interval").alias("first"),
        F.max("time_interval").alias("last"),
    )
    resource_stats = (
        with_resource_key(spellings)
        .groupBy("resource_key")
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_spellings"),
            F.min(struct(-col("n"), "resource_name"))["resource_name"].alias(
                "usual_spelling"
            ),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    entry_counts = (
        with_resource_key(resource_list)
        .groupBy("resource_key")
        .agg(count("*").alias("n_entries"))
    )
    return entry_counts.join(resource_stats, "resource_key", "full").fillna(0)


def suggest_lookup_matches(
    stored_prices: DataFrame, resource_list: DataFrame
) -> DataFrame:
    """For each priced but unlisted resource, suggest the closest fuzzy match among listed resources with no prices."""
    inventory = build_resource_inventory(stored_prices, resource_list).filter(
        (col("n_entries") == 0) | (col("n_rows") == 0)
    )
    unmatched_keys = checkpoint(
        inventory.select("resource_key", (col("n_rows") > 0).alias("is_priced"))
    )
    unlisted = unmatched_keys.filter("is_priced").select("resource_key")
    unpriced = unmatched_keys.filter(~col("is_priced")).select("resource_key")
    best_match = F.min(struct("distance", "candidate"))
    suggestions = (
        find_fuzzy_matches(unlisted, unpriced)
        .groupBy(col("text").alias("resource_key"))
        .agg(
            best_match["candidate"].alias("suggested_key"),
            best_match["distance"].alias("distance"),
            count("*").alias("n_candidates"),
        )
    )
    return unlisted.join(suggestions, "resource_key", "left").fillna(
        {"n_candidates": 0}
    )


def cluster_resources_by_plant(resource_list: DataFrame) -> DataFrame:
    """Cluster resources transitively linked by shared plant names, identifying each cluster by its smallest key."""
    entries = with_resource_key(resource_list).select(
        "resource_key", resource_key("plant_name").alias("plant_key")
    )
    plant_entries = entries.filter(col("plant_key") != "")
    # Link each resource to its plant's smallest resource key, giving one edge per entry instead of one per pair.
    plants = Lookup(
        plant_entries.groupBy("plant_key").agg(F.min("resource_key").alias("anchor")),
        ["plant_key"],
    )
    components = connected_components(
        plants.join(plant_entries).select("resource_key", "anchor").toDF("a", "b")
    )

    plant_anchors = plants.rows.select("anchor", lit(1))
    members = (
        entries.select("resource_key", lit(0).alias("n_plants"))
        .union(plant_anchors)
        .groupBy("resource_key")
        .agg(F.sum("n_plants").alias("n_plants"))
        .join(components.toDF("resource_key", "component"), "resource_key", "left")
        .withColumn("component", coalesce("component", "resource_key"))
    )
    clusters = members.groupBy("component").agg(
        F.min("resource_key").alias("family_key"),
        count("*").alias("n_resources"),
        F.sum("n_plants").alias("n_plants"),
    )
    return lookup_join(members.drop("n_plants"), clusters, ["component"]).drop(
        "component"
    )
