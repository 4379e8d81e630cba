"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from headroom.operators.joins import Lookup
from headroom.runtime import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``a``-``b`` with its ``component``, identified by a representative node.

    Each iteration merges every node into the minimum of itself and its neighbours, under an ordering
    that changes between iterations. The graph shrinks by a constant factor each time, so even a long
    chain needs only O(log n) iterations. Nodes that have only self-loops are
    excluded.
    """
    mappings: list[Lookup] = []
    while True:
        non_loop_edges = edges.filter(col("a") != col("b"))
        canonical_edges = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        # A checkpoint would retain Catalyst's size estimate, which is cubed by the joins in each iteration.
        edges, n_edges = write_scratch_table(canonical_edges.distinct(), "edges")
        if not n_edges:
            break
        mappings.append(_find_merge_targets(edges, seed=len(mappings)))
        edges = _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        remapped_df = _remap_nodes(
            mapping.rows.toDF("member", "merged_into"), "merged_into", components
        )
        components = Lookup(remapped_df.toDF("node", "component"), ["node"])
    return components.rows


def _find_merge_targets(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to its merge target. The first iteration uses natural order, collapsing most star graphs at once."""

    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(endpoint, lit(seed)) if seed else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("choice")
    )
    return Lookup(
        candidates.groupBy("node").agg(F.min("choice")["node"].alias("component")),
        ["node"],
    )


def _remap_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets."""
    joined_df = mapping.join(df.withColumn("node", col(column)))
    return joined_df.withColumn(column, coalesce("component", column)).select(
        *df.columns
    )
