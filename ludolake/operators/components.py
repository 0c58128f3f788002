"""Connected components of nodes that are linked by sharing a key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from ludolake.operators.joins import join_lookup
from ludolake.sources.scratch import materialize, release


def build_star_edges(
    node_keys: DataFrame, hub_condition: Column | None = None
) -> DataFrame:
    """Link each ``node`` to one ``hub`` per ``key``: the smallest eligible node with that key.

    A key shared by n nodes produces n edges instead of n squared. The many keys with a single node
    produce none, and neither do keys where no row satisfies ``hub_condition``.
    """
    candidate = (
        col("node") if hub_condition is None else when(hub_condition, col("node"))
    )
    hub = when(F.min("node") < F.max("node"), F.min(candidate))
    hubs = node_keys.groupBy("key").agg(hub.alias("hub")).dropna()
    return join_lookup(node_keys, hubs, "key").select("node", "hub")


def components(star_edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (smallest node) and component ``size``.

    Large-star and small-star steps alternate until every component is a star around its smallest
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each iteration
    halves the length of a chain, and the number of edges never grows.
    """
    endpoints = star_edges.select(greatest("node", "hub"), least("node", "hub")).toDF(
        "high", "low"
    )
    edges = materialize(endpoints.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        release(edges)
        edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)

    sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = join_lookup(edges, sizes, "low").select("high", "low", "size")
    return leaves.union(sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def with_components(
    df: DataFrame, node_column: str, star_edges: DataFrame, prefix: str
) -> DataFrame:
    """Add ``<prefix>_id`` and ``<prefix>_size`` to each node's row; isolated nodes get size 1."""
    node_components = components(star_edges).withColumnRenamed("node", node_column)
    return df.join(node_components, node_column, "left").select(
        *df.columns,
        coalesce("component", node_column).alias(f"{prefix}_id"),
        coalesce("size", lit(1)).alias(f"{prefix}_size"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()
