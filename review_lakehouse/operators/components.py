"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge set never
grows and paths shorten geometrically, so even very long chains converge in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and nodes with only self-loops are omitted.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges", replacing=edges)
        edges = materialize(_small_star(edges), "edges", replacing=edges)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each ``high`` node's smallest neighbour. Materialized, as AQE cannot split a skewed join on an aggregate."""
    return materialize(
        edges.groupBy("high").agg(F.min("low").alias("lowest")), "lowest-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
