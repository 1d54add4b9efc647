"""Distributed connected components for graphs that may not fit on a single machine.

Edges are rewritten by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until each component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from candor.llm.groups import aggregate_for_skew_join
from candor.storage import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        coalesce("smallest", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return edges.join(_min_neighbours(edges), "high").select(
        col("smallest").alias("low"), high.alias("high")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return node_stats.filter("is_high = 1 and degree > 1").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`low` < `high`) to one edge from each non-root node to the smallest node in its component.

    Each iteration is materialized to shared storage, so losing an executor recomputes at most part of one iteration.
    """
    edges = materialize(edges.select("low", "high").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
