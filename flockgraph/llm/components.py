"""Connected components of an undirected graph given as an edge list.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step connects the neighbours
of a node to their smallest member, so the edges turn into one star per
component after a number of steps that grows with the logarithm of the graph.
A step is made of aggregations with map-side combining and of equi-joins whose
hot keys Spark can split; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize_observed, release


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of each node to its smallest neighbour."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("big").alias("node"), F.col("small").alias("near")),
        F.struct(F.col("small").alias("node"), F.col("small").alias("near")))).alias("e"))
    lowest = ends.groupBy(F.col("e.node").alias("node")).agg(F.min("e.near").alias("lowest"))
    return (edges.join(lowest, F.col("small") == F.col("node"))
            .select("big", F.col("lowest").alias("small")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects the smaller neighbours of each node, and itself, to the smallest."""
    lowest = edges.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("lowest"))
    return (edges.join(lowest, F.col("big") == F.col("node"))
            .select(F.explode(F.array(
                F.struct(F.col("small").alias("big"), F.col("lowest").alias("small")),
                F.struct("big", F.col("lowest").alias("small")))).alias("e"))
            .select("e.*").where("big > small").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that an edge names.

    ``edges`` has two bigint columns, in either direction, repeats and
    self-loops included; rows with a null end are ignored.  ``component`` is
    the smallest node of the component.  Nodes without an edge to another node
    do not appear.  No edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = (edges.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
             .where("big > small").distinct())
    mark = [F.count("*").alias("edges"),
            F.sum(F.xxhash64("big", "small").cast("decimal(38,0)")).alias("digest")]
    edges, path, seen = materialize_observed(edges, mark, "components")
    while seen["edges"]:
        following, next_path, now = materialize_observed(
            _small_star(_large_star(edges)), mark, "components")
        release(edges.sparkSession, path)
        edges, path = following, next_path
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).union(roots)
