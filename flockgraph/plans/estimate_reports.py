"""Estimates from sketches, samples and random walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockgraph.operators import estimates
from flockgraph.sources.tables import read_edges


def approx_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct followers of every followed account."""
    return estimates.approx_distinct_followers(read_edges(spark, tables_dir))


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower counts at the 50th, 90th, 99th and 99.9th percentiles, from a sketch."""
    return estimates.approx_follower_quantiles(read_edges(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts, followers and followed accounts."""
    return estimates.approx_distinct_accounts(read_edges(spark, tables_dir))


def approx_top_followed(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The most followed accounts from one bounded-memory pass."""
    return estimates.approx_top_followed(read_edges(spark, tables_dir), n)


def approx_triangle_count(spark: SparkSession, tables_dir: str, p: float = 0.5,
                          seed: int = 17) -> DataFrame:
    """Directed triangles estimated from a sample of follow pairs."""
    return estimates.approx_triangle_count(read_edges(spark, tables_dir), p, seed)


def approx_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85,
                    walks_per_vertex: int = 4) -> DataFrame:
    """PageRank estimated from random walks over the follow graph."""
    return estimates.approx_pagerank(read_edges(spark, tables_dir), damping, walks_per_vertex)
