"""Readers for the stored tables of a follow graph.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``:

* ``follows``          -- ``src, dst, weight, followed_at, seen_at``: one row per
  follow record (a multigraph; nothing is deduplicated).
* ``follow_lines``     -- ``file, line_no, line``: raw ``follower,followed`` text.
* ``users``            -- ``user_id, handle, display_name, joined_at``.
* ``initial_centers``  -- ``set_name, position, center``: saved k-means seeds.

Readers return lazy DataFrames; Catalyst prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow records (the edge list)."""
    return read_table(spark, tables_dir, "follows")


def read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Just ``src, dst`` of every follow record."""
    return read_follows(spark, tables_dir).select("src", "dst")


def read_follow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge text, one row per line with its file and 1-based line number."""
    return read_table(spark, tables_dir, "follow_lines")


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account list (may hold replayed duplicate rows)."""
    return read_table(spark, tables_dir, "users")


def read_initial_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved sets of k-means starting centres."""
    return read_table(spark, tables_dir, "initial_centers")
