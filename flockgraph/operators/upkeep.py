"""Upkeep of the stored follow table: deleted accounts, and follows that another source counts differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.degrees import vertices


def mark_deleted(follows: DataFrame, users: DataFrame) -> DataFrame:
    """``follows`` with ``removed``: whether an account at either end is not in ``users``."""
    deleted = vertices(follows).join(users.select(F.col("user_id").alias("id")), "id", "left_anti")
    marked = follows
    for end in ("src", "dst"):
        # only the deleted accounts are held in memory; a sort would hold all records of a hot account
        gone = deleted.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_deleted")).hint("shuffle_hash")
        marked = marked.join(gone, end, "left")
    return marked.select(*follows.columns, F.coalesce("src_deleted", "dst_deleted", F.lit(False)).alias("removed"))


def losses(marked: DataFrame, users: DataFrame) -> DataFrame:
    """Followers and followed accounts before and after the marked rows go, for accounts in ``users`` that lose any."""
    ends = marked.select("removed", F.explode(F.create_map(
        F.lit("followers"), "dst", F.lit("following"), "src")).alias("side", "user_id"))
    counts = [F.count_if((F.col("side") == side) & kept).alias(f"{side}_{when}")
              for side in ("followers", "following")
              for when, kept in (("before", F.lit(True)), ("after", ~F.col("removed")))]
    return (ends.groupBy("user_id").agg(*counts, F.max("removed").alias("loses")).where("loses").drop("loses")
            .join(users.select("user_id"), "user_id", "left_semi"))


def differing_pairs(in_files: DataFrame, in_table: DataFrame) -> DataFrame:
    """``src, dst, in_files, in_table``: pairs that the two lists of edges hold a different number of times."""
    both = in_files.select("src", "dst", F.lit(True).alias("filed")).union(
        in_table.select("src", "dst", F.lit(False)))
    return both.groupBy("src", "dst").agg(
        F.count_if("filed").alias("in_files"), F.count_if(~F.col("filed")).alias("in_table")
    ).where("in_files != in_table")
