"""Stored summaries of follow records, kept up to date by merging arrival days.

Follow records arrive in batches keyed by the UTC date they reached the store.
A merge takes the days that no committed run has merged yet, writes their summary
(``parts/run=<id>``) and their keys with their number of rows (``batches/run=<id>``)
in one pass over the offered rows, then commits the run.  It costs its own days,
never the whole table.  A day offered again with as many rows is skipped; with
another number of rows it is an error, as its first rows are already part of the
table: merge a day only once it is over.  A run that stops before committing is
ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.functions.calendar import utc_date
from flockgraph.sources.ledger import (
    commit_run,
    committed_runs,
    new_run_id,
    run_paths,
)


def arrival_day() -> Column:
    """The batch key of a follow record; rows without an arrival time share one."""
    return F.coalesce(utc_date("seen_at"), F.lit("0001-01-01").cast("date"))


@dataclass(frozen=True)
class ArrivalStore:
    """A table that is the combination of the summaries of its arrival days.

    ``summarize`` turns follow records into rows of ``schema``; ``combine``
    merges any number of such rows, in any grouping and order.
    """

    root: str
    schema: str
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def merged_days(self, spark: SparkSession) -> DataFrame:
        """``batch, rows``: every day merged by a committed run."""
        runs = committed_runs(spark, self.root)
        if not runs:
            return spark.createDataFrame([], "batch date, rows bigint")
        return spark.read.schema("batch date, rows bigint").parquet(*run_paths(self.root, "batches", runs))

    def merge(self, follows: DataFrame) -> bool:
        """Merges the days of ``follows`` not merged yet; ``False`` if there are none."""
        spark = follows.sparkSession
        known = self.merged_days(spark).select("batch", F.col("rows").alias("known"))
        days = (follows.groupBy(arrival_day().alias("batch")).agg(F.count(F.lit(1)).alias("rows"))
                .join(known, "batch", "left").persist())
        try:
            changed = days.where("rows != known").orderBy("batch").first()
            if changed is not None:
                raise ValueError(f"arrival day {changed['batch']} was merged with {changed['known']} rows "
                                 f"and now has {changed['rows']}")
            new = days.where("known is null").select("batch", "rows")
            if new.isEmpty():
                return False
            run_id = new_run_id()
            fresh = follows.join(new, arrival_day() == F.col("batch"), "left_semi")
            self.summarize(fresh).write.parquet(f"{self.root}/parts/run={run_id}")
            new.write.parquet(f"{self.root}/batches/run={run_id}")
            commit_run(spark, self.root, run_id)
            return True
        finally:
            days.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The table over every committed run, from one scan however many there are."""
        paths = run_paths(self.root, "parts", committed_runs(spark, self.root))
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.combine(spark.read.schema(self.schema).parquet(*paths))


def follower_count_store(root: str) -> ArrivalStore:
    """The table ``user_id, followers, last_seen_at``."""
    return ArrivalStore(
        root, "user_id bigint, followers bigint, last_seen_at timestamp",
        lambda follows: (follows.groupBy(F.col("dst").alias("user_id"))
                         .agg(F.count(F.lit(1)).alias("followers"), F.max("seen_at").alias("last_seen_at"))),
        lambda parts: (parts.groupBy("user_id")
                       .agg(F.sum("followers").alias("followers"), F.max("last_seen_at").alias("last_seen_at"))))
