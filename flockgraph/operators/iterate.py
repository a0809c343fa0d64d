"""Materialising the state of an iterative job between rounds.

Catalyst has no fixed-point operator, so iterative algorithms loop on the
driver and build one small plan per round.  Without a cut, each round's plan
would contain all earlier rounds.  ``materialize`` writes the state as
Parquet into a fresh folder of the shared checkpoint storage
(``spark.checkpoint.dir``) and reads it back: the files survive the loss of
an executor, the next round's plan starts from them, and the planner sees the
real size of the state instead of an estimate compounded over rounds.

A reliable ``DataFrame.checkpoint`` would do the same but computes its input
twice (once for the action, once to write the files); one Parquet write does
it once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from flockgraph.config import new_work_dir


def materialize_at(df: DataFrame, name: str = "state") -> tuple[DataFrame, str]:
    """``df`` computed once, saved to shared storage; returns it and its folder."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize_observed(df: DataFrame, metrics: list[Column],
                         name: str = "state") -> tuple[DataFrame, str, dict]:
    """Like ``materialize_at``, and also returns aggregate ``metrics`` of the
    rows, gathered by the same write job (``DataFrame.observe``) instead of a
    second pass."""
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    saved, path = materialize_at(df.observe(obs, *metrics), name)
    return saved, path, obs.get


def materialize(df: DataFrame, name: str = "state") -> DataFrame:
    """``df`` computed once and saved to shared storage."""
    return materialize_at(df, name)[0]


def release(spark: SparkSession, path: str) -> None:
    """Deletes a folder written by ``materialize_at`` in this run, once no
    DataFrame still in use reads it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


#: Rows that a bucket should hold on large and on small inputs.
_BUCKET_ROWS, _LEAST_ROWS = 4_000_000, 50_000


class BucketedLinks:
    """Links in buckets by one end; those of a hot account lie in several.

    ``join`` takes its arguments as ``DataFrame.join`` does.  The other side needs one
    row for each key, and only it is shuffled.
    """

    def __init__(self, stored: DataFrame, hot: DataFrame | None):
        self._stored, self._hot = stored, hot
        self.table = stored if hot is None else stored.drop("_part")

    def join(self, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
        if self._hot is None:
            return self._stored.join(other, on, how)
        keys = [on] if isinstance(on, str) else on
        # a hot key's row goes to each of its parts; there are at most two hot keys a bucket
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
        copies = other.join(F.broadcast(self._hot), keys, "left").withColumn("_part", parts).drop("_parts")
        return self._stored.join(copies, [*keys, "_part"], how).drop("_part")


def bucket_count(spark: SparkSession, rows: int) -> int:
    """How many buckets suit a table: by its size, not by the session's shuffle width."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    busy = min(-(-rows // _LEAST_ROWS), spark.sparkContext.defaultParallelism)
    return max(1, min(max(busy, -(-rows // _BUCKET_ROWS)), most))


@contextmanager
def bucketed(df: DataFrame, *keys: str, buckets: int | None = None) -> Iterator[BucketedLinks]:
    """``df`` as a temporary table bucketed by ``keys``, for the length of the block.

    A loop that joins the same large table by ``keys`` every round then shuffles
    only the other side.  A key with more than half a bucket's share of the rows is
    spread over several buckets.  ``df`` is read more than once, so it should be a
    stored table.  With ``buckets`` given, their number is fixed, ``df`` is read once and
    no key is spread.  The files lie in the shared checkpoint storage and go at the end
    of the block.
    """
    spark = df.sparkSession
    name, path = f"flockgraph_{uuid.uuid4().hex}", new_work_dir(spark, "bucketed")
    hot, by, rows = None, list(keys), df.count() if buckets is None else None
    buckets = bucket_count(spark, rows) if buckets is None else buckets
    if rows is not None and buckets > 1:
        share = rows / buckets / 2
        large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > share).select(
            *keys, F.ceil(F.col("n") / share).cast("int").alias("_parts")).collect()
        if large:
            hot = spark.createDataFrame(large, df.select(*keys).schema.add("_parts", IntegerType()))
            part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_parts", F.lit(1))).cast("int")
            df = df.join(F.broadcast(hot), by, "left").withColumn("_part", part).drop("_parts")
            by.append("_part")
    # one file a bucket: each task writes its own
    df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by).saveAsTable(name, path=path)
    try:
        yield BucketedLinks(spark.table(name), hot)
    finally:
        spark.sql(f"DROP TABLE {name}")
        release(spark, path)
