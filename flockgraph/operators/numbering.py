"""Consecutive numbers for sorted rows, without sorting in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize


def in_order(df: DataFrame, *keys: str | Column) -> tuple[DataFrame, int]:
    """``df`` with ``no``: 0, 1, 2, ... in order of ``keys``; and the number of rows.

    Ranges of the keys are sorted and numbered each in its own task; the ranges' sizes,
    one number per partition, then shift the local numbers to global ones.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(
        df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumn("range_no", F.spark_partition_id())
        .withColumn("no", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "numbered")
    offsets, total = [], 0
    for range_no, rows in sorted(ranged.groupBy("range_no").count().collect()):
        offsets.append((range_no, total))
        total += rows
    shift = spark.createDataFrame(offsets, "range_no int, shift long")
    return (ranged.join(F.broadcast(shift), "range_no")
            .select(*df.columns, (F.col("shift") + F.col("no")).alias("no"))), total
