"""An exactly-once keyed table fed by ``foreachBatch``.

A stateful streaming aggregation in update mode emits, per micro-batch, the
current value of every key that changed.  ``UpsertLog`` stores each attempt at
a batch in a new folder (``<root>/updates/batch=<id>/attempt=<n>``) and then
commits that attempt.  A replayed batch (same id after a restart) holds the
same rows; readers take the newest committed attempt of each batch, so
nothing is counted twice and no earlier files are touched.
The table is read as, per key, the row of the latest committed batch, in one
scan over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.sources.ledger import commit_run, latest_attempts, new_run_id


class UpsertLog:
    """Keyed table of the latest value per key over committed micro-batches."""

    def __init__(self, root: str, keys: list[str], values: list[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: saves this attempt at the batch, then commits it."""
        name = f"{batch_id:020d}"
        attempt = new_run_id()
        (batch.select(*self.keys, *self.values, F.lit(batch_id).cast("bigint").alias("_batch"))
         .write.parquet(f"{self.root}/updates/batch={name}/attempt={attempt}"))
        commit_run(batch.sparkSession, self.root, f"{name}.{attempt}")

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every row of the committed batches, with the number of its batch in ``_batch``."""
        batches, schema = latest_attempts(spark, self.root), f"{schema}, _batch bigint"
        if not batches:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(
            *[f"{self.root}/updates/batch={b}/attempt={a}" for b, a in sorted(batches.items())])

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The current table: per key, the values of its latest committed batch."""
        rows = self.rows(spark, schema)
        latest = F.max_by(F.struct(*self.values), F.col("_batch")).alias("_v")
        return (rows.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values]))
