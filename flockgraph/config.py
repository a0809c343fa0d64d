"""Session settings and shared storage locations.

Iterative operators cut their lineage by writing their state, and jobs write
their intermediate files, into fresh folders under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  Nothing here ever points at a
machine-local temporary folder: the location always comes from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the operators are tuned for.  ``recommended_conf`` returns them so
#: that a launcher can pass them to ``SparkSession.builder``; the library never
#: changes a running session behind the caller's back.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions and splits skewed
    # join partitions (one account can hold a large share of all follows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hub's join partition even when that costs an extra shuffle
    # downstream: one straggler task is worse than one more exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Calendar buckets are computed from epoch micros, so results do not depend
    # on it, but UTC keeps printed timestamps unambiguous.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (one row per account) belongs in RocksDB, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


#: Target bytes of one task's input and of one shuffle partition.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None, cores: int | None = None) -> dict[str, str]:
    """The session settings the operators assume, as a fresh dict.

    With the size of the largest input (``input_bytes``) and the total number
    of executor cores, it also sizes partitions: scans split files into
    256 MB tasks, and the initial shuffle width gives each partition about
    256 MB of the input (at least two per core), which adaptive execution
    then coalesces for the smaller shuffles that follow aggregations.  For
    100 TB of follow records on 8,000 cores that is about 400,000 partitions.
    """
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.files.maxPartitionBytes"] = str(TARGET_PARTITION_BYTES)
    conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(TARGET_PARTITION_BYTES // 2)
    if input_bytes is not None:
        by_size = -(-int(input_bytes) // TARGET_PARTITION_BYTES)
        by_cores = 2 * int(cores) if cores else 1
        conf["spark.sql.shuffle.partitions"] = str(max(by_size, by_cores, 1))
    return conf


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Raises when neither is set: iterative jobs must not fall back to
    a folder that only one machine can see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by all executors")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job, on shared storage.

    The folder is ``<checkpoint dir>/flockgraph/<name>/<random id>``; each run
    gets its own, so concurrent or repeated runs never collide.
    """
    return f"{checkpoint_dir(spark)}/flockgraph/{name}/{uuid.uuid4().hex}"
