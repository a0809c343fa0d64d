"""Commit markers for tables that grow by whole runs.

A table that is appended to by repeated or restarted runs is kept as one
folder per run (``<root>/<kind>/run=<id>``).  A run's output counts only once
its commit marker (``<root>/_commits/run=<id>``) exists, and the marker is
written after all of the run's data.  A run that stops part way therefore
leaves files that no reader sees, and the next run simply redoes its work.
The markers are listed through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """A run id that sorts in creation order and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Ids of the runs whose commit marker exists, in name order."""
    fs, hpath = _fs_and_path(spark, f"{root}/_commits")
    if not fs.exists(hpath):
        return []
    runs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("run="):
            runs.append(name[len("run="):])
    return sorted(runs)


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Writes the commit marker of a run (an empty file; run ids never repeat)."""
    fs, hpath = _fs_and_path(spark, f"{root}/_commits/run={run_id}")
    fs.create(hpath, False).close()


def latest_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """For runs committed as ``<key>.<attempt>``, the newest attempt of each key."""
    latest: dict[str, str] = {}
    for run in committed_runs(spark, root):
        key, _, attempt = run.partition(".")
        if attempt and attempt > latest.get(key, ""):
            latest[key] = attempt
    return latest


def run_paths(root: str, kind: str, runs: list[str]) -> list[str]:
    return [f"{root}/{kind}/run={r}" for r in runs]
