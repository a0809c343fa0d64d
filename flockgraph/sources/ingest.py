"""Exactly-once loading of raw edge files into a typed edge table.

The store at ``root`` holds, per committed run, the parsed edges
(``edges/run=<id>``) and the malformed lines (``quarantine/run=<id>``), each with its
file and line number.  A run leaves out the lines that committed runs hold, writes its
two outputs, then commits, so it does not matter in which order the parts of a file
are offered.  Re-running a run, or restarting one that stopped, adds nothing twice, and
the stored table equals a parse of every line ever offered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize_at, release
from flockgraph.sources.edge_lines import parse_edge_lines, quarantine_edge_lines
from flockgraph.sources.ledger import commit_run, committed_runs, new_run_id, run_paths

_EDGE_SCHEMA = "file string, line_no bigint, src bigint, dst bigint"
_LINE_SCHEMA = "file string, line_no bigint, line string"


def _read_runs(spark: SparkSession, root: str, kind: str, schema: str) -> DataFrame:
    runs = committed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*run_paths(root, kind, runs))


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    """The typed edge table: ``file, line_no, src, dst``."""
    return _read_runs(spark, root, "edges", _EDGE_SCHEMA)


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines set aside by the committed runs."""
    return _read_runs(spark, root, "quarantine", _LINE_SCHEMA)


def loaded_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file, line_no`` of every line that a committed run has loaded, readable or not."""
    return stored_edges(spark, root).select("file", "line_no").union(
        stored_quarantine(spark, root).select("file", "line_no"))


def ingest_lines(spark: SparkSession, lines: DataFrame, root: str) -> str | None:
    """Loads the offered ``file, line_no, line`` rows not yet loaded.

    Returns the id of the committed run, or ``None`` when every offered line was
    already loaded.
    """
    fresh, path = materialize_at(lines.join(loaded_lines(spark, root), ["file", "line_no"], "left_anti"), "fresh_lines")
    run_id = None
    if not fresh.isEmpty():
        run_id = new_run_id()
        parse_edge_lines(fresh).write.parquet(f"{root}/edges/run={run_id}")
        quarantine_edge_lines(fresh).write.parquet(f"{root}/quarantine/run={run_id}")
        commit_run(spark, root, run_id)
    release(spark, path)
    return run_id


def offered_files(lines: DataFrame, files: list[str]) -> DataFrame:
    """The lines of the named files only (a run that sees part of the input)."""
    return lines.where(F.col("file").isin(files))
