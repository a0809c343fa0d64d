"""Raw edge text: parsing, quarantine, per-file quality and exactly-once ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockgraph.config import new_work_dir
from flockgraph.sources import edge_lines, ingest
from flockgraph.sources.tables import read_follow_lines

# Well-formed-line rule in DuckDB (RE2) syntax: the same shape as the Spark
# pattern, matched against the whole line.
_DUCK_OK = (r"regexp_full_match(line, '(?s)[ \t\r]*([+-]?[0-9]+)[ \t\r]*,"
            r"[ \t\r]*([+-]?[0-9]+)[ \t\r]*(,.*)?')")
_DUCK_SRC = r"try_cast(regexp_extract(line, '^[ \t\r]*([+-]?[0-9]+)', 1) AS BIGINT)"
_DUCK_DST = r"try_cast(regexp_extract(line, '^[^,]*,[ \t\r]*([+-]?[0-9]+)', 1) AS BIGINT)"
_DUCK_PARSED = f"""
parsed AS (
  SELECT file, line_no, line,
         CASE WHEN {_DUCK_OK} THEN {_DUCK_SRC} END AS src,
         CASE WHEN {_DUCK_OK} THEN {_DUCK_DST} END AS dst
  FROM follow_lines)
"""

PARSE_EDGE_LINES_SQL = f"""
WITH {_DUCK_PARSED}
SELECT file, line_no, src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def parse_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, src, dst`` for every well-formed raw edge line."""
    return edge_lines.parse_edge_lines(read_follow_lines(spark, tables_dir))


QUARANTINE_EDGE_LINES_SQL = f"""
WITH {_DUCK_PARSED}
SELECT file, line_no, line FROM parsed WHERE src IS NULL OR dst IS NULL
"""


def quarantine_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed raw edge lines, saved as their own table beside the good edges.

    Both tables are written under a fresh folder of the shared checkpoint
    storage; the returned DataFrame reads the saved quarantine back.
    """
    lines = read_follow_lines(spark, tables_dir)
    out = new_work_dir(spark, "quarantine_edge_lines")
    edge_lines.parse_edge_lines(lines).write.parquet(f"{out}/edges")
    edge_lines.quarantine_edge_lines(lines).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


EDGE_FILE_QUALITY_SQL = f"""
WITH {_DUCK_PARSED}
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS good,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS bad,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\r]*')) AS blank,
       max(line_no) AS max_line_no
FROM parsed GROUP BY file
"""


def edge_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw edge file: lines, well-formed, malformed, blank, last line number."""
    return edge_lines.edge_file_quality(read_follow_lines(spark, tables_dir))


INGEST_EDGE_FILES_SQL = PARSE_EDGE_LINES_SQL


def ingest_edge_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Loads the raw edge files into a persistent typed table, exactly once.

    Three runs share one store: the first sees half of the files, the second
    sees every file (so it loads only the rest), and the third repeats the
    second and adds nothing.  The result is the stored table at ``root``, by
    default a new one.
    """
    lines = read_follow_lines(spark, tables_dir)
    files = lines.select("file").distinct()
    first_half = files.orderBy("file").limit(files.count() // 2)
    root = root or new_work_dir(spark, "ingest_edge_files")
    ingest.ingest_lines(spark, lines.join(first_half, "file", "left_semi"), root)
    ingest.ingest_lines(spark, lines, root)
    ingest.ingest_lines(spark, lines, root)
    return ingest.stored_edges(spark, root)
