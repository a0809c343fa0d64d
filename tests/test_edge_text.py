"""Raw edge-line parsing, quarantine, file quality and exactly-once ingest."""

from __future__ import annotations

import pytest

from flockgraph.plans import edge_text_reports as er
from flockgraph.sources import ingest
from tests.compare import assert_same_rows, spark_rows

# Hand-written lines covering each malformed shape; made up for the test.
LINES = [
    ("a.csv", 1, "1,2"), ("a.csv", 2, "3,2,9"), ("a.csv", 3, "7"), ("a.csv", 4, "4,"),
    ("a.csv", 5, ""), ("a.csv", 6, ",2"), ("a.csv", 7, "5,002"), ("a.csv", 8, "6, 2"),
    ("a.csv", 9, " 6,2\r"), ("a.csv", 10, "a,b"), ("a.csv", 11, "src,dst"),
    ("a.csv", 12, "5\t2"), ("a.csv", 13, "9223372036854775808,1"),
    ("a.csv", 14, "9223372036854775807,-3"), ("a.csv", 15, "١,2"),
    ("b.csv", 1, "#" + "x" * 5000), ("b.csv", 2, "  \t\r"), ("b.csv", 3, "+8,9,"),
    ("b.csv", 4, "1,2 "), ("b.csv", 5, "1,2"),
]
GOOD = {("a.csv", 1): (1, 2), ("a.csv", 2): (3, 2), ("a.csv", 7): (5, 2), ("a.csv", 8): (6, 2),
        ("a.csv", 9): (6, 2), ("a.csv", 14): (9223372036854775807, -3),
        ("b.csv", 3): (8, 9), ("b.csv", 5): (1, 2)}


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, line string")


@pytest.mark.parametrize("query,sql", [
    (er.parse_edge_lines, er.PARSE_EDGE_LINES_SQL),
    (er.quarantine_edge_lines, er.QUARANTINE_EDGE_LINES_SQL),
    (er.edge_file_quality, er.EDGE_FILE_QUALITY_SQL),
    (er.ingest_edge_files, er.INGEST_EDGE_FILES_SQL),
])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def test_ingest_is_exactly_once(spark, lines, scratch_dir):
    root = scratch_dir + "/store"
    a_only = ingest.offered_files(lines, ["a.csv"])
    assert ingest.ingest_lines(spark, a_only, root) is not None
    assert ingest.ingest_lines(spark, a_only, root) is None
    assert ingest.ingest_lines(spark, lines, root) is not None
    assert ingest.ingest_lines(spark, lines, root) is None
    stored = {(f, n): (s, d) for f, n, s, d in spark_rows(ingest.stored_edges(spark, root))}
    assert stored == GOOD
    assert ingest.stored_quarantine(spark, root).count() == len(LINES) - len(GOOD)


def test_ingest_adds_the_new_lines_of_a_grown_file(spark, lines, scratch_dir):
    assert ingest.ingest_lines(spark, lines.where("line_no <= 3"), scratch_dir) is not None
    assert ingest.ingest_lines(spark, lines, scratch_dir) is not None
    assert ingest.ingest_lines(spark, lines, scratch_dir) is None
    assert ingest.stored_edges(spark, scratch_dir).count() == len(GOOD)
    assert ingest.stored_quarantine(spark, scratch_dir).count() == len(LINES) - len(GOOD)


def test_ingest_takes_the_parts_of_a_file_in_any_order(spark, lines, scratch_dir):
    for part in ("line_no > 3", "line_no = 2", "true"):
        assert ingest.ingest_lines(spark, lines.where(part), scratch_dir) is not None
    assert ingest.ingest_lines(spark, lines, scratch_dir) is None
    assert ingest.stored_edges(spark, scratch_dir).count() == len(GOOD)
    assert ingest.stored_quarantine(spark, scratch_dir).count() == len(LINES) - len(GOOD)


def python_rule(line):
    """The well-formed-line rule written directly in Python."""
    import re

    fields = line.split(",")
    if len(fields) < 2:
        return None
    ids = []
    for field in fields[:2]:
        text = field.strip(" \t\r")
        if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
            return None
        value = int(text)
        if not -(2 ** 63) <= value < 2 ** 63:
            return None
        ids.append(value)
    return tuple(ids)
