"""Triangles, paths and reciprocity: hand cases, brute force and DuckDB."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flockgraph.operators import triangles
from tests.compare import spark_rows

EDGE_CASES = {
    "empty": ([], 0, 0, 0),
    "one cycle": ([(1, 2), (2, 3), (3, 1)], 3, 3, 1),
    "not a cycle": ([(1, 2), (2, 3), (1, 3)], 1, 0, 0),
    "both orientations": ([(1, 2), (2, 3), (3, 1), (2, 1), (3, 2), (1, 3)], 12, 6, 2),
    "duplicate edge": ([(1, 2), (1, 2), (2, 3), (3, 1)], 5, 6, 2),
    "mutual pair": ([(1, 2), (2, 1)], 2, 0, 0),
    "lone self-loop": ([(1, 1)], 1, 1, 0),
    "self-loop and mutual pair": ([(1, 1), (1, 2), (2, 1)], 5, 4, 1),
}


def brute(edges):
    """Closed walks by direct enumeration over edge rows."""
    paths = [(a, b, d) for a, b in edges for c, d in edges if b == c]
    rows = Counter(e for e in edges)
    closed = [(a, b, c) for a, b, c in paths for _ in range(rows[(c, a)])]
    per = Counter(a for a, _, _ in closed)
    return paths, closed, per


def df(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


@pytest.mark.parametrize("name", list(EDGE_CASES))
@pytest.mark.parametrize("strategy", ["ordered", "shuffle"])
def test_edge_cases(spark, name, strategy):
    rows, n_paths, n_closed, n_tri = EDGE_CASES[name]
    e = df(spark, rows)
    assert e.transform(triangles.two_hop_paths).count() == n_paths
    assert triangles.closed_two_hop_paths(e).count() == n_closed
    assert triangles.count_triangles(e, strategy=strategy).first()[0] == n_tri


def test_random_multigraphs_match_brute_force(spark):
    rng = random.Random(7)
    for trial in range(4):
        rows = [(rng.randint(1, 7), rng.randint(1, 7)) for _ in range(rng.randint(5, 40))]
        paths, closed, per = brute(rows)
        e = df(spark, rows)
        assert sorted(spark_rows(triangles.closed_two_hop_paths(e))) == sorted(closed)
        assert triangles.two_hop_paths(e).count() == len(paths)
        got = dict(spark_rows(triangles.triangles_per_vertex(e)))
        assert got == {k: v for k, v in per.items() if v > 0}
        for strategy in ("ordered", "shuffle"):
            assert triangles.count_triangles(e, strategy=strategy).first()[0] == len(closed) // 3


def test_huge_multiplicities_count_exactly(spark):
    n = 300_001
    counts = {(1, 1): n, (1, 2): n, (2, 1): n + 1, (2, 3): n + 3, (3, 1): n - 2}
    per = {a: sum(counts.get((a, b), 0) * counts.get((b, c), 0) * counts.get((c, a), 0)
                  for b in (1, 2, 3) for c in (1, 2, 3)) for a in (1, 2, 3)}
    pairs = spark.createDataFrame([(*p, m) for p, m in counts.items()], "src bigint, dst bigint, m bigint")
    total = triangles.third_of_trace(triangles.trace_of_pairs(pairs))
    assert total.first()[0] == sum(per.values()) // 3 > 2 ** 53 // 3
    assert dict(triangles.triangles_per_vertex_of_pairs(pairs).collect()) == per


def test_many_repeats_of_a_closed_path(spark):
    e = spark.range(130).selectExpr("1L AS src", "1L AS dst")
    assert triangles.closed_two_hop_paths(e).count() == 130 ** 3


def test_tiny_graph_thresholds(spark):
    e = df(spark, [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 1), (4, 5), (6, 1)])
    assert triangles.count_triangles(e).first()[0] == 2
    assert triangles.count_triangles(e, max_id=4).first()[0] == 1
    assert triangles.count_triangles(e, max_id=3).first()[0] == 0
