"""Shortest paths and diameter: hand-worked graph, brute force and DuckDB."""

from __future__ import annotations

import random
from collections import deque

import pytest
from flockgraph.plans import path_reports as pr
from tests.compare import assert_same_rows

TINY = [(1, 2, 1), (2, 3, 1), (3, 1, 2), (1, 3, 5), (3, 4, 2), (4, 1, 1), (4, 5, 3), (6, 1, 1)]
SCHEMA = "src bigint, dst bigint, weight bigint"


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(TINY, SCHEMA)


def brute_weighted(edges, source, max_edges):
    best = {source: 0}
    cur = {source: 0}
    for _ in range(max_edges):
        nxt = dict(cur)
        for s, d, w in edges:
            if w is not None and s in cur and (d not in nxt or cur[s] + w < nxt[d]):
                nxt[d] = cur[s] + w
        cur = nxt
    best.update(cur)
    return best


def brute_hops(edges, source):
    adj = {}
    for s, d, _ in edges:
        adj.setdefault(s, []).append(d)
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


CASES = [
    (pr.initial_distances, pr.INITIAL_DISTANCES_SQL),
    (pr.relax_distances, pr.RELAX_DISTANCES_SQL),
    (pr.hop_distance_histogram, pr.HOP_DISTANCE_HISTOGRAM_SQL),
    (pr.weighted_distances_within_rounds, pr.WEIGHTED_DISTANCES_WITHIN_ROUNDS_SQL),
    (pr.graph_diameter, pr.GRAPH_DIAMETER_SQL),
    (pr.diameter_from_sources, pr.DIAMETER_FROM_SOURCES_SQL),
    (pr.reachable_from_source, pr.REACHABLE_FROM_SOURCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), sql, small_dir)
