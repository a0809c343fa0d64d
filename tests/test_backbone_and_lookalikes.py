"""The spanning backbone and lookalike handles against plain restatements, and bursts against SQL."""

from __future__ import annotations

import random
import re

import pytest

from flockgraph.operators import backbone
from flockgraph.operators.history import follow_bursts
from flockgraph.plans import history_reports

from .compare import assert_same_rows


def _backbone(rows):
    """Takes links from the strongest on, unless their ends are already connected."""
    links = {}
    for src, dst, weight in rows:
        if src != dst:
            key = (min(src, dst), max(src, dst))
            known = links.get(key)
            links[key] = weight if known is None else known if weight is None else max(known, weight)
    top = {x: x for key in links for x in key}

    def root(x):
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    kept = set()
    for (a, b), strength in sorted(links.items(), key=lambda link: (link[1] is None, -(link[1] or 0), link[0])):
        if root(a) != root(b):
            top[root(a)] = root(b)
            kept.add((a, b, strength))
    return kept


def test_backbone_does_not_sort_the_links_of_a_large_group(spark, monkeypatch):
    plans, save = [], backbone.materialize_observed

    def saved(df, metrics, name):
        if name == "backbone_links":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df, metrics, name)

    monkeypatch.setattr(backbone, "materialize_observed", saved)
    follows = spark.range(1, 40).selectExpr("id AS src", "id div 2 AS dst", "id % 5 AS weight")
    assert backbone.spanning_backbone(follows).count() == 39
    assert len(plans) > 1 and all(plan.count("ShuffledHashJoin") == 2 for plan in plans[1:])


def _edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def test_bursts_match_sql(spark, small_dir):
    assert_same_rows(history_reports.follow_bursts(spark, small_dir), history_reports.FOLLOW_BURSTS_SQL, small_dir)


def test_a_burst_over_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        follows = spark.range(1000).selectExpr(
            "5L AS src", "id % 90 AS dst", "timestamp_seconds(id + if(id < 700, 0, 10)) AS followed_at")
        rows = follow_bursts(follows, pause_seconds=10).selectExpr(
            "unix_seconds(started_at)", "unix_seconds(ended_at)", "follows", "accounts")
        assert sorted(map(tuple, rows.collect())) == [(0, 699, 700, 90), (710, 1009, 300, 90)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
