"""Reach within steps and over time, and followers at each follow."""

from __future__ import annotations

import random

import pytest

from flockgraph.operators import history


def _pairs_by_steps(edges):
    """Ordered pairs within 0, 1, 2, ... steps, by following every account's links."""
    nodes = {x for e in edges for x in e}
    known, counts = {n: {n} for n in nodes}, [len(nodes)]
    while True:
        grown = {n: known[n].union(*(known[b] for a, b in edges if a == n)) for n in nodes}
        if grown == known:
            return counts
        known = grown
        counts.append(sum(map(len, known.values())))


def _reached(edges):
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    masks = {n: 1 << n for n in {x for e in edges for x in e}}
    counts = [len(masks)]
    while True:
        grown = {}
        for n, mask in masks.items():
            for b in out.get(n, ()):
                mask |= masks[b]
            grown[n] = mask
        if grown == masks:
            return counts
        masks = grown
        counts.append(sum(m.bit_count() for m in masks.values()))


def test_followers_of_a_hot_account_over_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        follows = spark.range(3000).selectExpr("id % 1000 AS src", "7L AS dst", "timestamp_seconds(id div 2) AS followed_at")
        found = history.followers_at_follow(follows).selectExpr("unix_seconds(followed_at) AS t", "followers_before AS n")
        assert found.count() == 3000
        assert found.where("n != least(2 * t, 1000) - int(t > 3)").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
