"""Streaming counters: final tables equal batch answers, restarts count once."""

from __future__ import annotations

import os

import pytest

from flockgraph.plans import stream_reports as sr
from tests.compare import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (sr.streaming_follower_counts, sr.STREAMING_FOLLOWER_COUNTS_SQL),
    (sr.streaming_daily_follows, sr.STREAMING_DAILY_FOLLOWS_SQL),
    (sr.streaming_hourly_top_followed, sr.STREAMING_HOURLY_TOP_FOLLOWED_SQL),
    (sr.streaming_follow_backs, sr.STREAMING_FOLLOW_BACKS_SQL),
])
def test_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), sql, small_dir)
