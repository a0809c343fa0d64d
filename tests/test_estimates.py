"""Estimates stay inside their stated error against exact answers."""

from __future__ import annotations

import duckdb
import pytest
from flockgraph.plans import estimate_reports as er
from flockgraph.sources.tables import read_edges


@pytest.fixture(scope="module")
def exact(small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW follows AS SELECT * FROM '{small_dir}/follows.parquet'")
    yield con
    con.close()


def test_distinct_followers(spark, small_dir, exact):
    want = dict(exact.execute("SELECT dst, count(DISTINCT src) FROM follows GROUP BY dst").fetchall())
    got = {r[0]: r[1] for r in er.approx_distinct_followers(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= (5 if v < 100 else 0.05 * v)


def test_distinct_accounts(spark, small_dir, exact):
    a, s, d = exact.execute("""SELECT (SELECT count(*) FROM (SELECT src FROM follows UNION
                               SELECT dst FROM follows)), count(DISTINCT src), count(DISTINCT dst)
                               FROM follows""").fetchone()
    row = er.approx_distinct_accounts(spark, small_dir).first()
    for got, want in ((row.accounts, a), (row.followers, s), (row.followed, d)):
        assert abs(got - want) <= 0.02 * want


def test_quantiles(spark, small_dir, exact):
    counts = sorted(r[0] for r in exact.execute("SELECT count(*) FROM follows GROUP BY dst").fetchall())
    n = len(counts)
    for row in er.approx_follower_quantiles(spark, small_dir).collect():
        # With ties a value holds a run of sorted positions; one of them must
        # lie within the allowed rank window.
        below = sum(1 for c in counts if c < row.followers)
        upto = sum(1 for c in counts if c <= row.followers)
        assert row.followers in counts
        assert upto >= (row.q - 0.001) * n and below + 1 <= (row.q + 0.001) * n + 1


def test_top_followed(spark, small_dir, exact):
    want = exact.execute("""SELECT dst, count(*) AS f FROM follows GROUP BY dst
                            ORDER BY f DESC, dst LIMIT 100""").fetchall()
    got = [(r.user_id, r.followers) for r in er.approx_top_followed(spark, small_dir).collect()]
    assert sorted(got) == sorted((u, float(f)) for u, f in want)


def test_random_walks_go_on_until_all_have_stopped(spark):
    from flockgraph.operators import estimates

    cycle = spark.range(1000).selectExpr("id AS src", "(id + 1) % 1000 AS dst")
    visits = estimates.approx_pagerank(cycle, damping=0.95, walks_per_vertex=1).agg({"visits": "sum"}).first()[0]
    assert visits == pytest.approx(1000 / 0.05, rel=0.1)
    with pytest.raises(ValueError):
        estimates.approx_pagerank(cycle, damping=1.0)


def test_a_step_of_the_walks_joins_once(spark, monkeypatch):
    """Only the numbers that the walkers drew are shuffled, not the follows."""
    from flockgraph.operators import estimates

    joins, save = [], estimates.materialize_observed

    def counted(df, metrics, name="state"):
        if name == "walkers":
            joins.append(df._jdf.queryExecution().executedPlan().toString().count("Join"))
        return save(df, metrics, name)

    monkeypatch.setattr(estimates, "materialize_observed", counted)
    cycle = spark.range(200).selectExpr("id AS src", "(id + 1) % 200 AS dst")
    estimates.approx_pagerank(cycle, damping=0.3, walks_per_vertex=1)
    assert len(joins) > 2 and set(joins[1:]) == {1}


def test_distinct_followers_sketch_method(spark, small_dir, exact):
    from flockgraph.operators import estimates
    from flockgraph.sources.tables import read_edges

    want = dict(exact.execute("SELECT dst, count(DISTINCT src) FROM follows GROUP BY dst").fetchall())
    got = {r[0]: r[1] for r in estimates.approx_distinct_followers(
        read_edges(spark, small_dir), method="sketch").collect()}
    for k, v in want.items():
        assert abs(got[k] - v) <= (5 if v < 100 else 0.05 * v)
