"""K-means: hand cases, a pure-Python version and DuckDB."""

from __future__ import annotations

import math

import pytest

from flockgraph.operators import clustering
from flockgraph.plans import cluster_reports as cr
from tests.compare import assert_same_rows, spark_rows


def python_kmeans(points, seeds, max_iter=10):
    centers = sorted(set(seeds))
    prev = None
    history = []
    for number in range(1, max_iter + 1):
        groups = {i: [] for i in range(len(centers))}
        for x in points:
            best = min(range(len(centers)), key=lambda i: (abs(x - centers[i]), i))
            groups[best].append(x)
        centers = [sum(g) / len(g) if g else centers[i] for i, g in groups.items()]
        sse = [sum((x - centers[i]) ** 2 for x in g) for i, g in groups.items()]
        history.append((list(centers), [len(g) for g in groups.values()], sse))
        f = math.floor(sum(sse))
        if prev is not None and f == prev:
            break
        prev = f
    return history


def points_df(spark, values):
    counts = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                   "user_id bigint, followers bigint")
    return clustering.weighted_points(counts)


@pytest.mark.parametrize("values,seeds,centers,sizes,sse_by_round", [
    ([1, 2, 3, 10, 11, 12], [1, 2], [2, 11], [3, 3], [89.2, 4, 4]),
    ([1, 2, 3, 10, 11, 12], [1, 10, 500], [2, 11, 500], [3, 3, 0], [4, 4]),
    ([5], [4, 6], [5, 6], [1, 0], [0, 0]),
    ([1, 3], [2, 2], [2], [2], [2, 2]),
])
def test_hand_cases(spark, values, seeds, centers, sizes, sse_by_round):
    run = clustering.kmeans(points_df(spark, values), sorted(set(seeds)))
    assert run.final.centers == pytest.approx(centers)
    assert run.final.sizes == sizes
    assert [r.total_sse for r in run.rounds] == pytest.approx(sse_by_round)


def test_matches_pure_python_on_tables(spark, small_dir):
    counts = cr._counts(spark, small_dir)
    values = [r["followers"] for r in counts.collect()]
    want = python_kmeans(values, list(cr.HAND_PICKED_SEEDS))
    got = clustering.kmeans(clustering.weighted_points(counts), list(cr.HAND_PICKED_SEEDS))
    assert len(got.rounds) == len(want)
    for g, (c, n, e) in zip(got.rounds, want):
        assert g.centers == pytest.approx(c, rel=1e-12)
        assert g.sizes == n
        assert g.sse == pytest.approx(e, rel=1e-9)


def test_restart_gives_same_result(spark, small_dir):
    points = clustering.weighted_points(cr._counts(spark, small_dir))
    full = clustering.kmeans(points, list(cr.HAND_PICKED_SEEDS))
    first = clustering.kmeans(points, list(cr.HAND_PICKED_SEEDS), max_iter=2)
    saved = first.rounds[-1]
    resumed = clustering.kmeans(points, saved.centers, start_round=2,
                                previous_floor_sse=math.floor(saved.total_sse))
    assert resumed.final.number == full.final.number
    assert resumed.final.centers == full.final.centers


def test_profile_seed_rule(spark):
    counts = spark.createDataFrame([(1, 12), (2, 13)], "user_id bigint, followers bigint")
    assert spark_rows(clustering.profile_seeds(counts)) == [(0, 0.7), (1, 10.0)]


def test_empty_set_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        cr.assign_clusters(spark, small_dir, set_name="no such set")


CASES = [
    (cr.initial_centers_from_profile, cr.INITIAL_CENTERS_FROM_PROFILE_SQL),
    (cr.assign_clusters, cr.ASSIGN_CLUSTERS_SQL),
    (cr.update_centers, cr.UPDATE_CENTERS_SQL),
    (cr.cluster_sse, cr.CLUSTER_SSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, which, query, sql):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, tables), sql, tables)


def test_reports_run(spark, small_dir):
    assert cr.kmeans_history(spark, small_dir).count() >= 2
    sets = {r["set_name"] for r in cr.kmeans_all_seed_sets(spark, small_dir).collect()}
    assert "profile" in sets and "with_blank" in sets
    members = cr.cluster_members(spark, small_dir)
    handles = {r.user_id: r.handle for r in spark.read.parquet(f"{small_dir}/users.parquet").collect()}
    counts = cr._counts(spark, small_dir)
    centers = clustering.kmeans(clustering.weighted_points(counts), list(cr.HAND_PICKED_SEEDS)).final.centers
    nearest = lambda n: min(range(len(centers)), key=lambda c: (abs(centers[c] - n), centers[c]))
    want = [(r.user_id, r.followers, nearest(r.followers), centers[nearest(r.followers)], handles.get(r.user_id))
            for r in counts.collect()]
    assert sorted(map(tuple, members.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    rnd = cr.kmeans_random_start(spark, small_dir).collect()
    assert sum(r["size"] for r in rnd) == cr._counts(spark, small_dir).count()


def test_lockstep_runs_match_single_runs(spark, small_dir):
    from flockgraph.sources.tables import read_initial_centers

    points = clustering.weighted_points(cr._counts(spark, small_dir))
    centers = read_initial_centers(spark, small_dir)
    names = sorted(r[0] for r in centers.select("set_name").distinct().collect())
    sets = {n: clustering.seeds_from_set(centers, n) for n in names}
    together = clustering.kmeans_many(points, sets)
    for name, seeds in sets.items():
        if not seeds:
            assert name not in together
            continue
        alone = clustering.kmeans(points, seeds)
        assert [r.number for r in together[name].rounds] == [r.number for r in alone.rounds]
        assert together[name].final.centers == alone.final.centers
        assert together[name].final.sse == alone.final.sse
