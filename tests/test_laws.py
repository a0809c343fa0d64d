"""Laws every result must satisfy, checked on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from flockgraph.operators import degrees, triangles
from flockgraph.plans import cluster_reports, estimate_reports
from flockgraph.sources.tables import read_edges


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_path_count_law(spark, small_dir):
    edges = read_edges(spark, small_dir)
    ins = edges.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("i"))
    outs = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("o"))
    expected = total(ins.join(outs, "v").select((F.col("i") * F.col("o")).alias("x")), "x")
    assert triangles.two_hop_paths(edges).count() == expected
    per_user = total(triangles.triangles_per_vertex(edges), "triangles")
    assert per_user // 3 == triangles.count_triangles(edges).first()[0]
    assert triangles.closed_two_hop_paths(edges).count() == per_user


def test_kmeans_sse_never_rises(spark, small_dir):
    hist = cluster_reports.kmeans_history(spark, small_dir).groupBy("round") \
        .agg(F.sum("sse").alias("t")).orderBy("round").collect()
    totals = [r["t"] for r in hist]
    assert all(b <= a + 1e-6 for a, b in zip(totals, totals[1:]))


def test_approx_top_followed_law(spark, small_dir):
    top = estimate_reports.approx_top_followed(spark, small_dir, n=10).collect()
    counts = degrees.follower_counts(read_edges(spark, small_dir))
    f = sorted((r["followers"] for r in counts.collect()), reverse=True)[9]
    assert all(r["followers"] >= 0.99 * f for r in top) and len(top) == 10
