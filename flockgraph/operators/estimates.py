"""Cheap estimates: distinct counts, quantiles, heavy hitters, sampled
triangles and random-walk PageRank.

All sketches are Spark built-ins with fixed-size buffers that merge across
tasks (HyperLogLog++, HLL sketches, Greenwald-Khanna quantiles), so every
estimate is one aggregate with partial aggregation and no shuffle of raw
rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.operators import triangles
from flockgraph.operators.degrees import follower_counts, vertices
from flockgraph.operators.iterate import bucketed, materialize, materialize_observed
from flockgraph.operators.numbering import in_order

#: Relative standard error of the per-account distinct-follower sketch.  At
#: 1% a 5% error is five standard errors away; small counts are counted
#: almost exactly by the sketch's linear-counting range.
DISTINCT_FOLLOWERS_RSD = 0.01

#: Register count (log2) of the graph-wide HLL sketches: about 0.4% error.
ACCOUNT_SKETCH_LG_K = 16

#: Rank accuracy of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_followers(edges: DataFrame, method: str = "pairs",
                              rsd: float = DISTINCT_FOLLOWERS_RSD) -> DataFrame:
    """``user_id, distinct_followers``: distinct followers per followed account.

    ``method="pairs"`` (the default) counts exactly, and is also the cheaper
    plan at scale: pairs are deduplicated by a partial aggregate keyed by the
    pair (no hot key), then counted per account with partial aggregation, so
    a hub costs one partial row per task.  ``method="sketch"`` keeps one
    HyperLogLog++ buffer per account instead; Spark's buffer is dense (about
    13 KB at 1% error), which pays only when most accounts have thousands of
    distinct followers.
    """
    if method == "sketch":
        return (edges.groupBy(F.col("dst").alias("user_id"))
                .agg(F.approx_count_distinct("src", rsd).cast("double").alias("distinct_followers")))
    if method != "pairs":
        raise ValueError(f"unknown method {method!r}")
    pairs = edges.select("src", "dst").distinct()
    return (pairs.groupBy(F.col("dst").alias("user_id"))
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_followers")))


def approx_distinct_accounts(edges: DataFrame, lg_k: int = ACCOUNT_SKETCH_LG_K) -> DataFrame:
    """One row: estimated distinct accounts, followers (src) and followed (dst).

    Two HLL sketches are built in one pass; the account estimate is their
    union, so no id is ever exploded or shuffled.
    """
    sk = edges.agg(F.hll_sketch_agg("src", lg_k).alias("s"), F.hll_sketch_agg("dst", lg_k).alias("d"))
    return sk.select(
        F.hll_sketch_estimate(F.hll_union("s", "d")).cast("double").alias("accounts"),
        F.hll_sketch_estimate("s").cast("double").alias("followers"),
        F.hll_sketch_estimate("d").cast("double").alias("followed"))


def approx_follower_quantiles(edges: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, followers``: follower counts at high quantiles, one value from the data each."""
    counts = follower_counts(edges)
    est = counts.agg(F.percentile_approx("followers", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("followers"))
    return (est.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.followers").cast("long").alias("followers")))


#: Accounts whose counts the frequent-items sketch holds at a time.  Its counts are off by at
#: most 3.5 / 2^20 of all rows, below a hundred-thousandth.
TRACKED_ACCOUNTS = 500_000


def approx_top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """``user_id, followers``: the n most followed accounts in one pass, ties to the smaller id.

    Every task keeps a frequent-items sketch of fixed size, so memory does not grow with
    the number of accounts; with fewer accounts than it tracks, the counts are exact.
    """
    top = edges.agg(F.expr(f"approx_top_k(dst, {TRACKED_ACCOUNTS}, {TRACKED_ACCOUNTS})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("user_id"), F.col("t.count").cast("double").alias("followers"))
            .orderBy(F.desc("followers"), "user_id").limit(n))


def _keep_pair(p: float, seed: int):
    """A deterministic coin per distinct ``(src, dst)`` pair, true with chance p."""
    h = F.xxhash64(F.col("src"), F.col("dst"), F.lit(seed))
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(p)


def approx_triangle_count(edges: DataFrame, p: float = 0.5, seed: int = 17) -> DataFrame:
    """One row: an unbiased estimate of ``trace(A^3) / 3`` from a pair sample.

    Each distinct pair is kept with chance ``p`` (with all its rows).  A
    cycle through three distinct pairs survives with chance ``p^3`` and a
    self-loop cube with chance ``p``, so each part of the degree-ordered sum
    is scaled by the inverse of its survival chance.  Columns: ``triangles``
    (the estimate), ``sample_fraction``, ``sampled_pairs``.
    """
    pairs = triangles.edge_multiplicities(edges.select("src", "dst"))
    sample = materialize(pairs.where(_keep_pair(p, seed)))
    loops, mutual = triangles._loops_and_mutuals(sample)
    cubes = loops.select((F.col("l") ** 3 / F.lit(p)).alias("t"))
    loop_pairs = mutual.join(loops, "u").select((F.lit(3.0) * F.col("l") * F.col("w") / F.lit(p ** 3)).alias("t"))
    tri = triangles._three_vertex_triangles(sample).select(
        (F.lit(3.0) * (F.col("c1") + F.col("c2")) / F.lit(p ** 3)).alias("t"))
    trace = cubes.unionByName(loop_pairs).unionByName(tri).agg(F.coalesce(F.sum("t"), F.lit(0.0)).alias("t"))
    n_sample = sample.count()
    return trace.select((F.col("t") / 3).alias("triangles"),
                        F.lit(float(p)).alias("sample_fraction"),
                        F.lit(n_sample).cast("long").alias("sampled_pairs"))


def _indexed_out_edges(edges: DataFrame) -> DataFrame:
    """``g, src, dst``: a dense global index over edge rows sorted by ``(src, dst)``.

    Range partitioning on ``(src, dst)`` splits even a source that holds a
    large share of all rows over several tasks.  Each partition's rows are
    numbered locally, and partition offsets (one row per partition) turn the
    local numbers into global ones, so every source's out-edges occupy one
    contiguous index range.
    """
    numbered, _ = in_order(edges.select("src", "dst"), "src", "dst")
    return materialize(numbered.select(F.col("no").alias("g"), "src", "dst"))


def approx_pagerank(edges: DataFrame, damping: float = 0.85, walks_per_vertex: int = 4,
                    seed: int = 5) -> DataFrame:
    """``id, rank, visits``: PageRank estimated from random walks.

    ``walks_per_vertex`` walks start at every vertex.  At each step a walk
    stops with chance ``1 - damping`` (or at a vertex that follows nobody);
    otherwise it moves along a uniformly chosen out-row.  A vertex's rank is
its share of all visits.  The out-rows are numbered by source and stored with
    the number range of the account they lead to, so a step is one join of the drawn
    numbers to that table.  Only the numbers are shuffled, and no account is a key.
    Walkers are written to shared storage each step, with the row they take next.
    Walks go on until the last one has stopped; ``damping`` must be below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1, or walks never stop")
    idx = _indexed_out_edges(edges)
    ranges = materialize(idx.groupBy(F.col("src").alias("pos"))
                         .agg(F.min("g").alias("start"), F.count(F.lit(1)).alias("outdeg")))
    verts = vertices(edges).withColumnRenamed("id", "pos")

    def drawn(step: int):
        """The out-row taken next; null where the walk stops."""
        number = F.col("start") + F.floor(F.rand(seed * 7_919 + step) * F.col("outdeg")).cast("long")
        return F.when(F.rand(seed * 1_000_003 + step) < F.lit(damping), number).alias("g")

    going = [F.count("g").alias("n")]
    onward = materialize(idx.select("g", F.col("dst").alias("pos")).join(ranges, "pos", "left"), "numbered_rows")
    with bucketed(onward, "g") as rows:
        walkers, _, alive = materialize_observed(
            verts.join(ranges, "pos", "left").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(walks_per_vertex))))
            .select("pos", drawn(0)), going, "walkers")
        visits = walkers.select("pos")
        for step in count(1):
            if not alive["n"]:
                break
            walkers, _, alive = materialize_observed(
                rows.join(walkers.where("g IS NOT NULL").select("g"), "g").select("pos", drawn(step)), going, "walkers")
            visits = visits.union(walkers.select("pos"))
    per, _, seen = materialize_observed(visits.groupBy("pos").agg(F.count(F.lit(1)).alias("visits")),
                                        [F.sum("visits").alias("n")], "visits")
    n_visits = seen["n"] or 0
    return (verts.withColumnRenamed("pos", "id").join(per.withColumnRenamed("pos", "id"), "id", "left")
            .select("id", (F.coalesce(F.col("visits"), F.lit(0)) / F.lit(float(n_visits))).alias("rank"),
                    F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits")))
