"""Two-hop paths and directed triangles, with bag semantics.

With ``A(u, v)`` the number of edge rows ``u -> v``, the triangle count is
``floor(trace(A^3) / 3)``: ordered triples of edge rows ``a->b, b->c, c->a``.
Vertices need not differ, repeated rows multiply and self-follows contribute.

Two strategies compute the same number:

* ``"ordered"`` (default): the scalable one.  Edges are first collapsed to
  distinct pairs with a multiplicity.  ``trace(A^3)`` splits by how many of
  ``a, b, c`` coincide::

      trace(A^3) = sum_a A(a,a)^3
                 + 3 * sum_{u != v} A(u,u) A(u,v) A(v,u)
                 + 3 * sum over 3-vertex triangles of both cycle weights

  The first two terms need only self-loops and mutual pairs.  The last uses
  degree ordering: each undirected edge points from its lower-ranked end
  (fewer distinct neighbours, then smaller id) to its higher-ranked end, and
  wedges are formed only at a triangle's lowest-ranked vertex.  A hub is the
  highest-ranked vertex of all its triangles, so it never fans out wedges;
  the number of wedges is O(m^1.5) instead of the sum of in-degree times
  out-degree.
* ``"shuffle"``: a reduce-side join -- all two-hop
  paths joined to the closing edge, both sides shuffled.

Products of multiplicities are whole numbers throughout, and their sums are
decimals, so counts stay exact beyond the precision of a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.degrees import filter_by_max_id
from flockgraph.operators.iterate import materialize

#: Rows that one step of an expansion adds at most.
_EXPANSION_STEP = 10_000


def exact_sum(terms: Column) -> Column:
    """The sum of whole numbers as a decimal without fraction; 0 for no rows."""
    return F.coalesce(F.sum(terms.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def edge_multiplicities(edges: DataFrame) -> DataFrame:
    """``src, dst, m``: distinct pairs with their number of rows."""
    return (edges.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("m")))


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """``src, mid, dst``: one row per ordered pair of rows ``a->b, b->c``.

    Round trips ``a->b->a`` are included once per pair of rows.  The row count
    is the sum over ``b`` of in-degree times out-degree, so the result is as
    large as it is by definition; adaptive execution splits the join
    partition of a hub ``b``.
    """
    first = edges.select("src", F.col("dst").alias("mid"))
    second = edges.select(F.col("src").alias("mid"), "dst")
    return first.join(second, "mid").select("src", "mid", "dst")


# --------------------------------------------------------------------------
# Degree-ordered building blocks


def _loops_and_mutuals(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Self-loop multiplicities ``(u, l)`` and mutual pairs ``(u, v, w)``.

    ``w = A(u,v) * A(v,u)`` for every ordered pair of distinct ends.
    """
    loops = (pairs.where(F.col("src") == F.col("dst"))
             .select(F.col("src").alias("u"), F.col("m").alias("l")))
    fwd = pairs.where(F.col("src") != F.col("dst"))
    back = fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                      F.col("m").alias("mb"))
    mutual = (fwd.join(back, ["src", "dst"])
              .select(F.col("src").alias("u"), F.col("dst").alias("v"),
                      (F.col("m") * F.col("mb")).alias("w")))
    return loops, mutual


def _oriented_edges(pairs: DataFrame) -> DataFrame:
    """Undirected edges oriented from lower to higher rank.

    Columns: ``lo, hi, hi_deg`` (rank key of ``hi``), ``fwd = A(lo, hi)`` and
    ``back = A(hi, lo)`` (0 when absent).
    """
    nonloop = pairs.where(F.col("src") != F.col("dst"))
    und = (nonloop.select(F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"),
                          F.when(F.col("src") < F.col("dst"), F.col("m")).otherwise(0).alias("mxy"),
                          F.when(F.col("src") > F.col("dst"), F.col("m")).otherwise(0).alias("myx"))
           .groupBy("x", "y")
           .agg(F.sum("mxy").alias("mxy"), F.sum("myx").alias("myx")))
    deg = (und.select(F.explode(F.array("x", "y")).alias("v"))
           .groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    dx = deg.select(F.col("v").alias("x"), F.col("d").alias("dx"))
    dy = deg.select(F.col("v").alias("y"), F.col("d").alias("dy"))
    ranked = und.join(dx, "x").join(dy, "y")
    x_first = (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    return ranked.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("lo"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("hi"),
        F.when(x_first, F.col("dy")).otherwise(F.col("dx")).alias("hi_deg"),
        F.when(x_first, F.col("mxy")).otherwise(F.col("myx")).alias("fwd"),
        F.when(x_first, F.col("myx")).otherwise(F.col("mxy")).alias("back"))


def _three_vertex_triangles(pairs: DataFrame) -> DataFrame:
    """Each undirected triangle ``x < y < z`` (by rank) once, with the weights
    ``c1`` of cycle ``x->y->z->x`` and ``c2`` of cycle ``x->z->y->x``."""
    o = materialize(_oriented_edges(pairs), "oriented_edges")
    oy = o.select(F.col("lo").alias("x"), F.col("hi").alias("y"), F.col("hi_deg").alias("dy"),
                  F.col("fwd").alias("a_xy"), F.col("back").alias("a_yx"))
    oz = o.select(F.col("lo").alias("x"), F.col("hi").alias("z"), F.col("hi_deg").alias("dz"),
                  F.col("fwd").alias("a_xz"), F.col("back").alias("a_zx"))
    y_before_z = (F.col("dy") < F.col("dz")) | ((F.col("dy") == F.col("dz")) & (F.col("y") < F.col("z")))
    wedges = oy.join(oz, "x").where(y_before_z)
    closing = o.select(F.col("lo").alias("y"), F.col("hi").alias("z"),
                       F.col("fwd").alias("a_yz"), F.col("back").alias("a_zy"))
    tri = wedges.join(closing, ["y", "z"])
    return tri.select(
        "x", "y", "z",
        (F.col("a_xy") * F.col("a_yz") * F.col("a_zx")).alias("c1"),
        (F.col("a_xz") * F.col("a_zy") * F.col("a_yx")).alias("c2"))


def linked_triples(edges: DataFrame) -> DataFrame:
    """``x, y, z``: every three accounts that are all linked, whichever way, once."""
    return _three_vertex_triangles(edge_multiplicities(edges)).select("x", "y", "z")


def trace_a3_ordered(edges: DataFrame) -> DataFrame:
    """One row, ``trace``: ``trace(A^3)`` by the degree-ordered method.

    The pair table and the oriented edge table are each read several times,
    so both are materialised once rather than recomputed from the edges.
    """
    return trace_of_pairs(materialize(edge_multiplicities(edges), "edge_pairs"))


def trace_of_pairs(pairs: DataFrame) -> DataFrame:
    """One row, ``trace``, from distinct pairs with their multiplicity (``src, dst, m``)."""
    loops, mutual = _loops_and_mutuals(pairs)
    cubes = loops.select((F.col("l") * F.col("l") * F.col("l")).alias("t"))
    loop_pairs = (mutual.join(loops, "u")
                  .select((F.lit(3) * F.col("l") * F.col("w")).alias("t")))
    tri = _three_vertex_triangles(pairs).select(
        (F.lit(3) * (F.col("c1") + F.col("c2"))).alias("t"))
    return (cubes.unionByName(loop_pairs).unionByName(tri)
            .agg(exact_sum(F.col("t")).alias("trace")))


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``user_id, triangles``: ``(A^3)(a, a)`` for every account with a value above 0."""
    return triangles_per_vertex_of_pairs(materialize(edge_multiplicities(edges), "edge_pairs"))


def triangles_per_vertex_of_pairs(pairs: DataFrame) -> DataFrame:
    """``triangles_per_vertex`` from distinct pairs with their multiplicity (``src, dst, m``)."""
    loops, mutual = _loops_and_mutuals(pairs)
    cubes = loops.select(F.col("u").alias("a"), (F.col("l") * F.col("l") * F.col("l")).alias("t"))
    # a->a->c->a and a->c->a->a: twice A(a,a) * w(a,c) at the looped vertex a.
    at_loop = (mutual.join(loops, "u")
               .select(F.col("u").alias("a"), (F.lit(2) * F.col("l") * F.col("w")).alias("t")))
    # a->b->b->a: A(b,b) * w(a,b) at the vertex a opposite the loop at b.
    lv = loops.select(F.col("u").alias("v"), "l")
    opposite = (mutual.join(lv, "v")
                .select(F.col("u").alias("a"), (F.col("l") * F.col("w")).alias("t")))
    tri = _three_vertex_triangles(pairs)
    both = F.col("c1") + F.col("c2")
    on_tri = tri.select(F.explode(F.array("x", "y", "z")).alias("a"), both.alias("t"))
    return (cubes.unionByName(at_loop).unionByName(opposite).unionByName(on_tri)
            .groupBy(F.col("a").alias("user_id"))
            .agg(exact_sum(F.col("t")).cast("long").alias("triangles"))
            .where(F.col("triangles") > 0))


def closed_two_hop_paths(edges: DataFrame) -> DataFrame:
    """``src, mid, dst``: one row per ordered triple of rows ``a->b, b->c, c->a``.

    Found by the degree-ordered method, then expanded: every cycle in its
    three rotations, each as many times as the product of its three
    multiplicities.  The row count is ``trace(A^3)``.
    """
    pairs = materialize(edge_multiplicities(edges), "edge_pairs")
    loops, mutual = _loops_and_mutuals(pairs)
    tri = _three_vertex_triangles(pairs)

    def rot(a, b, c, w):
        return F.struct(F.col(a).alias("src"), F.col(b).alias("mid"),
                        F.col(c).alias("dst"), F.col(w).alias("w"))

    cyc = tri.select(F.explode(F.array(
        rot("x", "y", "z", "c1"), rot("y", "z", "x", "c1"), rot("z", "x", "y", "c1"),
        rot("x", "z", "y", "c2"), rot("z", "y", "x", "c2"), rot("y", "x", "z", "c2"),
    )).alias("r")).select("r.*")
    # Closed walks through a looped vertex u and a mutual neighbour v.
    lw = (mutual.join(loops, "u")
          .select("u", "v", (F.col("l") * F.col("w")).alias("w")))
    two = lw.select(F.explode(F.array(
        rot("u", "u", "v", "w"), rot("u", "v", "u", "w"), rot("v", "u", "u", "w"),
    )).alias("r")).select("r.*")
    one = loops.select(F.col("u").alias("src"), F.col("u").alias("mid"),
                       F.col("u").alias("dst"), (F.col("l") * F.col("l") * F.col("l")).alias("w"))
    weighted = cyc.unionByName(two).unionByName(one).where(F.col("w") > 0)
    # in steps, so that no array holds all repeats of a path
    steps = F.sequence(F.lit(0).cast("long"), F.col("w") - 1, F.lit(_EXPANSION_STEP).cast("long"))
    rest = F.least(F.col("w") - F.col("done"), F.lit(_EXPANSION_STEP))
    return (weighted.select("src", "mid", "dst", "w", F.explode(steps).alias("done"))
            .select("src", "mid", "dst", F.explode(F.sequence(F.lit(1).cast("long"), rest)))
            .select("src", "mid", "dst"))


def trace_a3_by_max_vertex(edges: DataFrame) -> DataFrame:
    """``top, t``: ``trace(A^3)`` split by the largest vertex id of each closed walk.

    A closed walk survives trimming at ``max_id`` exactly when its largest
    vertex is below ``max_id``, so summing ``t`` over ``top < max_id`` gives
    the trace of the trimmed graph for any threshold.
    """
    pairs = materialize(edge_multiplicities(edges), "edge_pairs")
    loops, mutual = _loops_and_mutuals(pairs)
    cubes = loops.select(F.col("u").alias("top"), (F.col("l") * F.col("l") * F.col("l")).alias("t"))
    loop_pairs = (mutual.join(loops, "u")
                  .select(F.greatest("u", "v").alias("top"), (F.lit(3) * F.col("l") * F.col("w")).alias("t")))
    tri = _three_vertex_triangles(pairs).select(
        F.greatest("x", "y", "z").alias("top"), (F.lit(3) * (F.col("c1") + F.col("c2"))).alias("t"))
    return (cubes.unionByName(loop_pairs).unionByName(tri)
            .groupBy("top").agg(exact_sum(F.col("t")).alias("t")))


def triangle_counts_by_threshold(edges: DataFrame, thresholds: list[int]) -> DataFrame:
    """``max_id, triangles`` for each id threshold, from one triangle computation.

    Each closed walk is attributed to its largest vertex id; the walk counts
    below every threshold greater than that id.  With k thresholds, each
    walk's bucket (the number of thresholds at or below its top id) is a sum
    of k literal comparisons, the trace is summed per bucket in one
    aggregate, and the k bucket totals are accumulated on the driver.
    """
    cuts = sorted({int(t) for t in thresholds})
    spark = edges.sparkSession
    if not cuts:
        return spark.createDataFrame([], "max_id bigint, triangles bigint")
    by_top = trace_a3_by_max_vertex(edges)
    bucket = sum((F.when(F.col("top") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    totals = dict(by_top.groupBy(bucket.alias("b")).agg(F.sum("t").alias("t")).collect())
    rows, running = [], 0
    for j, cut in enumerate(cuts):
        running += int(totals.get(j, 0) or 0)
        rows.append((cut, running // 3))
    return spark.createDataFrame(rows, "max_id bigint, triangles bigint")


# --------------------------------------------------------------------------
# Join-based strategies


def trace_a3_shuffle(edges: DataFrame) -> DataFrame:
    """``trace(A^3)`` by two sort-merge joins: paths, then the closing edge."""
    pairs = edge_multiplicities(edges)
    first = pairs.select("src", F.col("dst").alias("mid"), F.col("m").alias("m1"))
    second = pairs.select(F.col("src").alias("mid"), "dst", F.col("m").alias("m2")).hint("merge")
    paths = first.join(second, "mid")
    close = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                         F.col("m").alias("m3")).hint("merge")
    return (paths.join(close, ["src", "dst"])
            .agg(exact_sum(F.col("m1") * F.col("m2") * F.col("m3")).alias("trace")))


def count_triangles(edges: DataFrame, max_id: int | None = None,
                    strategy: str = "ordered") -> DataFrame:
    """One row, ``triangles``: ``floor(trace(A^3) / 3)`` below ``max_id``.

    ``strategy`` is ``"ordered"`` or ``"shuffle"`` (see the module docstring).
    """
    strategies = {"ordered": trace_a3_ordered, "shuffle": trace_a3_shuffle}
    if strategy not in strategies:
        raise ValueError(f"unknown triangle strategy {strategy!r}")
    return third_of_trace(strategies[strategy](filter_by_max_id(edges.select("src", "dst"), max_id)))


def third_of_trace(trace: DataFrame) -> DataFrame:
    """One row, ``triangles``: a third of ``trace``, rounded down, without floating point."""
    return trace.select(F.expr("trace div 3").cast("long").alias("triangles"))
