"""Degree counts, vertex lists and follower-count summaries.

All operators take an edge DataFrame with at least ``src`` and ``dst`` (BIGINT)
and keep multigraph semantics: every row is one follow, repeats and
self-follows included.

Scale notes.  A follower count is a hash aggregate on ``dst`` with partial
(map-side) aggregation, so a hub followed by a third of all rows costs one
partial row per map task, not a third of the shuffle.  Summaries run on the
follower-count table, or on its distribution (one row per distinct count),
which is tiny next to the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ids below it were given out one by one, before time-ordered ids began.
SEQUENTIAL_ID_LIMIT = 1_000_000_000


def follower_counts(edges: DataFrame) -> DataFrame:
    """``user_id, followers``: rows per ``dst`` (in-degree); never-followed absent."""
    return (edges.groupBy(F.col("dst").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("followers")))


def following_counts(edges: DataFrame) -> DataFrame:
    """``user_id, following``: rows per ``src`` (out-degree)."""
    return (edges.groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("following")))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swaps the ends: "a follows b" becomes "b is followed by a"."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def filter_by_max_id(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Keeps edges whose two ids are both strictly below ``max_id``.

    ``None`` keeps every edge.  A plain column predicate, so it reaches the
    Parquet scan as a pushed filter.
    """
    if max_id is None:
        return edges
    return edges.where((F.col("src") < F.lit(max_id)) & (F.col("dst") < F.lit(max_id)))


def vertices(edges: DataFrame) -> DataFrame:
    """``id``: every distinct id at either end of an edge (one scan, one aggregate)."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def in_out_degrees(edges: DataFrame) -> DataFrame:
    """``id, followers, following`` for every vertex, zeros included.

    Each edge is expanded into one row for each end and summed in one hash
    aggregate, so in- and out-degrees cost a single shuffle.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("long").alias("followers"),
                 F.sum("e.o").cast("long").alias("following")))


def distinct_pairs(edges: DataFrame, drop_self: bool = False) -> DataFrame:
    """Distinct ``(src, dst)`` pairs, optionally without self-follows."""
    pairs = edges.select("src", "dst")
    if drop_self:
        pairs = pairs.where(F.col("src") != F.col("dst"))
    return pairs.distinct()


def degree_table(edges: DataFrame) -> DataFrame:
    """``user_id, followers, following, mutual_pairs`` for every vertex, zeros included.

    Rows are first counted per unordered pair in both directions, which tells
    mutual pairs; each pair then adds to its two ends (a self-follow to one).
    That takes one scan and two aggregations, and a hub's rows are spread over
    its pairs.
    """
    ahead = F.coalesce(F.col("src") <= F.col("dst"), F.lit(False))
    pairs = (edges.select(F.when(ahead, F.col("src")).otherwise(F.col("dst")).alias("x"),
                          F.when(ahead, F.col("dst")).otherwise(F.col("src")).alias("y"),
                          ahead.cast("int").alias("ahead"))
             .groupBy("x", "y").agg(F.sum("ahead").alias("out"),
                                    F.sum(1 - F.col("ahead")).alias("back")))
    mutual = ((F.col("out") > 0) & (F.col("back") > 0)).cast("int").alias("m")

    def end(user: str, followers: str, following: str, both: Column) -> Column:
        return F.struct(F.col(user).alias("id"), F.col(followers).alias("i"),
                        F.col(following).alias("o"), both.alias("m"))

    ends = F.when(F.col("x") == F.col("y"), F.array(end("x", "out", "out", F.lit(0)))).otherwise(
        F.array(end("x", "back", "out", mutual), end("y", "out", "back", mutual)))
    return (pairs.select(F.explode(ends).alias("e"))
            .groupBy(F.col("e.id").alias("user_id"))
            .agg(F.sum("e.i").alias("followers"), F.sum("e.o").alias("following"),
                 F.sum("e.m").alias("mutual_pairs")))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``id, neighbors``: each follower's followed ids, ascending, repeats kept.

    The list is materialised per account by definition; it is a result for
    export, not an input the other operators iterate on (they join on edge
    rows instead, which can spill).
    """
    return (edges.groupBy(F.col("src").alias("id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbors")))


def follower_distribution(counts: DataFrame) -> DataFrame:
    """``followers, users``: how many accounts have each follower count."""
    return (counts.groupBy("followers")
            .agg(F.count(F.lit(1)).alias("users")))


def follower_profile(counts: DataFrame) -> DataFrame:
    """One row: ``users, mean, stddev, p25, p50, p75, max`` of follower counts.

    Exact, in one aggregate.  Spark's ``percentile`` keeps a map from value to
    frequency and merges it across tasks, so its buffer grows with the number
    of *distinct* follower counts, which stays small however many accounts
    there are.  Percentile q sits at 0-based position ``q * (users - 1)`` with
    linear interpolation; the standard deviation is the sample one (NULL for
    a single account).
    """
    x = F.col("followers")
    pct = F.percentile(x, [0.25, 0.5, 0.75])
    agg = counts.agg(F.count(F.lit(1)).alias("users"), F.avg(x).alias("mean"),
                     F.stddev_samp(x).alias("sd"), pct.alias("pct"),
                     F.max(x).alias("max"))
    return agg.select(
        F.col("users").cast("long").alias("users"), "mean",
        F.when(F.col("users") > 1, F.col("sd")).alias("stddev"),
        F.col("pct")[0].alias("p25"), F.col("pct")[1].alias("p50"),
        F.col("pct")[2].alias("p75"),
        F.col("max").cast("long").alias("max"))


def _in_range(x: Column, at_least: int | None, below: int | None) -> Column:
    cond = F.lit(True)
    if at_least is not None:
        cond = cond & (x >= F.lit(at_least))
    if below is not None:
        cond = cond & (x < F.lit(below))
    return cond


def vertex_follower_counts(edges: DataFrame) -> DataFrame:
    """``user_id, followers`` for every vertex, 0 for those never followed."""
    return (in_out_degrees(edges)
            .select(F.col("id").alias("user_id"), "followers"))


def users_by_follower_range(edges: DataFrame, at_least: int | None = None,
                            below: int | None = None) -> DataFrame:
    """Vertices with ``at_least <= followers < below`` (a missing bound is open)."""
    counts = vertex_follower_counts(edges)
    return counts.where(_in_range(F.col("followers"), at_least, below))


def trim_graph_by_followers(edges: DataFrame, at_least: int | None = None,
                            below: int | None = None) -> DataFrame:
    """Edges whose two ends both have ``at_least <= followers < below``.

    Counts are taken once on the untrimmed graph (0 for never-followed
    accounts).  Each end is tested with a left-semi join against the
    qualifying accounts, which keeps edge multiplicity; adaptive execution
    splits the partition of a hub if one end is skewed.
    """
    keep = users_by_follower_range(edges, at_least, below).select("user_id")
    src_ok = keep.select(F.col("user_id").alias("src"))
    dst_ok = keep.select(F.col("user_id").alias("dst"))
    return (edges.select("src", "dst")
            .join(src_ok, "src", "left_semi")
            .join(dst_ok, "dst", "left_semi")
            .select("src", "dst"))


def top_followed(counts: DataFrame, n: int = 100) -> DataFrame:
    """``rank_no, user_id, followers``: the n most followed, ties to the smaller id.

    ``orderBy + limit`` plans as a bounded top-k (``TakeOrderedAndProject``):
    each task keeps n rows, so no full sort happens.
    """
    top = counts.orderBy(F.col("followers").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("followers").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank_no"),
                      "user_id", "followers")


def attach_handles(rows: DataFrame, users: DataFrame, key: str = "user_id",
                   small: bool = False) -> DataFrame:
    """Adds ``handle`` from the account list (NULL when absent or NULL there).

    Rows of ``users`` sharing an id are identical copies, so one is picked.
    ``small=True`` marks ``rows`` as bounded (a top-k), which lets it be
    broadcast to filter the account list without shuffling it.
    """
    handles = users.select(F.col("user_id").alias(key), "handle")
    if small:
        handles = handles.join(F.broadcast(rows.select(key)), key, "left_semi")
    handles = handles.groupBy(key).agg(F.first("handle").alias("handle"))
    return rows.join(handles, key, "left")
