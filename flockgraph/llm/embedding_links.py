"""Near-duplicate embeddings: an exact range join in a metric space.

On unit vectors, a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``.  Pivots split the vectors into cells, each vector going to its
nearest pivot.  By the triangle inequality, a neighbour of a vector in another
cell lies within that distance of the border, so such vectors are also copied to
the other cell; each cell then joins on its own, and no pair is missed.  Large
cells are cut into tiles of bounded size.

In many dimensions most vectors lie near most borders, and the join compares
nearly all pairs, as any exact method must; few large cells then keep the number
of copies low.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.llm.components import connected_components
from flockgraph.operators.iterate import materialize

#: Lines of a tile compared at once.
_LINES = 512
#: Leeway for rounding where borders are measured; the comparison itself has none.
_ROUNDING = 1e-6


def _units(vectors: Iterable[np.ndarray], size: int) -> np.ndarray:
    """One unit vector a line, in double precision; short ones are filled up with zeros."""
    lines = np.zeros((len(vectors), size))
    for line, vector in zip(lines, vectors, strict=True):
        line[:len(vector)] = vector
    return lines / np.linalg.norm(lines, axis=1, keepdims=True)


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells (a column each) need to see it.

    The border between two cells is the plane half-way between their pivots.  A
    cell needs all vectors within ``reach`` of the border with their own cell.
    """
    near = units @ pivots.T
    own = near.argmax(axis=1)
    apart = np.linalg.norm(pivots[own][:, None, :] - pivots[None, :, :], axis=2)
    over = near.max(axis=1, keepdims=True) - near
    return own, over <= reach * apart + _ROUNDING


def join_tile(homes: np.ndarray, others: np.ndarray, home_ids: np.ndarray, other_ids: np.ndarray,
              weights: np.ndarray, cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each home, the weight of the others it is linked to; and edges that connect the linked.

    The edges are a star for each group that the tile links, not all its pairs.
    """
    links, group = np.zeros(len(homes), dtype=np.int64), np.arange(len(others))
    joined: list[tuple[int, int]] = []
    for at in range(0, len(homes), _LINES):
        near = homes[at:at + _LINES] @ others.T >= cosine
        links[at:at + _LINES] = near @ weights
        for line in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[line])
            if len(found) == 1 and other_ids[found[0]] == home_ids[at + line]:
                continue
            groups = np.unique(group[found])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            joined.append((int(home_ids[at + line]), int(other_ids[found[0]])))
    linked = np.flatnonzero(group != np.arange(len(others)))
    return links, joined + list(zip(other_ids[linked].tolist(), other_ids[group[linked]].tolist(), strict=True))


def _classes(vectors: DataFrame) -> DataFrame:
    """Different valid vectors: ``node`` (a number), ``first_id``, ``times`` and the vector."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    valid = vectors.where((norm > 0) & (norm < float("inf")))  # null and NaN components fail both
    return materialize(valid.groupBy("embedding").agg(F.min("vec_id").alias("first_id"),
                                                      F.count("*").alias("times"))
                       .withColumn("node", F.monotonically_increasing_id()), "vectors")


def embedding_components(vectors: DataFrame, cosine: float = 0.9, cell_rows: int = 16_384,
                         most_pivots: int = 1024) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, a row for each row of ``vectors``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (above 0).  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, and ``kept`` marks the
    row that has it.  Vectors that are null, zero, or hold a null or non-finite
    component link with nothing.  Shorter vectors count as if zeros followed.

    Equal vectors are compared once.  There is about one pivot for each
    ``cell_rows`` vectors, at most ``most_pivots``; the number of pivots and the
    size of tiles (``cell_rows``) change the work, not the links.
    """
    classes = _classes(vectors.select("vec_id", "embedding"))
    count, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rows = vectors.select("vec_id", F.xxhash64("embedding").alias("_hash"), "embedding")
    if not count:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    wanted = min(max(2, math.ceil(count / cell_rows)), most_pivots)
    chosen = classes.orderBy(F.xxhash64("embedding"), "node").limit(wanted).select("embedding").collect()
    pivots, reach = _units([p[0] for p in chosen], size), math.sqrt(2 - 2 * cosine)

    @F.arrow_udf("struct<own:int,seen:array<int>>")
    def place(embeddings: pa.Array) -> pa.Array:
        own, seen = cells_of(_units(embeddings.to_numpy(zero_copy_only=False), size), pivots, reach)
        return pa.StructArray.from_arrays(
            [pa.array(own.astype(np.int32)), pa.array([np.flatnonzero(s).astype(np.int32) for s in seen],
                                                      pa.list_(pa.int32()))], ["own", "seen"])

    placed = materialize(classes.withColumn("cell", place("embedding")), "cells")
    homes = placed.select(F.col("cell.own").alias("cell"), F.lit(True).alias("home"), "node", "times", "embedding")
    others = placed.select(F.explode("cell.seen").alias("cell"), F.lit(False).alias("home"),
                           "node", "times", "embedding")
    both = homes.union(others)
    tiles = both.groupBy("cell", "home").count().select(
        "cell", "home", F.ceil(F.col("count") / cell_rows).cast("int").alias("tiles")).collect()
    number = F.create_map(*[F.lit(x) for t in tiles for x in (2 * t["cell"] + t["home"], t["tiles"])])
    mine, theirs = (number[2 * F.col("cell") + side] for side in
                    (F.col("home").cast("int"), 1 - F.col("home").cast("int")))
    tile = F.pmod(F.xxhash64("node"), mine).cast("int")
    each = F.explode(F.sequence(F.lit(0), theirs - 1))
    dealt = both.where(theirs > 0).withColumn("own_tile", tile).withColumn("met_tile", each).select(
        "cell", F.when(F.col("home"), F.col("own_tile")).otherwise(F.col("met_tile")).alias("line"),
        F.when(F.col("home"), F.col("met_tile")).otherwise(F.col("own_tile")).alias("column"),
        "home", "node", "times", "embedding")

    def join(tile: pd.DataFrame) -> pd.DataFrame:
        home, other = tile[tile["home"]], tile[~tile["home"]]
        links, joined = join_tile(
            _units(home["embedding"].to_numpy(), size), _units(other["embedding"].to_numpy(), size),
            home["node"].to_numpy(), other["node"].to_numpy(), other["times"].to_numpy(), cosine)
        counted = pd.DataFrame({"node": home["node"], "peer": home["node"], "links": links})
        ends = np.array(joined, dtype=np.int64).reshape(-1, 2)
        return pd.concat([counted, pd.DataFrame({"node": ends[:, 0], "peer": ends[:, 1], "links": 0})])

    found = materialize(dealt.groupBy("cell", "line", "column").applyInPandas(
        join, "node bigint, peer bigint, links bigint"), "links")
    component = connected_components(found.where("node != peer").select("node", "peer"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (classes.join(links, "node").join(component, "node", "left")
              .withColumn("root", F.coalesce("component", "node")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("smallest"))
    named = rooted.join(smallest, "root").select(
        F.xxhash64("embedding").alias("_hash"), "embedding", "links", "smallest")
    return rows.join(named, ["_hash", "embedding"], "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("smallest", "vec_id"), F.lit(False)).alias("kept"))
