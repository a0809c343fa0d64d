"""Shortest follow paths, reachability and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.operators import paths
from flockgraph.operators.degrees import SEQUENTIAL_ID_LIMIT, attach_handles, filter_by_max_id, vertices
from flockgraph.sources.tables import read_edges, read_follows, read_users

#: Sources of the registered eccentricity query: the first accounts and the
#: most-followed account.
DEFAULT_SOURCES = (1, 2, 3, 7)

_VERTS = "v AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows)"
_HOPS = ("e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),\n"
         "r(id, d) AS (SELECT 1::BIGINT, 0::BIGINT UNION "
         "SELECT e.dst, r.d + 1 FROM r JOIN e ON e.src = r.id WHERE r.d < {depth}),\n"
         "best AS (SELECT id, min(d) AS d FROM r GROUP BY id)")
_WEIGHTED = ("e AS (SELECT src, dst, min(weight) AS w FROM follows "
             "WHERE weight IS NOT NULL AND src <> dst GROUP BY src, dst),\n"
             "r(id, d, k) AS (SELECT 1::BIGINT, 0::BIGINT, 0 UNION ALL "
             "SELECT e.dst, min(r.d + e.w), r.k + 1 FROM r JOIN e ON e.src = r.id "
             "WHERE r.k < {depth} GROUP BY e.dst, r.k + 1),\n"
             "best AS (SELECT id, min(d) AS d FROM r GROUP BY id)")

INITIAL_DISTANCES_SQL = f"""
WITH {_VERTS}
SELECT id, CASE WHEN id = 1 THEN 0 END::BIGINT AS distance FROM v
"""


def initial_distances(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """Distance 0 at the source, NULL (unreached) everywhere else."""
    verts = vertices(read_edges(spark, tables_dir))
    if verts.where(F.col("id") == F.lit(source)).isEmpty():
        raise ValueError(f"source {source} is not a vertex of the graph")
    return verts.select("id", F.when(F.col("id") == F.lit(source), F.lit(0))
                        .cast("long").alias("distance"))


RELAX_DISTANCES_SQL = f"""
WITH RECURSIVE {_VERTS}, {_HOPS.format(depth=1)}
SELECT v.id, best.d AS distance FROM v LEFT JOIN best USING (id)
"""


def relax_distances(spark: SparkSession, tables_dir: str, source: int = 1,
                    rounds: int = 1) -> DataFrame:
    """Distances after ``rounds`` relaxation rounds (paths of at most that many edges)."""
    return paths.hop_distances(read_edges(spark, tables_dir), source, max_rounds=rounds)


HOP_DISTANCE_HISTOGRAM_SQL = f"""
WITH RECURSIVE {_VERTS}, {_HOPS.format(depth=200)}
SELECT best.d AS distance, count(*) AS users FROM v LEFT JOIN best USING (id) GROUP BY 1
"""


def hop_distance_histogram(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """Accounts at each hop distance from the source, and the unreachable (NULL)."""
    return paths.distance_histogram(paths.hop_distances(read_edges(spark, tables_dir), source))


WEIGHTED_DISTANCES_WITHIN_ROUNDS_SQL = f"""
WITH RECURSIVE {_VERTS}, {_WEIGHTED.format(depth=10)}
SELECT v.id, best.d AS distance FROM v LEFT JOIN best USING (id)
"""


def weighted_distances_within_rounds(spark: SparkSession, tables_dir: str, source: int = 1,
                                     max_edges: int = 10) -> DataFrame:
    """Least-weight distances over paths of at most ``max_edges`` edges."""
    return paths.weighted_distances(read_follows(spark, tables_dir), source,
                                    max_edges=max_edges)


GRAPH_DIAMETER_SQL = f"""
WITH RECURSIVE t AS (SELECT src, dst FROM follows
                     WHERE src < {SEQUENTIAL_ID_LIMIT} AND dst < {SEQUENTIAL_ID_LIMIT}),
v AS (SELECT src AS id FROM t UNION SELECT dst FROM t),
e AS (SELECT DISTINCT src, dst FROM t WHERE src <> dst),
r(s, id, d) AS (SELECT id, id, 0::BIGINT FROM v UNION
                SELECT r.s, e.dst, r.d + 1 FROM r JOIN e ON e.src = r.id WHERE r.d < 200),
best AS (SELECT s, id, min(d) AS d FROM r GROUP BY s, id)
SELECT coalesce(max(d), 0)::BIGINT AS diameter, count(*) FILTER (WHERE s <> id) AS pairs FROM best
"""


def graph_diameter(spark: SparkSession, tables_dir: str,
                   max_id: int | None = SEQUENTIAL_ID_LIMIT) -> DataFrame:
    """Largest shortest-path length, and reachable ordered pairs, of an id-trimmed graph."""
    return paths.diameter(filter_by_max_id(read_edges(spark, tables_dir), max_id))


DIAMETER_FROM_SOURCES_SQL = f"""
WITH RECURSIVE {_VERTS},
src AS (SELECT id FROM v WHERE id IN {DEFAULT_SOURCES}),
e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
r(s, id, d) AS (SELECT id, id, 0::BIGINT FROM src UNION
                SELECT r.s, e.dst, r.d + 1 FROM r JOIN e ON e.src = r.id WHERE r.d < 200),
best AS (SELECT s, id, min(d) AS d FROM r GROUP BY s, id)
SELECT s AS source, max(d) AS eccentricity, count(*) AS reached FROM best GROUP BY s
"""


def diameter_from_sources(spark: SparkSession, tables_dir: str,
                          sources: tuple[int, ...] = DEFAULT_SOURCES,
                          max_id: int | None = None) -> DataFrame:
    """Eccentricity of each listed source: a lower bound on the diameter."""
    return paths.eccentricities(filter_by_max_id(read_edges(spark, tables_dir), max_id),
                                list(sources))


REACHABLE_FROM_SOURCE_SQL = f"""
WITH RECURSIVE {_HOPS.format(depth=200)},
h AS (SELECT user_id, any_value(handle) AS handle FROM users GROUP BY user_id)
SELECT best.id AS user_id, best.d AS distance, h.handle FROM best LEFT JOIN h ON h.user_id = best.id
"""


def reachable_from_source(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """Accounts reachable from the source, with hop count and handle."""
    dist = paths.hop_distances(read_edges(spark, tables_dir), source)
    reached = (dist.where(F.col("distance").isNotNull())
               .select(F.col("id").alias("user_id"), "distance"))
    return attach_handles(reached, read_users(spark, tables_dir)).select(
        "user_id", "distance", "handle")
