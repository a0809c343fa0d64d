"""K-means clustering of accounts by follower count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir
from flockgraph.operators import clustering, degrees
from flockgraph.sources.tables import read_edges, read_initial_centers, read_users
from flockgraph.sources.text_io import write_centers

#: Hand-picked seeds, read off a profile of the
#: follower counts (upper quartile 1, mean about 13, standard deviation about
#: 540, maximum about 560,000).
HAND_PICKED_SEEDS = (1.0, 10.0, 500.0, 500000.0)

DEFAULT_SET = "profile"

_COUNTS = "c AS (SELECT dst AS user_id, count(*) AS followers FROM follows GROUP BY dst)"
_ASSIGNED = f"""{_COUNTS},
s AS (SELECT position, center FROM initial_centers
      WHERE set_name = '{DEFAULT_SET}' AND center IS NOT NULL),
a AS (SELECT user_id, followers, position, center FROM c, s
      QUALIFY row_number() OVER (PARTITION BY user_id
                                 ORDER BY abs(followers - center), position) = 1),
u AS (SELECT s.position, s.center AS old_center,
             coalesce(avg(a.followers), s.center) AS center, count(a.user_id) AS size
      FROM s LEFT JOIN a USING (position) GROUP BY s.position, s.center)"""


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degrees.follower_counts(read_edges(spark, tables_dir))


INITIAL_CENTERS_FROM_PROFILE_SQL = f"""
WITH {_COUNTS},
st AS (SELECT unnest([quantile_cont(followers, 0.75), avg(followers),
                      CASE WHEN count(*) > 1 THEN stddev_samp(followers) END,
                      max(followers)::DOUBLE]) AS x FROM c),
f AS (SELECT DISTINCT floor(x / pow(10, floor(log10(x)))) * pow(10, floor(log10(x))) AS center
      FROM st WHERE x > 0)
SELECT CAST(row_number() OVER (ORDER BY center) - 1 AS INTEGER) AS cluster, center FROM f
"""


def initial_centers_from_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting centres from the follower-count profile, one significant digit each."""
    return clustering.profile_seeds(_counts(spark, tables_dir))


ASSIGN_CLUSTERS_SQL = f"""
WITH {_ASSIGNED}
SELECT user_id, followers, position AS cluster, center FROM a
"""


def _set(spark: SparkSession, tables_dir: str, set_name: str) -> list[tuple[int, float]]:
    centers = clustering.set_centers(read_initial_centers(spark, tables_dir), set_name)
    if not centers:
        raise ValueError(f"centre set {set_name!r} is empty or all NULL")
    return centers


def assign_clusters(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Each followed account with the nearest centre of a saved set."""
    centers = _set(spark, tables_dir, set_name)
    return clustering.assign_clusters(_counts(spark, tables_dir), centers)


UPDATE_CENTERS_SQL = f"""
WITH {_ASSIGNED}
SELECT position AS cluster, old_center, center, size FROM u
"""


def update_centers(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """One k-means update of a saved centre set."""
    centers = _set(spark, tables_dir, set_name)
    return (clustering.update_centers(_counts(spark, tables_dir), centers)
            .select("cluster", "old_center", "center", "size"))


CLUSTER_SSE_SQL = f"""
WITH {_ASSIGNED},
e AS (SELECT u.position, coalesce(sum((a.followers - u.center) ^ 2), 0) AS sse
      FROM u LEFT JOIN a USING (position) GROUP BY u.position)
SELECT position AS cluster, sse, sum(sse) OVER () AS total_sse FROM e
"""


def cluster_sse(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Squared error of each cluster about its updated centre, and the total."""
    centers = _set(spark, tables_dir, set_name)
    upd = clustering.update_centers(_counts(spark, tables_dir), centers)
    total = sum(r["sse"] for r in upd.select("sse").collect())
    return upd.select("cluster", "sse", F.lit(float(total)).alias("total_sse"))


def kmeans_hand_picked_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means from the hand-picked seeds 1, 10, 500 and 500000."""
    points = clustering.weighted_points(_counts(spark, tables_dir))
    run = clustering.kmeans(points, list(HAND_PICKED_SEEDS))
    return clustering.final_table(spark, run.final)


def kmeans_history(spark: SparkSession, tables_dir: str, set_name: str = DEFAULT_SET) -> DataFrame:
    """Every round of k-means from a saved set, each round's centres saved as a file."""
    seeds = clustering.seeds_from_set(read_initial_centers(spark, tables_dir), set_name)
    points = clustering.weighted_points(_counts(spark, tables_dir))
    out = new_work_dir(spark, "kmeans_history")

    def save(rnd):
        write_centers(spark, rnd.centers, f"{out}/centers-{rnd.number}")

    run = clustering.kmeans(points, seeds, on_round=save)
    return clustering.history_table(spark, run)


def kmeans_all_seed_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means from every saved seed set, one final table per set."""
    centers = read_initial_centers(spark, tables_dir)
    names = sorted(r[0] for r in centers.select("set_name").distinct().collect())
    points = clustering.weighted_points(_counts(spark, tables_dir))
    seed_sets = {name: clustering.seeds_from_set(centers, name) for name in names}
    runs = clustering.kmeans_many(points, seed_sets)
    rows = []
    for name in sorted(runs):
        final = runs[name].final
        for i, c in enumerate(final.centers):
            rows.append((name, i, c, final.sizes[i], final.sse[i], final.total_sse))
    return spark.createDataFrame(
        rows, "set_name string, cluster int, center double, size bigint, sse double, total_sse double")


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every followed account with its final cluster (hand-picked seeds) and handle."""
    counts = _counts(spark, tables_dir)
    final = clustering.kmeans(clustering.weighted_points(counts), list(HAND_PICKED_SEEDS)).final
    members = clustering.assign_clusters(counts, list(enumerate(final.centers)))
    return (degrees.attach_handles(members, read_users(spark, tables_dir))
            .select("user_id", "followers", "cluster", "center", "handle"))


def kmeans_random_start(spark: SparkSession, tables_dir: str, k: int = 4,
                        seed: int = 42) -> DataFrame:
    """Spark ML k-means (random starting centres) on follower counts.

    Runs on the count distribution with the number of accounts as the point
    weight, which is the same objective as clustering every account.  Returns
    ``cluster, center, size, sse`` with clusters numbered by ascending centre.
    """
    dist = clustering.weighted_points(_counts(spark, tables_dir))
    feats = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        dist.select(F.col("followers").cast("double").alias("x"),
                    F.col("users").cast("double").alias("w")))
    model = KMeans(k=k, seed=seed, initMode="random", weightCol="w", maxIter=50).fit(feats)
    centers = sorted(float(c[0]) for c in model.clusterCenters())
    x = F.col("followers").cast("double")
    labelled = dist.withColumn("cluster", clustering.nearest_center(x, centers))
    gap = x - clustering.center_value(F.col("cluster"), centers)
    return (labelled.groupBy("cluster")
            .agg(F.sum("users").cast("long").alias("size"),
                 F.sum(gap * gap * F.col("users")).alias("sse"))
            .select("cluster", clustering.center_value(F.col("cluster"), centers).alias("center"),
                    "size", "sse"))
