"""One-dimensional k-means on follower counts.

Points are the follower counts of followed accounts.  Since every account
with the same count lands in the same cluster, each round runs on the
follower-count *distribution* (one row per distinct count, weighted by its
number of accounts): the same centres and errors as running on every
account, from a table that stays small however many accounts there are.
The distribution is materialised once; the k centres are the only values
collected to the driver, and each round's assignment uses them as literals,
so assigning needs no join and no shuffle.

Rules:

* assignment picks the centre with the least ``|followers - center|``; ties
  go to the earliest centre in list order;
* a centre moves to the mean of its points; an empty cluster keeps it;
* a cluster's SSE is measured about its *new* centre;
* ``kmeans`` stops after the first round whose ``floor(total SSE)`` equals the
  previous round's, or after ``max_iter`` rounds in all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockgraph.functions.numbers import floor_one_significant_digit
from flockgraph.operators.degrees import follower_distribution, follower_profile
from flockgraph.operators.iterate import materialize


def nearest_center(x: Column, centers: list[float]) -> Column:
    """Index of the nearest centre (earliest on a tie), as an int column."""
    if not centers:
        raise ValueError("no centres to assign to")
    options = [F.struct(F.abs(x - F.lit(float(c))).alias("gap"), F.lit(i).alias("idx"))
               for i, c in enumerate(centers)]
    return F.array_min(F.array(*options))["idx"].cast("int")


def center_value(cluster: Column, centers: list[float]) -> Column:
    """The centre of a cluster index, from the literal list."""
    return F.element_at(F.array(*[F.lit(float(c)) for c in centers]), cluster + 1)


def set_centers(initial_centers: DataFrame, set_name: str) -> list[tuple[int, float]]:
    """``(position, center)`` of a saved set, non-null centres in position order."""
    rows = (initial_centers.where((F.col("set_name") == F.lit(set_name)) & F.col("center").isNotNull())
            .select("position", "center").orderBy("position").collect())
    return [(int(r["position"]), float(r["center"])) for r in rows]


def seeds_from_set(initial_centers: DataFrame, set_name: str) -> list[float]:
    """Seeds of a saved set: non-null centres, equal values merged, ascending."""
    return sorted({c for _, c in set_centers(initial_centers, set_name)})


def weighted_points(counts: DataFrame) -> DataFrame:
    """``followers, users`` from a ``user_id, followers`` table, materialised."""
    return materialize(follower_distribution(counts))


@dataclass
class Round:
    """One k-means round: centres after it, sizes and per-cluster SSE."""

    number: int
    centers: list[float]
    sizes: list[int]
    sse: list[float]

    @property
    def total_sse(self) -> float:
        return float(sum(self.sse))


def _sums(x: Column, w: Column) -> list[Column]:
    """Exact per-cluster sums: ``n = sum(w)``, ``s1 = sum(w x)``, ``s2 = sum(w x^2)``."""
    wd = w.cast("decimal(38,0)")
    xd = x.cast("decimal(38,0)")
    return [F.sum(wd).alias("n"), F.sum(xd * wd).alias("s1"), F.sum(xd * xd * wd).alias("s2")]


def _round_from_sums(centers: list[float], stats: dict, number: int) -> Round:
    """Moves the centres and measures the SSE about them from exact sums.

    ``stats`` maps a cluster index to a row with ``n, s1, s2``; the new centre
    is ``s1 / n`` and the error about it ``(s2 n - s1^2) / n``, both computed
    exactly for k clusters on the driver.
    """
    new_centers, sizes, sse = [], [], []
    for i, c in enumerate(centers):
        r = stats.get(i)
        n = int(r["n"]) if r is not None and r["n"] is not None else 0
        if n == 0:
            new_centers.append(c)
            sizes.append(0)
            sse.append(0.0)
            continue
        s1, s2 = int(r["s1"]), int(r["s2"])
        new_centers.append(float(Fraction(s1, n)))
        sizes.append(n)
        sse.append(float(Fraction(s2 * n - s1 * s1, n)))
    return Round(number, new_centers, sizes, sse)


def run_round(points: DataFrame, centers: list[float], number: int) -> Round:
    """Assigns, moves the centres and measures the SSE about the new centres,
    in one aggregate of exact per-cluster sums."""
    x = F.col("followers")
    labelled = points.withColumn("cluster", nearest_center(x.cast("double"), centers))
    stats = {r["cluster"]: r for r in labelled.groupBy("cluster")
             .agg(*_sums(x, F.col("users"))).collect()}
    return _round_from_sums(centers, stats, number)


@dataclass
class KMeansRun:
    rounds: list[Round] = field(default_factory=list)

    @property
    def final(self) -> Round:
        return self.rounds[-1]


def kmeans(points: DataFrame, seeds: list[float], max_iter: int = 10,
           start_round: int = 0, previous_floor_sse: int | None = None,
           on_round=None) -> KMeansRun:
    """Runs rounds ``start_round + 1 ..`` until the SSE floor repeats or ``max_iter``.

    ``start_round`` and ``previous_floor_sse`` resume a stopped run from the
    centres saved after round ``start_round``.  ``on_round(round)`` is called
    after each round (to save its centres).
    """
    if not seeds:
        raise ValueError("an empty or all-null seed set")
    run = KMeansRun()
    centers = list(seeds)
    prev = previous_floor_sse
    number = start_round
    while number < max_iter:
        number += 1
        rnd = run_round(points, centers, number)
        run.rounds.append(rnd)
        if on_round is not None:
            on_round(rnd)
        floor_sse = math.floor(rnd.total_sse)
        if prev is not None and floor_sse == prev:
            break
        prev = floor_sse
        centers = rnd.centers
    return run


def kmeans_many(points: DataFrame, seed_sets: dict[str, list[float]],
                max_iter: int = 10) -> dict[str, KMeansRun]:
    """Runs k-means from several seed sets in lockstep.

    Every round assigns each point once per still-running set (an ``explode``
    of per-set labels over the small weighted-point table) and computes all
    sets' sums in one aggregate keyed by ``(set, cluster)``.  Each set stops
    by the same rule as ``kmeans``.  Sets without seeds are skipped.
    """
    active = {name: list(seeds) for name, seeds in seed_sets.items() if seeds}
    runs = {name: KMeansRun() for name in active}
    prev: dict[str, int | None] = {name: None for name in active}
    x = F.col("followers")
    number = 0
    while active and number < max_iter:
        number += 1
        names = sorted(active)
        labels = F.array(*[F.struct(F.lit(i).alias("s"),
                                    nearest_center(x.cast("double"), active[name]).alias("cluster"))
                           for i, name in enumerate(names)])
        labelled = points.select("followers", "users", F.explode(labels).alias("o"))
        rows = (labelled.groupBy(F.col("o.s").alias("s"), F.col("o.cluster").alias("cluster"))
                .agg(*_sums(x, F.col("users"))).collect())
        by_set: dict[int, dict] = {}
        for r in rows:
            by_set.setdefault(r["s"], {})[r["cluster"]] = r
        for i, name in enumerate(names):
            rnd = _round_from_sums(active[name], by_set.get(i, {}), number)
            runs[name].rounds.append(rnd)
            floor_sse = math.floor(rnd.total_sse)
            if prev[name] is not None and floor_sse == prev[name]:
                del active[name]
                continue
            prev[name] = floor_sse
            active[name] = rnd.centers
    return runs


def final_table(spark: SparkSession, rnd: Round) -> DataFrame:
    """``cluster, center, size, sse`` of a round."""
    rows = [(i, rnd.centers[i], rnd.sizes[i], rnd.sse[i]) for i in range(len(rnd.centers))]
    return spark.createDataFrame(rows, "cluster int, center double, size bigint, sse double")


def history_table(spark: SparkSession, run: KMeansRun) -> DataFrame:
    """``round, cluster, center, size, sse`` for every round run."""
    rows = [(r.number, i, r.centers[i], r.sizes[i], r.sse[i])
            for r in run.rounds for i in range(len(r.centers))]
    return spark.createDataFrame(rows, "round int, cluster int, center double, size bigint, sse double")


def assign_clusters(counts: DataFrame, centers: list[tuple[int, float]]) -> DataFrame:
    """``user_id, followers, cluster, center`` with ``cluster`` the centre's position."""
    if not centers:
        raise ValueError("an empty or all-null centre set")
    values = [c for _, c in centers]
    positions = F.array(*[F.lit(p) for p, _ in centers])
    idx = nearest_center(F.col("followers").cast("double"), values)
    return counts.select("user_id", "followers",
                         F.element_at(positions, idx + 1).cast("int").alias("cluster"),
                         center_value(idx, values).alias("center"))


def update_centers(counts: DataFrame, centers: list[tuple[int, float]]) -> DataFrame:
    """``cluster, old_center, center, size, sse`` after one update of a saved set.

    Positions are kept as cluster ids; the SSE is about the new centre.
    """
    points = follower_distribution(counts)
    rnd = run_round(points, [c for _, c in centers], 1)
    spark = counts.sparkSession
    rows = [(p, c, rnd.centers[i], rnd.sizes[i], rnd.sse[i])
            for i, (p, c) in enumerate(centers)]
    return spark.createDataFrame(
        rows, "cluster int, old_center double, center double, size bigint, sse double")


def profile_seeds(counts: DataFrame) -> DataFrame:
    """``cluster, center``: starting centres from the count profile.

    The 75th percentile, mean, sample standard deviation and maximum, each
    rounded down to one significant digit; NULL or non-positive values
    dropped, equal values merged, ascending.
    """
    prof = follower_profile(counts)
    stats = prof.select(F.explode(F.array(
        F.col("p75").cast("double"), F.col("mean").cast("double"),
        F.col("stddev").cast("double"), F.col("max").cast("double"))).alias("x"))
    seeds = (stats.select(floor_one_significant_digit(F.col("x")).alias("center"))
             .where(F.col("center").isNotNull()).distinct())
    return seeds.select(
        (F.row_number().over(Window.orderBy("center")) - 1).cast("int").alias("cluster"),
        "center")
