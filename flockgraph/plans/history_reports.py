"""Event-time growth, per-pair snapshots and incremental follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir
from flockgraph.operators import history, incremental
from flockgraph.sources.tables import read_follows, read_users

MONTHLY_FOLLOW_GROWTH_SQL = """
WITH d AS (SELECT src, dst, date_trunc('month', followed_at AT TIME ZONE 'UTC')::DATE AS month
           FROM follows WHERE followed_at IS NOT NULL),
m AS (SELECT month, count(*) AS follows, count(DISTINCT src) AS followers,
             count(DISTINCT dst) AS followed FROM d GROUP BY month),
f AS (SELECT month, count(*) AS new_pairs
      FROM (SELECT src, dst, min(month) AS month FROM d GROUP BY src, dst) GROUP BY month)
SELECT m.month, m.follows, coalesce(f.new_pairs, 0) AS new_pairs, m.followers, m.followed,
       sum(coalesce(f.new_pairs, 0)) OVER (ORDER BY m.month)::BIGINT AS cumulative_pairs
FROM m LEFT JOIN f USING (month)
"""


def monthly_follow_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month growth of the follow graph in event time."""
    return history.monthly_follow_growth(read_follows(spark, tables_dir))


FOLLOWERS_AT_FOLLOW_SQL = """
WITH r AS (SELECT src, dst, followed_at FROM follows WHERE followed_at IS NOT NULL),
     e AS (SELECT dst, min(followed_at) AS moment, 1 AS gained FROM r WHERE src <> dst GROUP BY src, dst),
     t AS (SELECT dst, moment, sum(gained) AS gained FROM (
               SELECT * FROM e UNION ALL SELECT dst, followed_at, 0 FROM r) GROUP BY dst, moment),
     c AS (SELECT dst, moment, sum(gained) OVER (PARTITION BY dst ORDER BY moment) - gained AS before FROM t)
SELECT r.src, r.dst, r.followed_at, c.before::BIGINT AS followers_before
FROM r JOIN c ON c.dst = r.dst AND c.moment = r.followed_at
"""


def followers_at_follow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many followers an account already had at each follow."""
    return history.followers_at_follow(read_follows(spark, tables_dir))


FOLLOW_BURSTS_SQL = """
WITH r AS (SELECT src, dst, followed_at,
                  coalesce(followed_at - lag(followed_at) OVER w > INTERVAL 86400 SECONDS, true) AS starts
           FROM follows WHERE followed_at IS NOT NULL WINDOW w AS (PARTITION BY src ORDER BY followed_at)),
     n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY src ORDER BY followed_at ROWS UNBOUNDED PRECEDING) AS burst
           FROM r)
SELECT src AS user_id, min(followed_at) AS started_at, max(followed_at) AS ended_at, count(*) AS follows,
       count(DISTINCT dst) AS accounts
FROM n GROUP BY src, burst
"""


def follow_bursts(spark: SparkSession, tables_dir: str, pause_seconds: int = 86_400) -> DataFrame:
    """Each account's follows in bursts without a long pause."""
    return history.follow_bursts(read_follows(spark, tables_dir), pause_seconds)


SIGNUP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, date_trunc('month', joined_at AT TIME ZONE 'UTC')::DATE AS cohort
           FROM users WHERE joined_at IS NOT NULL),
     m AS (SELECT DISTINCT src, date_trunc('month', followed_at AT TIME ZONE 'UTC')::DATE AS month
           FROM follows WHERE followed_at IS NOT NULL),
     n AS (SELECT cohort, count(*) AS accounts FROM u GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_after, any_value(accounts) AS accounts,
       count(*) AS active
FROM u JOIN m ON m.src = u.user_id AND m.month >= u.cohort JOIN n USING (cohort) GROUP BY ALL
"""


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts of each sign-up month still follow others in later months."""
    return history.signup_cohort_retention(read_users(spark, tables_dir), read_follows(spark, tables_dir))


FOLLOW_EDGE_SNAPSHOT_SQL = """
SELECT src, dst, count(*) AS records, min(followed_at) AS first_followed_at,
       max(seen_at) AS last_seen_at,
       arg_max(weight, (seen_at, weight)) FILTER (WHERE weight IS NOT NULL) AS weight
FROM follows GROUP BY src, dst
"""


def follow_edge_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One current row per follower-followed pair, from a persistent store.

    Merges the arrival days that the store at ``root`` lacks (a new store by
    default) and returns the merged snapshot.
    """
    store = history.snapshot_store(root or new_work_dir(spark, "follow_edge_snapshot"))
    store.merge(read_follows(spark, tables_dir))
    return history.snapshot_view(store.read(spark))


INCREMENTAL_FOLLOWER_COUNTS_SQL = """
SELECT dst AS user_id, count(*) AS followers, max(seen_at) AS last_seen_at
FROM follows GROUP BY dst
"""


def incremental_follower_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """A stored follower-count table built by merging arrival days.

    The days before the median one are merged first, then all others; days that
    the store at ``root`` (a new one by default) already has are skipped.
    """
    follows = read_follows(spark, tables_dir)
    store = incremental.follower_count_store(root or new_work_dir(spark, "incremental_follower_counts"))
    cut = follows.agg(F.percentile_approx(incremental.arrival_day(), 0.5)).first()[0]
    store.merge(follows.where(incremental.arrival_day() < F.lit(cut)))
    store.merge(follows)
    return store.read(spark)
