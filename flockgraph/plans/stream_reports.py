"""Streaming queries over the follow table.

Each query streams the follow table into its stored result table under a
fresh folder of the shared checkpoint storage, runs until the available
input is consumed, and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockgraph.config import new_work_dir
from flockgraph.sources.tables import read_follows, table_path
from flockgraph.streaming import follows_stream as fs


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_follows(spark, tables_dir).schema
    return fs.read_follows_stream(spark, table_path(tables_dir, "follows"), schema)


STREAMING_FOLLOWER_COUNTS_SQL = """
SELECT dst AS user_id, count(*) AS followers FROM follows GROUP BY dst
"""


def streaming_follower_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Follower counts kept up to date as follow records stream in."""
    root = root or new_work_dir(spark, "streaming_follower_counts")
    fs.run_follower_counts(_stream(spark, tables_dir), root)
    return fs.follower_counts_table(spark, root)


STREAMING_DAILY_FOLLOWS_SQL = """
SELECT CAST(followed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS follows,
       count(DISTINCT src) AS followers,
       count(*) FILTER (WHERE epoch_us(seen_at) - epoch_us(followed_at) > 86400000000) AS late
FROM follows WHERE followed_at IS NOT NULL GROUP BY 1
"""


def streaming_daily_follows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """New follows per event-time day; late records update their own day."""
    root = root or new_work_dir(spark, "streaming_daily_follows")
    fs.run_daily_follows(_stream(spark, tables_dir), root)
    return fs.daily_follows_table(spark, root)


STREAMING_HOURLY_TOP_FOLLOWED_SQL = """
WITH g AS (SELECT date_trunc('hour', followed_at AT TIME ZONE 'UTC') AS hour, dst AS user_id,
                  count(*) AS gain FROM follows WHERE followed_at IS NOT NULL GROUP BY 1, 2)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY gain DESC, user_id) AS INTEGER)
       AS rank_no, user_id, gain
FROM g QUALIFY rank_no <= 10
"""


def streaming_hourly_top_followed(spark: SparkSession, tables_dir: str, n: int = 10,
                                  root: str | None = None) -> DataFrame:
    """Accounts gaining the most followers in each event-time hour."""
    root = root or new_work_dir(spark, "streaming_hourly_top_followed")
    fs.run_hourly_gains(_stream(spark, tables_dir), root)
    return fs.hourly_top_table(spark, root, n)


STREAMING_FOLLOW_BACKS_SQL = """
SELECT a.src, a.dst, a.followed_at, min(b.followed_at) AS returned_at
FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src AND a.src <> a.dst
     AND b.followed_at > a.followed_at AND b.followed_at <= a.followed_at + INTERVAL 604800 SECONDS
GROUP BY a.src, a.dst, a.followed_at
"""


def streaming_follow_backs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Follows returned within seven days, on a stream of follow records."""
    root = root or new_work_dir(spark, "streaming_follow_backs")
    fs.run_follow_backs(_stream(spark, tables_dir), None, root)
    return fs.follow_backs_table(spark, root)
