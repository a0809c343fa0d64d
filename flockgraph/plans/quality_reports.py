"""Validation reports on the follow and account tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockgraph.config import new_work_dir
from flockgraph.operators import quality
from flockgraph.sources.tables import read_edges, read_follows, read_users

CLEAN_USER_LIST_SQL = """
SELECT DISTINCT user_id, handle, display_name, joined_at FROM users
"""


def clean_user_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account list with replayed duplicate rows removed."""
    return quality.clean_user_list(read_users(spark, tables_dir))


MISSING_ACCOUNT_REFERENCES_SQL = """
WITH ends AS (SELECT src AS id, 1 AS s, 0 AS d FROM follows
              UNION ALL SELECT dst, 0, 1 FROM follows)
SELECT id AS user_id, sum(s)::BIGINT AS as_src, sum(d)::BIGINT AS as_dst FROM ends
WHERE id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY id
"""


def missing_account_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids used by follow records that the account list lacks."""
    return quality.missing_account_references(read_edges(spark, tables_dir),
                                              read_users(spark, tables_dir))


DUPLICATE_HANDLES_SQL = None  # Unicode trimming and case rules differ between engines.


def duplicate_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handles shared by several accounts once blanks and letter case are ignored."""
    return quality.duplicate_handles(read_users(spark, tables_dir))


REPEATED_FOLLOW_ROWS_SQL = """
SELECT src, dst, weight, followed_at, seen_at, count(*) AS copies FROM follows
GROUP BY ALL HAVING count(*) >= 2
"""


def repeated_follow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow rows stored more than once with identical values."""
    return quality.repeated_follow_rows(read_follows(spark, tables_dir))


FOLLOWS_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows)) AS distinct_pairs,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)) AS repeated_rows,
       count(*) FILTER (WHERE src = dst) AS self_follows,
       count(*) FILTER (WHERE weight IS NULL) AS null_weight,
       count(*) FILTER (WHERE weight = 0) AS zero_weight,
       count(*) FILTER (WHERE weight < 0) AS negative_weight,
       count(*) FILTER (WHERE followed_at IS NULL) AS null_followed_at,
       count(*) FILTER (WHERE seen_at < followed_at) AS seen_before_followed,
       count(*) FILTER (WHERE seen_at - followed_at > INTERVAL 86400 SECOND) AS late_rows
FROM follows
"""


def follows_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of suspect-record counts over the follow table."""
    return quality.follows_quality_summary(read_follows(spark, tables_dir))


SELF_FOLLOW_REPORT_SQL = """
SELECT src AS user_id, count(*) AS rows FROM follows WHERE src = dst GROUP BY src
"""


def self_follow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow themselves."""
    return quality.self_follow_report(read_edges(spark, tables_dir))


LATE_FOLLOW_QUARANTINE_SQL = """
SELECT src, dst, followed_at, seen_at,
       CAST(floor((epoch_us(seen_at) - epoch_us(followed_at)) / 1e6) AS BIGINT) AS delay_seconds
FROM follows
WHERE followed_at IS NULL OR epoch_us(seen_at) - epoch_us(followed_at) > 86400000000
"""


def late_follow_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow rows with unknown event time or more than a day late, saved as a table."""
    out = new_work_dir(spark, "late_follow_quarantine")
    quality.late_follows(read_follows(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)
