"""Jobs that keep the stored follow table in order.

Each job writes into a folder of its own (``out``, or a new one in the shared checkpoint
storage) and returns a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockgraph.config import new_work_dir
from flockgraph.operators import upkeep
from flockgraph.operators.iterate import materialize
from flockgraph.sources import edge_lines
from flockgraph.sources.tables import read_edges, read_follows, read_users, table_path

PURGE_DELETED_ACCOUNTS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users),
     f AS (SELECT src, dst, src IN (FROM u) AND dst IN (FROM u) AS kept FROM follows),
     e AS (SELECT dst AS user_id, 1 AS follower, 0 AS following, kept FROM f
           UNION ALL SELECT src, 0, 1, kept FROM f)
SELECT user_id, sum(follower)::BIGINT AS followers_before,
       coalesce(sum(follower) FILTER (WHERE kept), 0)::BIGINT AS followers_after,
       sum(following)::BIGINT AS following_before,
       coalesce(sum(following) FILTER (WHERE kept), 0)::BIGINT AS following_after
FROM e WHERE user_id IN (FROM u) GROUP BY user_id HAVING NOT bool_and(kept)
"""


def purge_deleted_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Removes the follow records of accounts that ``users`` no longer has.

    Saves the records that stay as the table ``follows`` in ``out`` and the others as
    ``removed_follows``; the tables in ``tables_dir`` stay as they are.  Returns the
    accounts that lose followers or followed accounts, with their counts before and after.
    """
    out = out or new_work_dir(spark, "purge_deleted_accounts")
    users = read_users(spark, tables_dir)
    marked = materialize(upkeep.mark_deleted(read_follows(spark, tables_dir), users), "marked_follows")
    marked.where("not removed").drop("removed").write.parquet(table_path(out, "follows"))
    marked.where("removed").drop("removed").write.parquet(table_path(out, "removed_follows"))
    return upkeep.losses(marked, users)


def reconcile_edge_files(spark: SparkSession, edge_text: str, tables_dir: str, out: str | None = None) -> DataFrame:
    """``src, dst, in_files, in_table``: follows that the edge files and the stored table do not hold equally often.

    Saves malformed lines with their file and line number in ``malformed``.
    """
    out = out or new_work_dir(spark, "reconcile_edge_files")
    parsed = materialize(edge_lines.parse_text_files(spark, edge_text), "parsed_lines")
    edge_lines.malformed_lines(parsed).write.parquet(f"{out}/malformed")
    return upkeep.differing_pairs(parsed.where("malformed IS NULL"), read_edges(spark, tables_dir))
