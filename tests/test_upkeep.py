"""Upkeep jobs of the stored follow table."""

import os

from flockgraph.operators import upkeep
from flockgraph.plans import upkeep_jobs
from flockgraph.sources.tables import read_edges, read_follows, read_table, read_users
from tests.compare import spark_rows


def test_purge_splits_the_follow_table(spark, odd_dir, scratch_dir):
    os.symlink(f"{odd_dir}/users.parquet", f"{scratch_dir}/users.parquet")
    report = upkeep_jobs.purge_deleted_accounts(spark, odd_dir, out=scratch_dir).collect()
    kept, removed = read_follows(spark, scratch_dir), read_table(spark, scratch_dir, "removed_follows")
    assert spark_rows(kept.union(removed)) == spark_rows(read_follows(spark, odd_dir))
    known = {r[0] for r in read_table(spark, odd_dir, "users").select("user_id").collect()}
    lost = sum((r["src"] in known) + (r["dst"] in known) for r in removed.collect())
    assert lost == sum(r["followers_before"] - r["followers_after"] + r["following_before"] - r["following_after"]
                       for r in report) > 0
    assert upkeep_jobs.purge_deleted_accounts(spark, scratch_dir, out=f"{scratch_dir}/again").isEmpty()


def test_follow_records_are_not_sorted_to_find_deleted_accounts(spark, small_dir):
    marked = upkeep.mark_deleted(read_follows(spark, small_dir), read_users(spark, small_dir))
    assert marked._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") == 2


def test_edge_files_are_compared_with_the_table(spark, scratch_dir):
    spark.createDataFrame([(1, 2), (1, 2), (3, 3), (4, 5)], "src long, dst long").write.parquet(
        f"{scratch_dir}/follows.parquet")
    with open(f"{scratch_dir}/edges.csv", "w") as file:
        file.write("1,2\n003, 3\nno edge made up for the test\n6,7,8\n6,7\n")
    found = upkeep_jobs.reconcile_edge_files(spark, f"{scratch_dir}/edges.csv", scratch_dir, f"{scratch_dir}/out")
    assert spark_rows(found) == [(1, 2, 1, 2), (4, 5, 0, 1), (6, 7, 2, 0)]
    assert [r["line_no"] for r in spark.read.parquet(f"{scratch_dir}/out/malformed").collect()] == [3]
    assert read_edges(spark, scratch_dir).count() == 4
