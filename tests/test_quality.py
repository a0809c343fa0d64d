"""Data-quality and history reports against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from flockgraph.operators import history, incremental
from flockgraph.plans import history_reports as hr
from flockgraph.plans import quality_reports as qr
from flockgraph.plans import upkeep_jobs as uj
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (qr.clean_user_list, qr.CLEAN_USER_LIST_SQL),
    (qr.missing_account_references, qr.MISSING_ACCOUNT_REFERENCES_SQL),
    (qr.repeated_follow_rows, qr.REPEATED_FOLLOW_ROWS_SQL),
    (qr.follows_quality_summary, qr.FOLLOWS_QUALITY_SUMMARY_SQL),
    (qr.self_follow_report, qr.SELF_FOLLOW_REPORT_SQL),
    (qr.late_follow_quarantine, qr.LATE_FOLLOW_QUARANTINE_SQL),
    (uj.purge_deleted_accounts, uj.PURGE_DELETED_ACCOUNTS_SQL),
    (hr.signup_cohort_retention, hr.SIGNUP_COHORT_RETENTION_SQL),
    (hr.monthly_follow_growth, hr.MONTHLY_FOLLOW_GROWTH_SQL),
    (hr.follow_edge_snapshot, hr.FOLLOW_EDGE_SNAPSHOT_SQL),
    (hr.incremental_follower_counts, hr.INCREMENTAL_FOLLOWER_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ROWS = [
    (1, 2, 5, T, T + dt.timedelta(days=1)),
    (1, 2, 5, T, T + dt.timedelta(days=1, seconds=1)),
    (1, 2, None, None, T + dt.timedelta(days=3)),
    (1, 2, 7, T + dt.timedelta(days=5), T + dt.timedelta(days=5)),
    (1, 2, 3, T + dt.timedelta(days=6), T + dt.timedelta(days=5)),
    (2, 1, None, T, T),
]
SCHEMA = "src bigint, dst bigint, weight bigint, followed_at timestamp, seen_at timestamp"


def test_snapshot_merge_order_does_not_matter(spark, scratch_dir):
    want = spark_rows(history.follow_edge_snapshot(spark.createDataFrame(ROWS, SCHEMA)))
    days = sorted({r[4].date() for r in ROWS})
    for number, order in enumerate((days, days[::-1])):
        store = history.snapshot_store(f"{scratch_dir}/{number}")
        for day in order:
            store.merge(spark.createDataFrame([r for r in ROWS if r[4].date() == day], SCHEMA))
        assert spark_rows(history.snapshot_view(store.read(spark))) == want


def test_stores_take_each_arrival_day_once(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    later = spark.createDataFrame([(3, 2, 1, T, T + dt.timedelta(days=900))], SCHEMA)
    for number, (store, view, whole) in enumerate([
            (incremental.follower_count_store(f"{scratch_dir}/counts"), lambda d: d.select("user_id", "followers"),
             lambda d: d.groupBy("dst").count()),
            (history.snapshot_store(f"{scratch_dir}/snapshot"), history.snapshot_view,
             history.follow_edge_snapshot)]):
        assert store.merge(df) and not store.merge(df)
        assert spark_rows(view(store.read(spark))) == spark_rows(whole(df))
        assert not store.merge(df) and store.merge(df.union(later))
        assert spark_rows(view(store.read(spark))) == spark_rows(whole(df.union(later)))
        with pytest.raises(ValueError, match="was merged with 1 rows"):
            store.merge(later.union(later))
        assert store.read(spark)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_stored_queries_resume_in_the_same_folder(spark, odd_dir, scratch_dir):
    for query, sql in CASES[-2:]:
        for _ in range(2):
            assert_same_rows(query(spark, odd_dir, root=f"{scratch_dir}/{query.__name__}"), sql, odd_dir)


# Characters with the Unicode White_Space property (Python's isspace() adds the
# four information separators U+001C..U+001F, which are not white space).
WHITE_SPACE = "".join(chr(c) for c in range(0x110000)
                      if chr(c).isspace() and c not in (0x1C, 0x1D, 0x1E, 0x1F))


def python_handle_key(handle):
    """Trim Unicode white space, then map each character to its simple lower case."""
    trimmed = handle.strip(WHITE_SPACE)
    out = []
    for ch in trimmed:
        low = ch.lower()
        out.append(low if len(low) == 1 else {"İ": "i"}.get(ch, ch))
    return "".join(out)
