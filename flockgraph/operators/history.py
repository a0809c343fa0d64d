"""Event-time history of the follow graph and mergeable snapshots.

Snapshots are kept as *mergeable state*: every column is an associative,
commutative combine (sum, min, max of a struct), so merging batches in any
grouping and order gives the same table, and a merge is one hash aggregate
over the union of the stored table and the new batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.functions.calendar import utc_month
from flockgraph.operators.incremental import ArrivalStore
from flockgraph.operators.iterate import materialize


def _pair_state(follows: DataFrame) -> DataFrame:
    """Per-pair mergeable state of a batch of follow records."""
    latest = F.when(F.col("weight").isNotNull(),
                    F.struct(F.col("seen_at").alias("seen_at"), F.col("weight").alias("weight")))
    return (follows.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("followed_at").alias("first_followed_at"),
                 F.max("seen_at").alias("last_seen_at"),
                 F.max(latest).alias("latest")))


def _combine(states: DataFrame) -> DataFrame:
    """One aggregate that merges any number of per-pair state rows."""
    return (states.groupBy("src", "dst")
            .agg(F.sum("records").alias("records"),
                 F.min("first_followed_at").alias("first_followed_at"),
                 F.max("last_seen_at").alias("last_seen_at"),
                 F.max("latest").alias("latest")))


def snapshot_view(state: DataFrame) -> DataFrame:
    """The published snapshot: ``weight`` is that of the latest weighted row,
    the larger weight winning a tie on ``seen_at``."""
    return state.select("src", "dst", F.col("records").cast("long").alias("records"),
                        "first_followed_at", "last_seen_at",
                        F.col("latest.weight").alias("weight"))


def snapshot_store(root: str) -> ArrivalStore:
    """Per-pair state merged by arrival day; ``snapshot_view`` publishes it."""
    return ArrivalStore(
        root, "src bigint, dst bigint, records bigint, first_followed_at timestamp, last_seen_at timestamp, "
        "latest struct<seen_at:timestamp,weight:bigint>", _pair_state, _combine)


def follow_edge_snapshot(follows: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)``, collapsing repeats and re-follows."""
    return snapshot_view(_pair_state(follows))


def monthly_follow_growth(follows: DataFrame) -> DataFrame:
    """Per UTC month of event time: follows, new pairs, distinct followers and
    followed, and the running total of pairs.

    The running total is a window over the monthly rows only (one row per
    month), after all heavy work has been aggregated away.
    """
    dated = (follows.where(F.col("followed_at").isNotNull())
             .select("src", "dst", utc_month("followed_at").alias("month")))
    monthly = (dated.groupBy("month")
               .agg(F.count(F.lit(1)).alias("follows"),
                    F.count_distinct("src").alias("followers"),
                    F.count_distinct("dst").alias("followed")))
    first = (dated.groupBy("src", "dst").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count(F.lit(1)).alias("new_pairs")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.join(first, "month", "left")
            .select("month", "follows",
                    F.coalesce("new_pairs", F.lit(0)).cast("long").alias("new_pairs"),
                    "followers", "followed")
            .withColumn("cumulative_pairs",
                        F.sum("new_pairs").over(running).cast("long")))


def followers_at_follow(follows: DataFrame) -> DataFrame:
    """``src, dst, followed_at, followers_before`` for each dated follow record.

    ``followers_before`` counts the accounts other than ``dst`` that had followed it
    earlier; each counts from its first follow on, and follows at the same instant do
    not count for each other.

    Records are dealt out by followed account and time, so a much-followed account spans
    many tasks; each counts its own stretch and adds the total of the stretches before.
    """
    rows = follows.where("followed_at IS NOT NULL").select(
        "src", "dst", "followed_at", F.unix_micros("followed_at").alias("at"), F.lit(0).alias("gained"))
    firsts = rows.where("src != dst").groupBy("src", "dst").agg(F.min("at").alias("at"), F.lit(1).alias("gained"))
    dealt = materialize(rows.unionByName(firsts, allowMissingColumns=True).repartitionByRange("dst", "at")
                        .withColumn("stretch", F.spark_partition_id()), "follow_times")
    earlier = Window.partitionBy("dst", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("dst").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy("dst", "stretch").agg(F.sum("gained").alias("total"))
              .select("dst", "stretch", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("so_far")))
    return (dealt.withColumn("here", F.coalesce(F.sum("gained").over(earlier), F.lit(0))).where("gained = 0")
            .join(totals, ["dst", "stretch"])
            .select("src", "dst", "followed_at", (F.col("here") + F.col("so_far")).alias("followers_before")))


def follow_bursts(follows: DataFrame, pause_seconds: int = 86_400) -> DataFrame:
    """``user_id, started_at, ended_at, follows, accounts``: each account's follows without a longer pause.

    ``follows`` counts records, ``accounts`` the different accounts followed; undated
    records are left out.  A burst may last any time.

    Records are dealt out by account and time, so an account that follows very many spans
    several tasks; each needs to know only when the stretch before it ended, and how many
    bursts began before.
    """
    rows = follows.where("followed_at IS NOT NULL").select(F.col("src").alias("user_id"), "dst", "followed_at")
    dealt = materialize(rows.repartitionByRange("user_id", "followed_at")
                        .withColumn("stretch", F.spark_partition_id()), "follow_times")
    stretches = Window.partitionBy("user_id").orderBy("stretch")
    ends = dealt.groupBy("user_id", "stretch").agg(F.max("followed_at").alias("last")).select(
        "user_id", "stretch", F.lag("last").over(stretches).alias("before"))
    inside = Window.partitionBy("user_id", "stretch").orderBy("followed_at")
    previous = F.coalesce(F.lag("followed_at").over(inside), F.col("before"))
    pause = F.unix_micros("followed_at") - F.unix_micros(previous)
    starts = (dealt.join(ends, ["user_id", "stretch"])
              .withColumn("starts", F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True)).cast("int")))
    begun = starts.groupBy("user_id", "stretch").agg(F.sum("starts").alias("starts")).select(
        "user_id", "stretch", F.coalesce(F.sum("starts").over(stretches.rowsBetween(Window.unboundedPreceding, -1)),
                                         F.lit(0)).alias("begun"))
    numbered = starts.withColumn("here", F.sum("starts").over(inside.rowsBetween(Window.unboundedPreceding, 0))).join(
        begun, ["user_id", "stretch"])
    return (numbered.groupBy("user_id", (F.col("here") + F.col("begun")).alias("burst")).agg(
        F.min("followed_at").alias("started_at"), F.max("followed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("follows"), F.count_distinct("dst").alias("accounts")).drop("burst"))


def signup_cohort_retention(users: DataFrame, follows: DataFrame) -> DataFrame:
    """``cohort, months_after, accounts, active``: how many of a month's new accounts follow anyone in later months.

    ``accounts`` counts the whole cohort.  Months are UTC calendar months; months without
    an active account have no row, nor have follows from before the sign-up month.
    Accounts and follows without a time are left out.
    """
    joined = (users.where(F.col("joined_at").isNotNull())
              .select("user_id", utc_month("joined_at").alias("cohort")).distinct())
    months = (follows.where(F.col("followed_at").isNotNull())
              .select(F.col("src").alias("user_id"), utc_month("followed_at").alias("month")).distinct())
    active = (joined.join(months, "user_id").where("month >= cohort")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
    return active.join(sizes, "cohort").select("cohort", "months_after", "accounts", "active")
