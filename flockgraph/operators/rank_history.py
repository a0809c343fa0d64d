"""PageRank of a growing graph, one result for each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.functions.calendar import utc_date
from flockgraph.operators.iterate import bucketed, materialize, materialize_observed, release


def pagerank_by_year(follows: DataFrame, rounds: int = 10, damping: float = 1.0) -> DataFrame:
    """``year, id, rank, previous_rank``: ranks in the graph as it stood at each year's end.

    A record counts from the UTC year of its ``followed_at`` on; undated records never do.
    All years run in the same rounds, keyed by year and vertex, so the number of jobs does
    not grow with the number of years.
    """
    spark = follows.sparkSession
    since = materialize(
        follows.where("followed_at IS NOT NULL").groupBy(F.year(utc_date("followed_at")).alias("since"), "src", "dst")
        .agg(F.count(F.lit(1)).alias("m")), "yearly_links")
    years = sorted(r["since"] for r in since.select("since").distinct().collect())
    if not years:
        return spark.createDataFrame([], "year int, id long, rank double, previous_rank double")
    later = F.filter(F.array(*map(F.lit, years)), lambda y: y >= F.col("since"))
    grown = (since.select(F.explode(later).alias("year"), "src", "dst", "m")
             .groupBy("year", "src", "dst").agg(F.sum("m").alias("m")))
    out = grown.groupBy("year", "src").agg(F.sum("m").alias("outdeg"))
    shares = grown.join(out, ["year", "src"]).select("year", "src", "dst", (F.col("m") / F.col("outdeg")).alias("share"))

    def per_year(values: dict[int, float]):
        return F.create_map(*[F.lit(x) for y in years for x in (y, values[y])])[F.col("year")]

    lost = [F.sum(F.when((F.col("year") == y) & F.col("dead_end"), F.col("rank"))).alias(str(y)) for y in years]
    with bucketed(materialize(shares), "year", "src") as links:
        ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(False).alias("dead_end")),
                                 F.struct(F.col("dst").alias("id"), F.lit(True).alias("dead_end"))))
        nodes = materialize(links.table.select("year", ends.alias("e")).groupBy("year", F.col("e.id").alias("id"))
                            .agg(F.min("e.dead_end").alias("dead_end")), "yearly_nodes")
        n = {r["year"]: r["count"] for r in nodes.groupBy("year").count().collect()}
        ranks, path, dangling = materialize_observed(
            nodes.withColumn("rank", per_year({y: 1.0 / n[y] for y in years})), lost, "yearly_ranks")
        for _ in range(rounds):
            base = per_year({y: (1.0 - damping + damping * (dangling[str(y)] or 0.0)) / n[y] for y in years})
            sent = (links.join(ranks.select("year", F.col("id").alias("src"), "rank"), ["year", "src"])
                    .select("year", F.col("dst").alias("id"), F.lit(None).cast("boolean").alias("dead_end"),
                            (F.col("rank") * F.col("share")).alias("rank")))
            summed = (sent.union(ranks.select("year", "id", "dead_end", F.lit(0.0)))
                      .groupBy("year", "id").agg(F.max("dead_end").alias("dead_end"), F.sum("rank").alias("rank")))
            ranks, next_path, dangling = materialize_observed(
                summed.withColumn("rank", base + F.lit(damping) * F.col("rank")), lost, "yearly_ranks")
            release(spark, path)
            path = next_path
    before = Window.partitionBy("id").orderBy("year")
    return ranks.select("year", "id", "rank", F.lag("rank").over(before).alias("previous_rank"))
