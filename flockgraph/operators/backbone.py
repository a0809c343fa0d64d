"""The strongest links that still connect everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir
from flockgraph.operators.iterate import materialize_observed, release
from flockgraph.operators.numbering import in_order


def _roots(choices: DataFrame) -> DataFrame:
    """``group, root``: where each group ends up after following ``group, other`` to the end.

    Two groups that chose the same link point at each other; the smaller one is the root.
    Every round halves what is left of the way.
    """
    spark = choices.sparkSession
    other = choices.select(F.col("group").alias("back"), F.col("other").alias("to"))
    moved = [F.count_if("moved").alias("moved")]
    mutual = (F.col("to") == F.col("group")) & (F.col("group") < F.col("other"))
    state, path, seen = materialize_observed(
        choices.join(other, F.col("other") == F.col("back"), "left").select(
            "group", F.when(mutual, F.col("group")).otherwise(F.col("other")).alias("root"), F.lit(True).alias("moved")),
        moved, "backbone_roots")
    while seen["moved"]:
        onward = state.select(F.col("group").alias("at"), F.col("root").alias("next"))
        state, next_path, seen = materialize_observed(
            state.join(onward, F.col("root") == F.col("at")).select(
                "group", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")),
            moved, "backbone_roots")
        release(spark, path)
        path = next_path
    return state.select("group", "root")


def spanning_backbone(follows: DataFrame) -> DataFrame:
    """``a, b, strength``: links that connect the same accounts as all links do, but by one way only.

    Two accounts are linked if one follows the other; ``strength`` is the largest
    ``weight`` between them.  Strong links are preferred, then small ids; a link without a
    weight comes last.

    In each round every group of connected accounts takes its best link to another group,
    and the groups so joined become one (Borůvka, 1926), so there are at most as many
    rounds as the number of accounts has binary digits.  Only links between groups stay.
    Links are numbered from the best on beforehand, so a round only compares numbers.
    """
    spark = follows.sparkSession
    left = [F.count(F.lit(1)).alias("links")]
    ordered, _ = in_order(
        follows.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.max("weight").alias("strength")), F.desc_nulls_last("strength"), F.col("a"), F.col("b"))
    links, path, seen = materialize_observed(
        ordered.select("no", F.col("a").alias("group_a"), F.col("b").alias("group_b")), left, "backbone_links")
    chosen: list[str] = []
    while seen["links"]:
        sides = F.explode(F.array(F.struct(F.col("group_a").alias("group"), F.col("group_b").alias("other")),
                                  F.struct(F.col("group_b").alias("group"), F.col("group_a").alias("other"))))
        chosen.append(new_work_dir(spark, "backbone"))
        (links.select("no", sides.alias("side")).select("no", "side.*").groupBy("group")
         .agg(F.min_by("other", "no").alias("other"), F.min("no").alias("no")).write.parquet(chosen[-1]))
        roots = _roots(spark.read.parquet(chosen[-1]).select("group", "other"))
        merged = links
        for side in ("group_a", "group_b"):
            # only the roots are held in memory; a sort would hold all links of a large group
            root = roots.select(F.col("group").alias(side), F.col("root").alias("_root")).hint("shuffle_hash")
            merged = merged.join(root, side).drop(side).withColumnRenamed("_root", side)
        links, next_path, seen = materialize_observed(
            merged.where("group_a != group_b").select("no", "group_a", "group_b"), left, "backbone_links")
        release(spark, path)
        path = next_path
    if not chosen:
        return spark.createDataFrame([], "a long, b long, strength long")
    best = spark.read.parquet(*chosen).select("no").hint("shuffle_hash")
    return ordered.join(best, "no", "left_semi").select("a", "b", "strength")
