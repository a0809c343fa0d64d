"""Predicting follows: labelled pairs around a point in time, and a model of them."""

from __future__ import annotations

import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockgraph.operators.degrees import distinct_pairs, in_out_degrees, vertices
from flockgraph.operators.iterate import materialize
from flockgraph.operators.numbering import in_order

FEATURES = ["follows_back", "src_followers", "src_following", "dst_followers", "dst_following"]
#: Candidates made per array, so that one account's candidates never form one huge row.
_BLOCK = 10_000


def _random_walk(n: int, seed: int) -> Column:
    """The ``step``-th of ``n`` numbers in an order that depends on ``src``: every number
    comes once in the first ``n`` steps, as the strides share no factor with ``n``."""
    rng = random.Random(seed)
    strides: list[int] = []
    while len(strides) < 64:
        stride = rng.randrange(1, max(n, 2))
        if math.gcd(stride, n) == 1:
            strides.append(stride)
    pick = F.pmod(F.xxhash64("src", F.lit(seed)), F.lit(len(strides))).cast("int")
    begin = F.pmod(F.xxhash64("src", F.lit(seed + 1)), F.lit(n))
    moved = F.col("step").cast("decimal(18,0)") * F.array(*map(F.lit, strides))[pick].cast("decimal(18,0)")
    return ((begin + moved) % F.lit(n)).cast("long")


def pairs_to_judge(follows: DataFrame, cutoff: Column, seed: int = 17) -> DataFrame:
    """``src, dst, followed``: follows that came about from ``cutoff`` on, and as many per
    follower that never did.

    Both ends are accounts known before ``cutoff``.  A follower's false pairs are drawn by
    walking through all known accounts in a random order.  At most the accounts it ever
    followed, and itself, are skipped, so the length of each walk is known beforehand and
    the number of candidates grows with the number of follows.
    """
    known, n = in_order(vertices(follows.where(F.col("followed_at") < cutoff)), "id")
    if not n:
        return follows.sparkSession.createDataFrame([], "src long, dst long, followed boolean")
    ever = materialize(follows.groupBy("src", "dst").agg(
        F.count_if(F.col("followed_at") < cutoff).alias("before"), F.count_if(F.col("followed_at") >= cutoff).alias("after")))
    true = materialize(
        ever.where("before = 0 AND after > 0 AND src != dst")
        .join(known.select(F.col("id").alias("src")), "src", "left_semi")
        .join(known.select(F.col("id").alias("dst")), "dst", "left_semi").select("src", "dst"))
    wanted = (true.groupBy("src").agg(F.count(F.lit(1)).alias("wanted"))
              .join(ever.groupBy("src").agg(F.count(F.lit(1)).alias("skipped")), "src")
              .withColumn("last", F.least(F.col("wanted") + F.col("skipped"), F.lit(n - 1))))
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"), F.lit(_BLOCK).cast("long")))
    steps = F.explode(F.sequence("block", F.least(F.col("block") + _BLOCK - 1, F.col("last"))))
    drawn = (wanted.select("src", "wanted", "last", block.alias("block")).select("src", "wanted", steps.alias("step"))
             .withColumn("no", _random_walk(n, seed)).join(known.withColumnRenamed("id", "dst"), "no")
             .where("src != dst").join(ever.select("src", "dst"), ["src", "dst"], "left_anti"))
    first = F.row_number().over(Window.partitionBy("src").orderBy("step"))
    false = drawn.withColumn("place", first).where("place <= wanted").select("src", "dst", F.lit(False).alias("followed"))
    return true.select("src", "dst", F.lit(True).alias("followed")).union(false)


def with_features(pairs: DataFrame, past: DataFrame) -> DataFrame:
    """``pairs`` with what ``past`` follows say about both accounts: whether ``dst`` already
    follows ``src``, and the logarithms of both accounts' follower and following counts."""
    degrees = in_out_degrees(past)
    for end in ("src", "dst"):
        pairs = pairs.join(degrees.select(
            F.col("id").alias(end), F.log1p("followers").alias(f"{end}_followers"),
            F.log1p("following").alias(f"{end}_following")), end, "left")
    back = distinct_pairs(past).select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("follows_back"))
    return pairs.join(back, ["src", "dst"], "left").na.fill(0.0, FEATURES)


def train(past: DataFrame, holdback: float = 0.25) -> PipelineModel:
    """A logistic model of which pairs come about, learned from ``past`` follows alone: the
    latest ``holdback`` share of them are the labels, all earlier ones give the features."""
    dated = past.where("followed_at IS NOT NULL")
    micros = dated.agg(F.percentile_approx(F.unix_micros("followed_at"), 1 - holdback, 10_000)).first()[0]
    if micros is None:
        raise ValueError("there are no dated follows to learn from")
    split = F.timestamp_micros(F.lit(micros))
    pairs = materialize(with_features(pairs_to_judge(dated, split), dated.where(F.col("followed_at") < split))
                        .withColumn("label", F.col("followed").cast("double")), "training_pairs")
    if pairs.select("followed").distinct().count() < 2:
        raise ValueError("the past holds too few follows between known accounts to learn from")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(regParam=1e-4)]).fit(pairs)


def score(model: PipelineModel, pairs: DataFrame, past: DataFrame) -> DataFrame:
    """``src, dst, followed, score``: the chance, by the model, that each pair comes about."""
    return model.transform(with_features(pairs, past)).select(
        "src", "dst", "followed", vector_to_array("probability")[1].alias("score"))


def area_under_roc(scored: DataFrame, by: str = "score") -> float:
    """The chance that a true pair ranks above a false one; ties count half."""
    labelled = scored.select(F.col(by).cast("double").alias("value"), F.col("followed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="value", numBins=0).evaluate(labelled)
