"""Mixing the sources of a corpus to target weights by Poisson replication.

Each document appears as often as a Poisson variable says whose mean is the
repetition rate of its source: the target number of documents of the source over
the number it has.  The variable comes from inverting the distribution at a
number drawn by hashing the document with a seed, so a retried task repeats its
draws.  The copies are then shuffled into a random order over all partitions.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.operators.iterate import materialize


def poisson_table(rate: Column) -> Column:
    """The cumulative Poisson probabilities at ``rate`` for 0, 1, 2, ... as an array.

    It ends far beyond the rate (10 standard deviations and 20 more), where the
    rest is below the precision of a double.  Works with logarithms, so that
    large rates do not underflow.
    """
    most = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    first = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(
            done["sums"], F.array(F.element_at(done["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), first, step,
                                        lambda done: done["sums"])).otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                 temperature: float = 0.5, total: int | None = None) -> DataFrame:
    """``source, rate``: how often a document of each source should appear on average.

    ``weights`` gives the share of each source, which need not add up to one;
    sources without a weight get none.  Without ``weights`` a source's share goes
    with its number of documents to the power ``temperature``.  The result has
    ``total`` documents on average, by default as many as ``docs``.  A null source
    counts as a source of its own (weighted by the key ``""``).
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(temperature))
    else:
        if not weights or min(weights.values()) < 0 or not sum(weights.values()):
            raise ValueError("weights must not be negative, and one must be above zero")
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(table[F.coalesce("source", F.lit(""))], F.lit(0.0))
    weighted = counts.withColumn("weight", weight)
    sums = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    wanted = F.lit(float(total)) if total is not None else F.col("all_n")
    return weighted.join(F.broadcast(sums)).select(
        "source", F.coalesce(wanted * F.col("weight") / F.nullif(F.col("all_weight"), F.lit(0.0)) / F.col("n"),
                             F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """``docs`` with each row repeated to its source's rate, in random order.

    ``rates`` comes from ``source_rates``.  Adds ``copy``, which numbers a row's
    copies from 1 and replaces a column of that name; all other columns stay.
    Draws go by ``doc_id`` and ``text``: rows that repeat both share their count.
    Rows of a source that ``rates`` lacks do not appear.  No rows give no rows.
    """
    # written first, so that Spark knows their size and need not shuffle the documents by source
    tables = materialize(rates, "source_rates").select(
        F.col("source").alias("_of"), poisson_table(F.col("rate")).alias("_sums"))
    drawn = docs.drop("copy").join(tables, F.col("source").eqNullSafe(F.col("_of")))
    draw = uniform(seed, "doc_id", "text")
    times = F.aggregate("_sums", F.lit(0), lambda n, below: n + (below <= draw).cast("int"))
    copies = drawn.withColumn("_times", times).where("_times > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_of", "_sums", "_times")
    place = F.xxhash64(F.lit(~seed), "doc_id", "text", "copy")
    return (copies.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions("_place").drop("_place"))
