"""Allowing and blocking URLs by rules, and by a model where no rule fits.

Rules name a host and the start of a path.  A logistic regression on hashed
character n-grams of host and path decides the rest.  It learns from a labelled
table of URLs or, without one, from a bounded sample of those that the rules decide.  Everything runs
as built-in Spark expressions and Spark ML's own transformers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockgraph.config import new_work_dir


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """``name, verdict`` of the longest rule that fits, else null; the first of equals."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def char_grams(text: Column, sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    """All character n-grams of a text as an array of strings; none for null."""
    # looks ahead from every character, but not from the second half of one that Java stores as two
    gram = r"(?s)(?=([^\x{DC00}-\x{DFFF}].{%d}))"
    return F.coalesce(F.concat(*[F.regexp_extract_all(text, F.lit(gram % (n - 1)), F.lit(1)) for n in sizes]),
                      F.array().cast("array<string>"))


def _features(urls: DataFrame, host: Column, path: Column, buckets: int) -> DataFrame:
    """Adds ``_grams`` and ``_features``: host grams and path grams are told apart."""
    grams = F.concat(F.transform(char_grams(F.concat(F.lit("^"), host, F.lit("$"))),
                                 lambda g: F.concat(F.lit("h"), g)),
                     F.transform(char_grams(path), lambda g: F.concat(F.lit("p"), g)))
    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", grams))


def fit_url_model(urls: DataFrame, most: int = 4000, buckets: int = 1 << 14) -> LogisticRegressionModel | None:
    """Learns from ``host, path, blocked`` (1.0 or 0.0).

    Uses at most ``most`` different examples, up to half of them of each label,
    chosen by hash.  Returns nothing if there are none of one label.
    """
    allowed, blocked = [
        urls.where(F.col("blocked") == label).select("host", "path", "blocked").distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path").limit(most // 2) for label in (0.0, 1.0)]
    sample = allowed.union(blocked)
    examples = _features(sample, F.col("host"), F.col("path"), buckets).select("_features", "blocked").cache()
    try:
        if examples.select("blocked").distinct().count() < 2:
            return None
        fitted = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.01,
                                    maxIter=50).fit(examples)
        # A fitted model refers to its session through its training summary, which may keep
        # tasks from being sent out; a saved one holds the coefficients only.
        path = new_work_dir(urls.sparkSession, "url_model")
        fitted.save(path)
        return LogisticRegressionModel.load(path)
    finally:
        examples.unpersist()


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, which replace columns of those names.

    ``rule`` is the name of the deciding rule or null; ``verdict`` is ``allow`` or
    ``block``, from the rule or else from the model.  A null url, or one without
    ``://``, has an empty host and path.

    The model learns from ``labelled`` (``url``, and ``verdict`` as above), else from
    what the rules decide.  If there are no examples, or all are alike, the rest is allowed.
    """
    split = pages.drop("rule", "verdict").withColumns({"host": host_of(F.col("url")),
                                                       "path": path_of(F.col("url"))})
    ruled = split.withColumn("_rule", deciding_rule(F.col("host"), F.col("path"), rules))
    examples = (ruled.select("host", "path", F.col("_rule.verdict").alias("verdict")) if labelled is None else
                labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict"))
    model = fit_url_model(examples.select("host", "path", (F.col("verdict") == "block").cast("double").alias("blocked")))
    if model is None:
        guess = ruled.withColumn("_blocked", F.lit(0.0))
    else:
        model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(_features(ruled, F.col("host"), F.col("path"), model.numFeatures))
        guess = scored.withColumn("_blocked", vector_to_array("_probability")[1])
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_blocked") >= 0.5, "block").otherwise("allow"))
    return guess.withColumn("rule", F.col("_rule.name")).withColumn("verdict", verdict).drop(
        "_rule", "_blocked", "_probability", "_features", "_grams")
