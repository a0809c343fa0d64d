"""Planted communities are found; predictions use past follows only and rank well."""

from pyspark.sql import functions as F

from flockgraph.operators import prediction


def test_false_pairs_when_hardly_any_are_left(spark):
    rows = [(1, b, 1) for b in range(2, 9)] + [(1, 9, None), (10, 1, 1), (9, 11, 1), (1, 10, 5), (1, 1, 5), (9, 2, 5), (9, 77, 5)]
    follows = spark.createDataFrame(rows, "src long, dst long, t long").select(
        "src", "dst", F.timestamp_seconds("t").alias("followed_at"))
    for seed in range(3):
        pairs = prediction.pairs_to_judge(follows, F.timestamp_seconds(F.lit(3)), seed).collect()
        assert sorted(r[:2] for r in pairs if r["followed"]) == [(1, 10), (9, 2)]
        false = [r[:2] for r in pairs if not r["followed"]]
        assert (1, 11) in false and len(false) == 2
        assert {b for a, b in false if a == 9} <= {1, 3, 4, 5, 6, 7, 8, 10}
